"""Helpers for running row-wise Python functions in Spark tasks, plus shared hashing utilities."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

# Maximum number of rows converted to Python objects at a time.
_ROWS_PER_SLICE = 256

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20

# Maps the surrogate escapes for invalid UTF-8 bytes to the Unicode replacement character.
_SURROGATE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about 8 MB, unless the session already sets a limit.

    A task holds several off-heap copies of each batch, and text data fills Spark's default 64 MB.
    Spark reads the setting at execution time, so it is left set for the rest of the session.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def map_rows(
    df: DataFrame, function: Callable[[Any], Sequence], schema: str
) -> DataFrame:
    """Apply ``function`` to each value of the last column, replacing that column with the output
    columns in ``schema``. All other columns pass through as Arrow data."""
    limit_arrow_batch_size(df.sparkSession)
    added_schema = StructType.fromDDL(schema)
    output_schema = StructType(df.schema.fields[:-1] + added_schema.fields)
    names = output_schema.names
    types = to_arrow_schema(added_schema).types

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, _ROWS_PER_SLICE):
                *passthrough, values = batch.slice(offset, _ROWS_PER_SLICE).columns
                derived = zip(*map(function, values.to_pylist()))
                yield pa.record_batch(
                    [*passthrough, *map(pa.array, derived, types)], names
                )

    return df.mapInArrow(process_batches, output_schema)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size, using cloudpickle to include its code.

    Each Python worker deserialises it once and reuses it, along with its caches, across tasks.
    """

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def decode_utf8(data: bytes) -> str:
    """Decode UTF-8, substituting one replacement character for each invalid byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(_SURROGATE_REPLACEMENTS)


def hash_byte_strings(byte_strings: Sequence[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each byte string."""
    return np.fromiter(
        map(xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of 64-bit values using the SplitMix64 multipliers."""
    mixed = first * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(31)
    mixed += second
    mixed *= np.uint64(0x94D049BB133111EB)
    return mixed


def sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` elements to one value, doubling the window each step.

    The last step may combine overlapping windows, which works for hashes and minimums but not sums.
    """
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values
