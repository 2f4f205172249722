"""Helpers for embedding vector columns and for converting them to matrices within a task."""

from collections.abc import Iterable, Iterator
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, forall, size


def is_finite(vector: Column | str) -> Column:
    """Check that a vector is non-null and has no null, infinite or NaN elements."""
    return forall(vector, lambda x: F.abs(x) < inf).eqNullSafe(True)


def most_common_length(df: DataFrame, vector_col: str) -> tuple[int, int]:
    """Return the most common length among non-empty vectors and its row count.

    Ties are broken in favour of the greater length. Returns ``(0, 0)`` if there are no such vectors.
    """
    length_counts = (
        df.groupBy(size(vector_col).alias("length")).count().filter("length > 0")
    )
    return tuple(length_counts.orderBy(desc("count"), desc("length")).first() or (0, 0))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack one or more vectors of equal length into a matrix."""
    flat = pa.chunked_array(vectors).combine_chunks().flatten()
    return flat.to_numpy().reshape(len(vectors), -1)


def as_list(values: np.ndarray | pa.Array) -> pa.ListArray:
    """Wrap the values in a single-row list array, flattening a matrix in row-major order."""
    flat = values.ravel() if isinstance(values, np.ndarray) else values
    return pa.ListArray.from_arrays([0, len(flat)], flat)


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup a task's batches into batches of ``batch_size`` rows. The last may be smaller."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer = [*buffer, batch]
        n_buffered = n_buffered + len(batch)
        if n_buffered >= batch_size:
            combined, n_ready = (
                pa.concat_batches(buffer),
                n_buffered - n_buffered % batch_size,
            )
            yield from (
                combined.slice(offset, batch_size)
                for offset in range(0, n_ready, batch_size)
            )
            buffer = [combined.slice(n_ready)]
            n_buffered = n_buffered - n_ready
    if n_buffered:
        yield pa.concat_batches(buffer)
