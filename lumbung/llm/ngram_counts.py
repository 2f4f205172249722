"""Corpus-wide counts of the n-grams that end at each token.

One Spark row per n-gram would cost far more than the counting itself, so rows hold arrays.
Documents are packed into *blocks* of a few megabytes. Each block counts its own n-grams, and
``count_exchange`` aggregates the counts across blocks and sends the totals back to each block.

Words and n-grams are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType, StructType

from lumbung.llm.count_exchange import (
    MESSAGE_SCHEMA,
    ExchangeLevel,
    exchange_counts,
    plan_levels,
)
from lumbung.llm.packing import unpack_counts
from lumbung.llm.tasks import chain
from lumbung.llm.word_hashes import hash_words, factorize_hashes
from lumbung.operators.ordered import add_row_numbers_unsorted
from lumbung.sources.scratch import materialize_and_clean_up

# Document roles. All documents are scored; FIT and TUNE documents are also counted. While mixture
# weights are learned, the TUNE documents are held out of the counts.
FIT, TUNE, SCORE_ONLY = range(3)

# Sentinel word hash that marks the end of a document.
_END_TOKEN_HASH = np.uint64(0x9E3779B97F4A7C15)

_BLOCK_SCHEMA = (
    "role int, n_tokens bigint, lengths array<int>, vocabulary binary, tokens binary"
)
_KEY_ORDER = [("part", "ascending"), ("sender", "ascending")]


def pack_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Pack rows of ``carried``, ``role`` and binary ``text`` into blocks that each have one role.

    ``node`` is a consecutive, zero-based block ID. A document's tokens are its words, with ASCII
    letters lower-cased, followed by an end token.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy()
            roles = batch["role"].to_numpy()
            for role in np.unique(roles):
                role_rows = np.flatnonzero(roles == role)
                block_ids = np.cumsum(sizes[role_rows]) // block_bytes
                for block_rows in np.split(
                    role_rows, np.flatnonzero(np.diff(block_ids)) + 1
                ):
                    yield _build_block(batch.take(block_rows), role)

    passthrough_type = ArrayType(documents.schema["carried"].dataType)
    blocks = documents.mapInArrow(
        build_blocks, StructType.fromDDL(_BLOCK_SCHEMA).add("carried", passthrough_type)
    )
    return add_row_numbers_unsorted(blocks, "node", start=0).withColumn(
        "node", col("node").cast("int")
    )


def _build_block(documents: pa.RecordBatch, role: int) -> pa.RecordBatch:
    word_hashes, n_words = hash_words(documents["text"].to_pylist())
    vocabulary, token_ids = factorize_hashes(
        np.insert(word_hashes, np.cumsum(n_words), _END_TOKEN_HASH)
    )
    byte_planes = np.ascontiguousarray(token_ids.view(np.uint8).reshape(-1, 4).T)
    return pa.record_batch(
        {
            "role": pa.array([role], pa.int32()),
            "n_tokens": [len(token_ids)],
            "lengths": pa.array([(n_words + 1).tolist()], pa.list_(pa.int32())),
            "vocabulary": [vocabulary.tobytes()],
            "tokens": [zstandard.compress(byte_planes.tobytes(), 1)],
            "carried": pa.ListArray.from_arrays(
                [0, len(documents)], documents["carried"]
            ),
        }
    )


class TokenBlock:
    """A single decoded row of the blocks table."""

    def __init__(self, blocks: pa.Table | pa.RecordBatch, row: int = 0):
        self.lengths = blocks["lengths"][row].values.to_numpy()
        self.starts = np.cumsum(self.lengths) - self.lengths
        byte_planes = np.frombuffer(
            zstandard.decompress(blocks["tokens"][row].as_py()), np.uint8
        )
        self.places = np.stack(np.split(byte_planes, 4), axis=1).view(np.int32).ravel()
        self.tokens = np.frombuffer(blocks["vocabulary"][row].as_py(), np.uint64).take(
            self.places
        )

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` for the first token of each document."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def ngrams(self, order: int) -> Iterator[tuple[int, np.ndarray]]:
        """For n from 1 to ``order``, yield n and the hash of the n-gram ending at each token.

        N-grams that extend before the start of a document are padded with a sentinel.
        """
        keys = self.tokens
        for n in range(1, order + 1):
            if n > 1:
                keys = chain(self.previous(keys, n), self.tokens)
            yield n, keys

    def counts(
        self, responses: pa.Table, column: str, order: int
    ) -> Iterator[np.ndarray]:
        """For n from 1 to ``order``, yield each token's n-gram count, looked up in ``responses``."""
        for n, keys in self.ngrams(order):
            sorted_responses = responses.filter(pc.field("order") == n).sort_by(
                _KEY_ORDER
            )
            totals = unpack_counts(sorted_responses[column])
            yield totals.take(self.places if n == 1 else factorize_hashes(keys)[1])


def count_ngrams(
    blocks: DataFrame,
    n_blocks: int,
    n_shards: int,
    order: int,
    branching_factor: int,
    n_passes: int,
) -> DataFrame:
    """Return the corpus-wide counts of each block's n-grams, ordered by hash.

    ``counts`` covers FIT and TUNE documents. TUNE blocks also get ``fit_counts``, which excludes
    TUNE documents. ``n_distinct`` sums to the number of distinct n-grams counted. The hash space is
    partitioned into ``n_shards`` and processed in ``n_passes``, which reduces peak shuffle disk usage.
    """

    def run_pass(pass_index: int) -> DataFrame:
        levels = plan_levels(
            n_blocks, ceil(n_shards / n_passes), branching_factor, pass_index, n_passes
        )
        build_messages = partial(_messages, order=order, level=levels[0])
        messages_df = blocks.drop("carried").mapInArrow(build_messages, MESSAGE_SCHEMA)
        return exchange_counts(messages_df, levels).withColumn("part", lit(pass_index))

    pass_results = (
        materialize_and_clean_up(blocks.sparkSession, partial(run_pass, i))
        for i in range(n_passes)
    )
    return reduce(DataFrame.union, pass_results)


def _messages(
    batches: Iterator[pa.RecordBatch], order: int, level: ExchangeLevel
) -> Iterator[pa.RecordBatch]:
    min_key = np.uint64(level.first_key(0))
    max_key = np.uint64(level.first_key(level.ranges) - 1)
    for batch in batches:
        for row, (node, role) in enumerate(
            zip(*(batch[c].to_pylist() for c in ("node", "role")))
        ):
            for n, keys in TokenBlock(batch, row).ngrams(order):
                keys_in_range = keys.compress((keys >= min_key) & (keys <= max_key))
                keys, counts = np.unique(keys_in_range, return_counts=True)
                payload = None if role == SCORE_ONLY else counts, (
                    counts if role == TUNE else None
                )
                yield level.messages(n, node, (node, 0), keys, *payload)
