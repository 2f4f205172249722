"""Passage-level deduplication using content-defined chunking.

A gear hash of the last 16 bytes determines chunk boundaries, so a passage is split the same way
regardless of its offset, and an insertion only affects nearby chunks. Chunks are compared by
digest. The first occurrence of each is kept, and runs of later duplicates are removed.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    lit,
    struct,
)

from lumbung.llm.arrays import (
    total_span_length,
    remove_spans,
    merge_spans,
    empty_if_null,
)
from lumbung.llm.corpus import (
    ID_ONLY,
    KeepColumns,
    pack_passthrough_columns,
    row_key,
    repartition_if_small,
    text_bytes,
)
from lumbung.llm.sieve import bloom_lookup
from lumbung.llm.tasks import hash_byte_strings, map_rows
from lumbung.operators.joins import with_group_aggregates
from lumbung.sources.scratch import freeing_shuffles, materialize

# One pseudo-random 16-bit number per byte value.
GEAR_TABLE = hash_byte_strings([bytes([value]) for value in range(256)]).astype(
    np.uint16
)

_CHUNKS_SCHEMA = (
    "digest array<bigint>, start array<int>, end array<int>, again array<boolean>"
)


@dataclass(frozen=True)
class Chunker:
    """A content-defined chunker. The defaults produce chunks of about 30 bytes.

    Attributes:
        spacing: Average number of bytes between the candidate boundaries produced by the hash.
        shortest: Minimum distance in bytes from the previous candidate; closer candidates are
            skipped. The previous candidate need not have been accepted, so the decision depends
            only on local content.
        longest: Maximum chunk size in bytes, at which a boundary is forced.
    """

    spacing: int = 12
    shortest: int = 12
    longest: int = 96

    def __post_init__(self):
        if self.spacing < 1 or self.longest < max(4, self.shortest):
            raise ValueError(
                "spacing must be positive, and longest at least 4 and shortest"
            )

    def edges(self, data: bytes) -> list[int]:
        """Return chunk boundaries from 0 to ``len(data)``, never splitting a UTF-8 character."""
        symbols = np.frombuffer(data, np.uint8)
        is_continuation = symbols & 0xC0 == 0x80
        is_candidate = (
            compute_gear_hashes(symbols)[:-1] <= 0xFFFF // self.spacing
        ) & ~is_continuation[1:]
        candidates = np.flatnonzero(is_candidate) + 1
        boundaries = [0]
        for end in [
            *candidates[np.diff(candidates, prepend=0) >= self.shortest].tolist(),
            len(data),
        ]:
            while (limit := boundaries[-1] + self.longest) < end:
                boundaries.append(
                    limit - int(np.argmin(is_continuation[limit - 3 : limit + 1][::-1]))
                )
            boundaries.append(end)
        return boundaries if data else [0]

    def chunks(self, data: bytes) -> list[np.ndarray]:
        """Return each chunk's digest, start and end, and whether it occurs earlier in ``data``."""
        boundaries = self.edges(data)
        digests = hash_byte_strings(
            [data[start:end] for start, end in pairwise(boundaries)]
        ).view(np.int64)
        is_duplicate = np.ones(len(digests), bool)
        is_duplicate[np.unique(digests, return_index=True)[1]] = False
        offsets = np.array(boundaries, np.int32)
        return [digests, offsets[:-1], offsets[1:], is_duplicate]


def compute_gear_hashes(symbols: np.ndarray) -> np.ndarray:
    """Compute the rolling hash ``(hash << 1) + GEAR_TABLE[byte]``, vectorised over positions."""
    hashes = GEAR_TABLE.take(symbols)
    for stride in (1, 2, 4, 8):
        hashes[stride:] += hashes[:-stride] << stride
    return hashes


def remove_duplicate_chunks(
    documents: DataFrame,
    chunker: Chunker = Chunker(),
    *,
    min_run_bytes: int = 112,
    keep: KeepColumns = ID_ONLY,
) -> DataFrame:
    """Remove runs of chunks that occur earlier in the same document or in one with a lower id.

    Only runs of at least ``min_run_bytes`` count, so common phrases are kept. As long as that
    exceeds the maximum chunk size, a single digest collision cannot remove text either. Returns
    the ``keep`` columns, ``n_shared`` (bytes in such runs of duplicated chunks, including first
    occurrences), ``n_removed``, the removed byte ``spans`` and the remaining ``text``.

    Null text is treated as empty. Every input row produces an output row. Null ids sort last, and
    rows with the same id tie, so they are not deduplicated against each other. Each text is chunked
    in a single task, regardless of length. Other columns are ignored, whatever their names. Empty
    input returns no rows.
    """

    def find_long_runs(spans: Column) -> Column:
        return F.filter(
            merge_spans(spans), lambda run: run["end"] - run["start"] >= min_run_bytes
        )

    data = text_bytes().alias("data")
    with freeing_shuffles(documents.sparkSession):
        chunk_arrays = map_rows(
            repartition_if_small(documents).select(row_key(), data),
            chunker.chunks,
            _CHUNKS_SCHEMA,
        )
        chunks = materialize(chunk_arrays).select(
            "row", inline(arrays_zip(*chunk_arrays.columns[1:]))
        )
        digest_aggs = {"copies": count("*"), "owner": F.min("row.doc_id")}
        is_duplicate = col("again") | ~col("row.doc_id").eqNullSafe(col("owner"))
        shared_chunks = collect_set(struct("start", "end", is_duplicate.alias("later")))
        removed_spans = find_long_runs(
            F.filter(shared_chunks, lambda chunk: chunk["later"])
        )
        duplicate_runs = materialize(
            with_group_aggregates(chunks, "digest", digest_aggs)
            .filter("copies > 1")
            .groupBy("row")
            .agg(
                total_span_length(find_long_runs(shared_chunks)).alias("n_shared"),
                removed_spans.alias("spans"),
            )
            .filter("n_shared > 0")
        )

    annotated = bloom_lookup(
        documents.select(pack_passthrough_columns(keep), row_key(), data),
        duplicate_runs,
        "row",
        "left",
    )
    return annotated.withColumn("spans", empty_if_null("spans")).select(
        "carried.*",
        coalesce("n_shared", lit(0)).alias("n_shared"),
        total_span_length("spans").alias("n_removed"),
        "spans",
        remove_spans(col("data"), col("spans")).cast("string").alias("text"),
    )
