"""Detect benchmark passages in training documents using winnowing.

The minimum of every ``window - gram + 1`` consecutive hashes of ``gram`` words is selected as a
fingerprint (Schleimer, Wilkerson and Aiken, 2003), so two texts that share ``window`` consecutive
words also share a fingerprint within them. Document fingerprints are joined to the deduplicated
benchmark fingerprints. Each match is expanded to the few windows that selected it, which are then
joined to the benchmark windows on their text, so hash collisions cannot affect the result. Item ids
are attached last, to verified matches only, which avoids a many-to-many join on phrases shared by
thousands of items and documents.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_set,
    explode,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
)

from lumbung.llm.arrays import merge_spans, empty_if_null, span
from lumbung.llm.corpus import (
    ID_ONLY,
    KeepColumns,
    pack_passthrough_columns,
    row_key,
    repartition_if_small,
    text_bytes,
)
from lumbung.llm.sieve import MAX_WORDS, build_bloom_words, bloom_lookup
from lumbung.llm.tasks import chain, hash_byte_strings, map_rows, sliding_reduce
from lumbung.operators.joins import lookup
from lumbung.sources.scratch import materialize

# Lowercases ASCII letters and maps non-alphanumeric ASCII characters to spaces.
_NORMALIZATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
).lower()

_FINGERPRINTS_SCHEMA = """n_words bigint, prints array<struct<
    hash: bigint, start: int, length: int, words: array<binary>>>"""


@dataclass(frozen=True)
class WinnowingConfig:
    """The minimum match length (``window``) and hashed n-gram size (``gram``), both in words."""

    window: int = 10
    gram: int = 6

    def __post_init__(self):
        if not 1 <= self.gram <= self.window:
            raise ValueError("gram must be from 1 to window")

    def fingerprints(
        self,
        words: list[bytes],
        lengths: Iterable[int],
        bloom_filter: np.ndarray | None = None,
    ) -> list[tuple]:
        """Select the fingerprints needed to detect any shared passage of the given ``lengths``.

        Each includes the start, length and words of the consecutive passages that selected it. A
        passage shorter than a window is an entire benchmark item and is hashed as a single n-gram.
        """
        word_hashes = hash_byte_strings(words)
        selected = []
        for length in (length for length in lengths if 0 < length <= len(words)):
            gram = self.gram if length == self.window else length
            hashes = sliding_reduce(word_hashes, gram, chain)
            positions, window_starts = winnow(hashes, length - gram + 1)
            values = hashes[positions].view(np.int64)
            candidates = np.stack(
                [values, window_starts[:-1], window_starts[1:] + (length - 1)], axis=1
            )
            if bloom_filter is not None:
                candidates = candidates[
                    bloom_filter[(values >> 6) % len(bloom_filter)] >> (values & 63) & 1
                    == 1
                ]
            selected += [
                (value, start, length, words[start:end])
                for value, start, end in candidates.tolist()
            ]
        return selected


def winnow(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct positions of the leftmost minimum in each window of ``width`` hashes.

    Also returns the first window that selected each position, followed by the number of windows.
    """
    windows = np.lib.stride_tricks.sliding_window_view(hashes, width)
    min_positions = windows.argmin(axis=1) + np.arange(len(windows))
    changes = np.flatnonzero(min_positions[1:] != min_positions[:-1]) + 1
    window_starts = np.concatenate([[0], changes, [len(min_positions)]])
    return min_positions[window_starts[:-1]], window_starts


def split_words(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on non-alphanumeric ASCII characters."""
    return text.translate(_NORMALIZATION_TABLE).split()


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: WinnowingConfig = WinnowingConfig(),
    *,
    keep: KeepColumns = ID_ONLY,
) -> DataFrame:
    """Find passages from ``benchmark`` (columns ``item_id`` and ``text``) in each document.

    A passage is ``config.window`` consecutive words of an item, or the entire item if shorter.
    Returns the ``keep`` columns, ``n_words``, the merged ``spans`` of matching word positions, and
    the sorted ``item_ids`` of the matching items.

    Null and empty texts have no words and never match. Each text is processed whole in one task,
    regardless of length. Every document row gets a result, including duplicates and null ids.
    Duplicate item ids are listed once; items with a null id can match but are not listed. Other
    columns are ignored, regardless of name. Either table may be empty.
    """

    def fingerprint_item(text: bytes) -> tuple:
        words = split_words(text)
        return len(words), config.fingerprints(words, [min(len(words), config.window)])

    items = benchmark.select("item_id", text_bytes().alias("text"))
    items = map_rows(items, fingerprint_item, _FINGERPRINTS_SCHEMA)
    item_fingerprints = materialize(items.select("item_id", inline("prints")))
    count, lengths = item_fingerprints.agg(F.count("*"), collect_set("length")).first()
    bloom_filter = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_fingerprints, count)
    )

    def fingerprint_document(text: bytes) -> tuple:
        words = split_words(text)
        return len(words), config.fingerprints(words, lengths, bloom_filter.value)

    texts = repartition_if_small(documents).select(
        pack_passthrough_columns(keep), text_bytes().alias("text")
    )
    fingerprinted = map_rows(texts, fingerprint_document, _FINGERPRINTS_SCHEMA)
    fingerprinted = materialize(
        fingerprinted.withColumn("number", monotonically_increasing_id())
    )
    matches = materialize(
        _find_verified_matches(
            fingerprinted.select("number", inline("prints")), item_fingerprints
        )
    )
    return fingerprinted.join(matches, "number", "left").select(
        "carried.*",
        "n_words",
        *(empty_if_null(name).alias(name) for name in ("spans", "item_ids")),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Return the rows for which ``find_contamination`` finds no match, preserving all columns.

    Null and empty texts are kept. A single match drops a document, regardless of its length.
    Duplicate rows are kept or dropped together; rows that share only an id are evaluated
    independently. Columns may have any names. An empty input returns no rows, and an empty
    benchmark drops none.
    """
    results = find_contamination(documents, benchmark, config, keep=[row_key()])
    contaminated_keys = materialize(
        results.filter(size("spans") > 0).select("row").distinct()
    )
    keyed = documents.select(row_key(), struct("*").alias("document"))
    return bloom_lookup(keyed, contaminated_keys, "row", "left_anti").select(
        "document.*"
    )


def _build_bloom_filter(item_fingerprints: DataFrame, count: int) -> np.ndarray:
    """Set one bit per benchmark fingerprint so tasks can prefilter those that cannot match."""
    bloom_filter = np.zeros(min(64 * count + 1, MAX_WORDS), np.int64)
    bloom_words = build_bloom_words(item_fingerprints, len(bloom_filter)).toArrow()
    bloom_filter[bloom_words["word"].to_numpy()] = bloom_words["bits"].to_numpy()
    return bloom_filter


def _expand_to_passages(fingerprints: DataFrame, id_column: str) -> DataFrame:
    """Explode fingerprints into the passages that selected them, with text and span (``place``)."""
    words = col("words").cast("array<string>")
    length = col("length")
    offset = col("offset")
    offsets = explode(sequence(lit(0), size("words") - length))
    return fingerprints.withColumn("offset", offsets).select(
        id_column,
        array_join(F.slice(words, offset + 1, length), " ")
        .cast("binary")
        .alias("passage"),
        span(col("start") + offset, col("start") + offset + length).alias("place"),
    )


def _find_verified_matches(
    doc_fingerprints: DataFrame, item_fingerprints: DataFrame
) -> DataFrame:
    """Join on fingerprint hash, verify matches by passage text, and aggregate them per document.

    The right side of every join is unique on the join key, so no join increases the row count.
    """
    hash_matches = lookup(
        doc_fingerprints,
        materialize(item_fingerprints.select("hash").distinct()),
        "hash",
        "left_semi",
    )
    candidates = materialize(_expand_to_passages(hash_matches, "number"))
    distinct_passages = candidates.select("passage").distinct()
    verified = lookup(
        _expand_to_passages(item_fingerprints, "item_id"),
        distinct_passages,
        "passage",
        "left_semi",
    )
    items_by_passage = materialize(
        verified.groupBy("passage").agg(collect_set("item_id").alias("item_ids"))
    )
    item_ids = sort_array(array_distinct(flatten(collect_set("item_ids"))))
    return (
        lookup(candidates, items_by_passage, "passage")
        .groupBy("number")
        .agg(
            merge_spans(collect_set("place")).alias("spans"), item_ids.alias("item_ids")
        )
    )
