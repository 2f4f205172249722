"""Exact substring deduplication: remove every long byte string that repeats within a corpus.

Duplicates are found from the common prefixes of sorted suffixes, which ``bwt`` builds column by
column. That takes one pass per byte of the longest string and handles one collection at a time, so
texts are first split into short *pieces* and hash-partitioned into collections by content.

Each window of ``min_bytes`` has an *anchor*, or minimizer: its fixed-length substring with the
lowest hash. A piece is a run of consecutive windows that share an anchor. Identical windows have
identical anchors, so partitioning by anchor misses no duplicates, and a piece with a unique anchor
cannot contain one. Identical windows also have the same anchor offset, so the Burrows-Wheeler
transform (BWT) can process each phase separately.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    collect_set,
    inline,
    length,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
)

from lumbung.functions.lists import bind_once
from lumbung.llm.arrays import (
    total_span_length,
    remove_spans,
    merge_spans,
    empty_if_null,
    span,
)
from lumbung.llm.bwt import build_bwt, compute_prefix_classes
from lumbung.llm.corpus import (
    ID_ONLY,
    KeepColumns,
    pack_passthrough_columns,
    row_key,
    repartition_if_small,
    text_bytes,
)
from lumbung.llm.sieve import bloom_prefilter, bloom_lookup
from lumbung.llm.tasks import chain, hash_byte_strings, map_rows, sliding_reduce
from lumbung.operators.joins import lookup, with_group_aggregates
from lumbung.sources.files import Folder
from lumbung.sources.scratch import (
    freeing_shuffles,
    materialize,
    materialize_counted,
    scratch_folder,
)

# Composite key of two 64-bit hashes that identifies a piece's content.
_PIECE_KEY_COLUMNS = ["anchor", "digest"]
# The piece's offset in its text, its length, and the anchor's offset within the piece.
_POSITION_COLUMNS = ["at", "length", "lead"]
_PIECES_SCHEMA = ", ".join(
    [
        *(f"{c} array<bigint>" for c in _PIECE_KEY_COLUMNS),
        *(f"{c} array<int>" for c in _POSITION_COLUMNS),
    ]
)

_NUM_PHASES = 16

# Long texts are hashed in chunks of _SLAB windows, so chunk offsets fit in a hash's low bits.
_SLAB = 1 << 16
_POSITION_BITS = np.uint64((1 << 20) - 1)


def remove_duplicate_substrings(
    documents: DataFrame,
    *,
    min_bytes: int = 200,
    collection_pieces: int = 2_000,
    keep: KeepColumns = ID_ONLY,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that repeat within or across documents.

    All occurrences are removed, including the first. They may overlap but never span documents.
    Returns the ``keep`` columns, ``n_bytes``, ``n_removed``, the merged byte ``spans`` removed and
    the remaining bytes as ``kept``. A span boundary may fall inside a multi-byte character.

    Null text is treated as empty. Every row is a separate document and produces an output row, even
    with a null id, so identical rows count as duplicates of each other. Long texts are searched in
    full, piece by piece. Other columns are ignored, regardless of name. Empty input returns no rows.

    Args:
        collection_pieces: Approximate number of pieces sorted together. Does not affect results.
    """
    if not 1 <= min_bytes <= _SLAB or collection_pieces < 2:
        raise ValueError(
            f"min_bytes must be from 1 to {_SLAB}, and collection_pieces at least 2"
        )
    spark = documents.sparkSession
    search = _DuplicateSearch(
        min_bytes, collection_pieces, _get_mounted_scratch_dir(spark)
    )
    anchor_lengths = sorted(
        {ceil(min_bytes / 6.25), min_bytes - min_bytes // 12, min_bytes}
    )
    data = text_bytes().alias("data")
    with freeing_shuffles(spark):
        texts = repartition_if_small(documents).select(
            row_key(), lit(1).cast("bigint").alias("copies"), data
        )
        duplicates_by_row = search.repeats(texts, anchor_lengths).groupBy("row")
        spans = merge_spans(collect_set(span(col("start"), col("end"))))
        removals = materialize(duplicates_by_row.agg(spans.alias("spans")))

    originals = documents.select(pack_passthrough_columns(keep), row_key(), data)
    with_spans = bloom_lookup(originals, removals, "row", "left")
    return with_spans.withColumn("spans", empty_if_null("spans")).select(
        "carried.*",
        length("data").cast("bigint").alias("n_bytes"),
        total_span_length("spans").alias("n_removed"),
        "spans",
        remove_spans(col("data"), col("spans")).alias("kept"),
    )


def split_into_pieces(data: bytes, window: int, anchor_length: int) -> list[np.ndarray]:
    """Split a text into pieces and return their anchors, digests, offsets, lengths and anchor offsets.

    Every window belongs to exactly one piece. Ties between anchor candidates go to the leftmost.
    """
    chunk_results = [(np.empty(0, np.int64),) * 4]
    for offset in range(0, len(data) - window + 1, _SLAB):
        chunk = np.frombuffer(data, np.uint8)[offset : offset + _SLAB + window - 1]
        hashes = sliding_reduce(chunk.astype(np.uint64), anchor_length, chain)
        sort_keys = hashes & ~_POSITION_BITS | np.arange(len(hashes), dtype=np.uint64)
        minimizers = sliding_reduce(sort_keys, window - anchor_length + 1, np.minimum)
        change_points = np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
        run_bounds = np.concatenate([[0], change_points, [len(minimizers)]])
        anchor_positions = (minimizers[run_bounds[:-1]] & _POSITION_BITS).view(np.int64)
        piece_bounds = run_bounds[:-1] + offset, run_bounds[1:] + (offset + window - 1)
        chunk_results.append(
            (
                hashes[anchor_positions].view(np.int64),
                *piece_bounds,
                anchor_positions - run_bounds[:-1],
            )
        )
    anchors, starts, ends, anchor_offsets = map(np.concatenate, zip(*chunk_results))
    digests = hash_byte_strings(
        [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    )
    return [
        anchors,
        digests.view(np.int64),
        *map(np.int32, (starts, ends - starts, anchor_offsets)),
    ]


@dataclass(frozen=True)
class _DuplicateSearch:
    """Finds duplicate windows. ``folder`` is the scratch directory where tasks store their BWTs."""

    window: int
    collection_pieces: int
    folder: str | None

    def repeats(self, texts: DataFrame, anchor_lengths: Sequence[int]) -> DataFrame:
        """Return ``row``, ``start`` and ``end`` of duplicate spans, given ``copies`` and ``data``.

        Identical pieces are deduplicated and counted before sorting, and anchors with only one
        distinct piece skip the sort. If an anchor is skewed, with too many distinct pieces for one
        collection, those pieces are searched recursively using the next anchor length. Recursion
        stops when the anchor is as long as the window.
        """
        anchor_length, *remaining_lengths = anchor_lengths
        occurrences = self._shared_pieces(texts, anchor_length)
        sample = F.min(struct("row", *_POSITION_COLUMNS)).alias("sample")
        distinct = occurrences.groupBy(*_PIECE_KEY_COLUMNS).agg(
            F.sum("copies").alias("copies"), sample
        )
        distinct = materialize(
            distinct.select(*_PIECE_KEY_COLUMNS, "copies", "sample.*")
        )

        is_skewed = (
            f"variants > {self.collection_pieces // 2}"
            if remaining_lengths
            else "false"
        )
        counted = with_group_aggregates(distinct, "anchor", {"variants": F.count("*")})
        counted, num_skewed = materialize_counted(counted, is_skewed)
        pieces = _with_piece_bytes(counted.filter("variants > 1"), texts)
        pieces, count = materialize_counted(pieces, f"NOT {is_skewed}")

        exact_duplicates = counted.filter("variants = 1 AND copies > 1")
        spans = self._sorted_repeats(pieces.filter(f"NOT {is_skewed}"), count)
        spans = spans.union(
            exact_duplicates.select(*_PIECE_KEY_COLUMNS, lit(0), "length")
        )
        if num_skewed:
            piece_key = struct(*_PIECE_KEY_COLUMNS).alias("row")
            skewed_pieces = pieces.filter(is_skewed).select(piece_key, "copies", "data")
            spans = spans.union(
                self.repeats(skewed_pieces, remaining_lengths).select(
                    "row.*", "start", "end"
                )
            )
        joined = lookup(occurrences, materialize(spans), _PIECE_KEY_COLUMNS)
        return joined.selectExpr("row", "at + start AS start", "at + end AS end")

    def _shared_pieces(self, texts: DataFrame, anchor_length: int) -> DataFrame:
        """Return keys and positions, but not bytes, of pieces whose anchor occurs more than once."""
        window = self.window
        piece_arrays = map_rows(
            texts,
            lambda data: split_into_pieces(data, window, anchor_length),
            _PIECES_SCHEMA,
        )
        exploded = inline(arrays_zip(*_PIECE_KEY_COLUMNS, *_POSITION_COLUMNS))
        pieces = materialize(piece_arrays).select("row", "copies", exploded)
        counted = with_group_aggregates(pieces, "anchor", {"total": F.sum("copies")})
        return materialize(counted.filter("total > 1").drop("total"))

    def _sorted_repeats(self, pieces: DataFrame, count: int) -> DataFrame:
        """Hash-partition pieces into collections by anchor and find duplicate spans in each."""
        window, scratch_dir = self.window, self.folder
        num_collections = lit(max(1, ceil(count / self.collection_pieces)))
        collection_id = pmod(xxhash64("anchor"), num_collections).alias("collection")
        return (
            pieces.select(collection_id, *_PIECE_KEY_COLUMNS, "copies", "lead", "data")
            .groupBy("collection")
            .applyInArrow(
                lambda collection: _find_duplicate_spans(
                    collection, window, scratch_dir
                ),
                "anchor bigint, digest bigint, start int, end int",
            )
        )


def _with_piece_bytes(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each materialised piece's bytes, reading each source ``row`` once for all its pieces.

    A Bloom filter drops texts with no requested pieces before the shuffle.
    """

    def extract_pieces(text: Column) -> Column:
        def with_data(piece: Column) -> Column:
            return piece.withField(
                "data", text.substr(piece["at"] + 1, piece["length"])
            )

        return transform("wanted", with_data)

    requested_pieces = collect_list(struct(*pieces.drop("row").columns)).alias("wanted")
    sources = bloom_prefilter(
        texts.select("row", "data"), pieces, "row"
    ).dropDuplicates(["row"])
    joined = sources.join(pieces.groupBy("row").agg(requested_pieces), "row")
    return joined.select(inline(bind_once(col("data"), extract_pieces))).drop(
        "at", "length"
    )


def _find_duplicate_spans(
    pieces: pa.Table, window: int, scratch_dir: str | None
) -> pa.Table:
    """Return the byte spans covered by duplicate windows in each piece.

    Pieces are left-padded so that all anchors have the same phase.
    """
    pads = -pieces["lead"].to_numpy() % _NUM_PHASES
    strings = [
        bytes(pad) + data
        for pad, data in zip(pads.tolist(), pieces["data"].to_pylist())
    ]
    lengths = np.array([len(string) for string in strings])
    order = np.argsort(-lengths)
    pieces, pads, last_starts = pieces.take(order), pads[order], lengths[order] - window

    bwt = build_bwt([strings[i] for i in order], window, scratch_dir, _NUM_PHASES)
    columns = np.arange(last_starts[0] + 1)
    is_window = (pads[:, None] <= columns) & (columns <= last_starts[:, None])
    classes = compute_prefix_classes(bwt, window, len(columns))[is_window]
    occurrences = np.bincount(
        classes, np.repeat(pieces["copies"].to_numpy(), last_starts - pads + 1)
    )
    is_duplicate = is_window.copy()
    is_duplicate[is_window] = occurrences[classes] > 1

    piece_indices, run_bounds = np.nonzero(
        np.diff(is_duplicate, axis=1, prepend=False, append=False)
    )
    run_bounds -= pads[piece_indices]
    spans = pieces.select(_PIECE_KEY_COLUMNS).take(piece_indices[::2])
    spans = spans.append_column("start", pa.array(run_bounds[::2], pa.int32()))
    return spans.append_column(
        "end", pa.array(run_bounds[1::2] + window - 1, pa.int32())
    )


def _get_mounted_scratch_dir(spark: SparkSession) -> str | None:
    """Return the shared scratch directory if it is on a mounted file system, otherwise None.

    HDFS and object stores cannot rewrite a file thousands of times per second. On those, a
    collection's segments (about 600 bytes per piece in total) stay in task memory.
    """
    scheme, _, path = Folder(spark, scratch_folder(spark)).uri().partition(":")
    return path if scheme == "file" else None
