"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints.

Distances are computed exactly, tile by tile, using XOR and popcount. Fingerprints are sorted by
popcount before tiling. Tile pairs whose popcounts differ by more than the maximum distance are
skipped, because they cannot contain a match.

To avoid an all-pairs comparison, fingerprints are only compared within an LSH bucket (``cell``).
Fingerprints at most r bits apart agree on at least one of r + 1 bands, so bucketing once per band
misses no pairs. The cost is linear while buckets stay small: with 21-bit bands, up to about eight
billion distinct fingerprints. Beyond that, and within a skewed bucket, it is quadratic but
distributed across tasks.
"""

from collections.abc import Iterator
from itertools import islice, pairwise, repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from lumbung.llm.corpus import row_key, repartition_if_small, text_bytes
from lumbung.llm.sieve import bloom_lookup
from lumbung.llm.tasks import map_rows
from lumbung.operators.graphs import connected_components
from lumbung.operators.joins import lookup
from lumbung.sources.scratch import materialize, materialize_counted

_SEED = 42
_TILE_SIZE = 256


def group_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, the signed 64-bit ``fingerprint`` and ``component_id`` for each row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. ``component_id`` is
    the minimum ``doc_id`` in the connected component.

    Null and empty texts have a fingerprint of zero, which is matched like any other. Duplicate rows
    are preserved. ``component_id`` is null only if every id in the group is null. Long texts are
    processed in full. Other columns are ignored, regardless of name. Empty input returns no rows.
    """
    grouped = _assign_duplicate_groups(documents, shingle_words, max_distance)
    members = grouped.select("row.doc_id", "fingerprint", "group")
    component_ids = materialize(
        members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    )
    return lookup(members, component_ids, "group").drop("group")


def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``group_near_duplicates`` group.

    The row with the lowest id is kept, with nulls last and ties broken by row hash. Identical rows
    are reduced to one copy. Null and empty texts form one group, and long texts are processed in
    full. There are no reserved column names. Empty input returns no rows.
    """
    members = (
        _assign_duplicate_groups(documents, shingle_words, max_distance)
        .groupBy("group", "row")
        .count()
    )
    first_row = F.min(struct(isnull("row.doc_id"), "row"))["row"].alias("first")
    duplicate_groups = (
        members.groupBy("group")
        .agg(first_row, F.sum("count").alias("size"))
        .filter("size > 1")
    )
    duplicates = lookup(members, materialize(duplicate_groups), "group").filter(
        "row != first OR count > 1"
    )
    removals, num_repeated_keys = materialize_counted(
        duplicates.selectExpr("row", "row = first AS one_stays"), "one_stays"
    )

    keyed = documents.select(row_key(), struct("*").alias("document"))
    deduplicated = bloom_lookup(keyed, removals, "row", "left_anti")
    if num_repeated_keys:
        repeated_rows = bloom_lookup(
            keyed, removals.filter("one_stays"), "row", "left_semi"
        )
        representative = min_by("document", xxhash64(to_json("document")))
        deduplicated = deduplicated.union(
            repeated_rows.groupBy("row").agg(representative)
        )
    return deduplicated.select("document.*")


def compute_simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of a text as the bitwise majority of its word shingles' XXH64 hashes.

    ASCII letters are lower-cased first. A text shorter than ``shingle_words`` is a single shingle.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for chunk in np.array_split(hashes, len(hashes) // 65_536 + 1):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = 4_096
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connected components as the ``fingerprint``
    pairs within ``max_distance``. Each task emits only a spanning forest of the pairs it finds.

    Buckets skewed by many similar fingerprints are salted into slices, and each pair of slices is
    processed separately, so no task holds more than a few times ``bucket_size`` rows.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    distinct, count = materialize_counted(fingerprints.select("fingerprint").distinct())
    num_buckets = max(1, ceil(count / bucket_size))
    band_bounds = [64 * band // (max_distance + 1) for band in range(max_distance + 2)]
    bands = (
        shiftrightunsigned(shiftleft("fingerprint", low), 64 - high + low)
        for low, high in pairwise(band_bounds)
    )
    bucket_ids = (
        n * num_buckets + pmod(xxhash64(bits), lit(num_buckets))
        for n, bits in enumerate(bands)
    )
    bucketed = distinct.withColumn("cell", explode(array(*bucket_ids)))

    num_slices = F.ceil(F.count("*") / (2 * bucket_size)).alias("slices")
    skewed_buckets = materialize(
        bucketed.groupBy("cell").agg(num_slices).filter("slices > 1")
    )
    slice_pairs = (
        lookup(bucketed, skewed_buckets, "cell", "left")
        .fillna({"slices": 1})
        .withColumn("own", pmod(F.hash("fingerprint"), "slices"))
        .withColumn("met", explode(sequence(lit(0), col("slices") - 1)))
        .withColumns({"low": least("own", "met"), "high": greatest("own", "met")})
        .select("cell", "low", "high", "fingerprint", expr("own > met AS visitor"))
    )
    return slice_pairs.groupBy("cell", "low", "high").applyInArrow(
        lambda slice_pair: _build_spanning_links(slice_pair, max_distance),
        "one bigint, other bigint",
    )


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each ``row`` with its ``fingerprint`` and ``group`` (its component's minimum)."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    texts = repartition_if_small(documents).select(
        row_key(), text_bytes().alias("text")
    )
    fingerprints = materialize(
        map_rows(
            texts,
            lambda text: [compute_simhash(text, shingle_words)],
            "fingerprint bigint",
        )
    )
    components = connected_components(
        link_fingerprints(fingerprints, max_distance), "one", "other"
    )
    labels = materialize(
        components.select(col("node").alias("fingerprint"), "component")
    )
    group = coalesce("component", "fingerprint").alias("group")
    labelled = lookup(fingerprints, labels, "fingerprint", "left")
    return materialize(labelled.select("row", "fingerprint", group))


def _build_spanning_links(slice_pair: pa.Table, max_distance: int) -> pa.Table:
    """Compare two slices and return an edge from each non-root fingerprint to its component's root.
    ``visitor`` marks the right slice; if it is empty, the left slice is compared with itself.
    """
    fingerprints = slice_pair["fingerprint"].to_numpy().view(np.uint64)
    is_right = slice_pair["visitor"].to_numpy()
    fingerprints = fingerprints[np.lexsort((np.bitwise_count(fingerprints), is_right))]
    num_left = len(fingerprints) - np.count_nonzero(is_right)
    offset = num_left if is_right.any() else 0

    roots = np.arange(len(fingerprints))
    for left_indices, right_indices in find_close_pairs(
        fingerprints[:num_left], fingerprints[offset:], max_distance
    ):
        roots = _union_sets(roots, left_indices, right_indices + offset)
    has_parent = roots != np.arange(len(fingerprints))
    signed = fingerprints.view(np.int64)
    return pa.table({"one": signed[has_parent], "other": signed[roots[has_parent]]})


def find_close_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of value pairs within ``max_distance`` bits, one tile pair at a time.

    Both arrays must be unsigned and sorted by popcount.
    """
    left_counts, right_counts = (
        np.bitwise_count(side).astype(int) for side in (left, right)
    )
    for row in range(0, len(left), _TILE_SIZE):
        row_counts = left_counts[row : row + _TILE_SIZE]
        for column in range(0, len(right), _TILE_SIZE):
            column_counts = right_counts[column : column + _TILE_SIZE]
            if (
                column_counts[0] - row_counts[-1] > max_distance
                or row_counts[0] - column_counts[-1] > max_distance
            ):
                continue
            differences = (
                left[row : row + _TILE_SIZE, None]
                ^ right[None, column : column + _TILE_SIZE]
            )
            matches = np.flatnonzero(np.bitwise_count(differences) <= max_distance)
            yield row + matches // len(column_counts), column + matches % len(
                column_counts
            )


def _union_sets(
    roots: np.ndarray, left_indices: np.ndarray, right_indices: np.ndarray
) -> np.ndarray:
    """Apply union-find to the index pairs. ``roots`` maps each index to the minimum of its set."""
    while not np.array_equal(
        left_roots := roots[left_indices], right_roots := roots[right_indices]
    ):
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
    return roots
