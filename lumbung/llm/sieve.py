"""Bloom filter joins that avoid shuffling the full corpus when only a few documents match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from lumbung.operators.joins import fits_broadcast, lookup
from lumbung.sources.scratch import materialize

# Caps the broadcast bitset at 16 MB. A saturated filter only produces more false positives.
MAX_WORDS = 1 << 21


def build_bloom_words(hashes: DataFrame, num_words: int) -> DataFrame:
    """Build a Bloom filter of ``num_words`` 64-bit words, setting one bit per ``hash`` value.

    The low six bits of a hash select the position in ``bits``, and the rest select the ``word``.
    """
    bits = expr("bit_or(shiftleft(1L, int(hash & 63))) AS bits")
    return hashes.groupBy(_word_index(col("hash"), num_words).alias("word")).agg(bits)


def bloom_lookup(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: str,
    *,
    drop_copies: bool = False,
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Join like ``lookup``, optimised for wide rows that rarely match a materialised ``table``.

    Rows rejected by the table's Bloom filter cannot match and bypass the join. With
    ``drop_copies``, rows that pass the filter are deduplicated by key, including false positives.
    Each task deduplicates before the shuffle, so ``df`` contributes no hot keys to the join.
    """
    if fits_broadcast(table) and not drop_copies:
        return lookup(df, table, key, how)
    with_filter, may_match = _join_bloom_filter(df, table, key)
    candidates = with_filter.filter(may_match).select(df.columns)
    if drop_copies:
        candidates = candidates.dropDuplicates([key])
        skew_of = table
    joined = lookup(candidates, table, key, how, skew_of=skew_of)
    if how in ("inner", "left_semi"):
        return joined
    unmatched = with_filter.filter(~may_match).select(df.columns)
    return joined.unionByName(unmatched, allowMissingColumns=True)


def bloom_prefilter(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is in a materialised ``table``, plus false positives, with no shuffle."""
    with_filter, may_match = _join_bloom_filter(df, table, key)
    return with_filter.filter(may_match).select(df.columns)


def _join_bloom_filter(
    df: DataFrame, table: DataFrame, key: str
) -> tuple[DataFrame, Column]:
    """Return ``df`` joined to the table's Bloom filter, along with the membership predicate."""
    num_words = min(table.count() + 1, MAX_WORDS)
    key_hash = xxhash64(key)
    bloom = materialize(
        build_bloom_words(table.select(key_hash.alias("hash")), num_words)
    )
    with_filter = df.join(
        broadcast(bloom), _word_index(key_hash, num_words) == bloom["word"], "left"
    )
    return with_filter, getbit(
        bloom["bits"], key_hash.bitwiseAND(63).cast("int")
    ).eqNullSafe(1)


def _word_index(key_hash: Column, num_words: int) -> Column:
    return pmod(shiftright(key_hash, 6), lit(num_words))
