"""Rankings that preserve ties, and queries for top items that top actors never interacted with."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    desc_nulls_last,
    posexplode,
    sort_array,
)

from lumbung.functions.numeric import share_percent
from lumbung.operators.joins import lookup
from lumbung.operators.ordered import add_row_numbers
from lumbung.sources.scratch import materialize

# Up to this N, Spark limits each partition before the ranking shuffle, and top-N lists are broadcast.
MAX_SMALL_TOP_N = 1_000


def filter_top_ranks(
    totals: DataFrame,
    measure: str,
    n: int,
    by: Sequence[str] = (),
    output_col: str = "rank",
) -> DataFrame:
    """Keep the rows whose measure is among the top ``n`` distinct values, overall or per group.

    Adds the dense rank as ``output_col`` and drops rows with a null measure. Only distinct values
    are ranked and then joined back, so no single task has to hold a whole group or all tied rows.
    """
    totals = totals.filter(col(measure).isNotNull())
    if n > MAX_SMALL_TOP_N:
        return dense_rank(totals, {measure: "desc"}, by, output_col).filter(
            col(output_col) <= n
        )
    if by:
        totals = materialize(totals)
        rank = F.dense_rank().over(Window.partitionBy(*by).orderBy(desc(measure)))
        value_ranks = (
            totals.select(*by, measure).distinct().withColumn(output_col, rank)
        )
        return lookup(
            totals,
            value_ranks.filter(col(output_col) <= n),
            [*by, measure],
            match_nulls=True,
        )
    top_values = totals.select(measure).distinct().orderBy(desc(measure)).limit(n)
    value_ranks = top_values.agg(
        sort_array(collect_list(measure), asc=False).alias("levels")
    )
    value_ranks = value_ranks.select(posexplode("levels").alias(output_col, measure))
    ranked = totals.join(broadcast(value_ranks), measure)
    return ranked.select(*totals.columns, (col(output_col) + 1).alias(output_col))


def filter_max_rows(totals: DataFrame, measure: str) -> DataFrame:
    """Keep all rows tied for the maximum measure."""
    max_value = totals.agg(F.max(measure).alias(measure))
    return totals.join(broadcast(max_value), measure, "left_semi").select(
        *totals.columns
    )


def dense_rank(
    rows: DataFrame,
    order: dict[str, str],
    by: Sequence[str] = (),
    output_col: str = "rank",
) -> DataFrame:
    """Add a 1-based dense rank, overall or per group. Scales to groups of any size.

    ``order`` maps columns to ``asc`` or ``desc``; nulls sort last in both directions.
    """
    sort_functions = {"asc": asc_nulls_last, "desc": desc_nulls_last}
    rows = materialize(rows)
    sort_cols = [
        *by,
        *(sort_functions[direction](column) for column, direction in order.items()),
    ]
    value_ranks = add_row_numbers(
        rows.select(*by, *order).distinct(), sort_cols, output_col
    )
    ranked = lookup(rows, value_ranks, [*by, *order], match_nulls=True)
    if not by:
        return ranked.withColumn(output_col, col(output_col).cast("int"))
    group_starts = value_ranks.groupBy(*by).agg(F.min(output_col).alias("_first"))
    ranked = lookup(ranked, group_starts, by, match_nulls=True, skew_of=rows)
    return ranked.withColumn(
        output_col, (col(output_col) - col("_first") + 1).cast("int")
    ).drop("_first")


def get_top_actors(
    facts: DataFrame, actor_col: str, measure: Column, n: int
) -> DataFrame:
    """Return the top ``n`` non-null actors by the aggregate ``measure``, breaking ties by lower ID."""
    top_actors = (
        facts.filter(col(actor_col).isNotNull())
        .groupBy(actor_col)
        .agg(measure.alias("_measure"))
        .filter(col("_measure").isNotNull())
        .orderBy(desc("_measure"), actor_col)
        .limit(n)
        .select(actor_col)
    )
    return broadcast(top_actors) if n <= MAX_SMALL_TOP_N else top_actors


def get_top_items_without_contact(
    totals: DataFrame,
    item_col: str,
    measure: str,
    interactions: DataFrame,
    actors: DataFrame,
) -> DataFrame:
    """Return the items with the highest measure among those no one in ``actors`` interacted with.

    Args:
        totals: One row per ``item_col``, with its ``measure``.
        interactions: Item-actor pairs, such as purchases by customer or stock by site.
        actors: A single column of actors, as returned by ``get_top_actors``.
    """
    excluded_items = (
        interactions.join(actors, actors.columns, "left_semi")
        .select(item_col)
        .distinct()
    )
    return filter_max_rows(
        materialize(totals.join(excluded_items, item_col, "left_anti")), measure
    )


def shares(
    rows: DataFrame, group_col: str, condition: Column, min_size: int = 1
) -> DataFrame:
    """Return each non-null group's ``size``, ``matching`` row count and percentage ``share_pct``."""
    return (
        rows.filter(col(group_col).isNotNull())
        .groupBy(group_col)
        .agg(count("*").alias("size"), count_if(condition).alias("matching"))
        .filter(col("size") >= min_size)
        .withColumn("share_pct", share_percent("matching", "size"))
    )
