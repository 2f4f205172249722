"""Recall evaluation for a graph index, using the caller's own vectors and queries."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from lumbung.llm.neighbours import search_index
from lumbung.sources.scratch import materialize


def measure_recall(
    index: DataFrame,
    queries: DataFrame,
    count: int = 5,
    *,
    beams: Sequence[int] = (24, 48, 96),
) -> DataFrame:
    """Measure recall against an exact brute-force search for each beam width in ``beams``.

    Returns one row per ``beam`` with ``n_queries`` (queries that have a candidate), ``n_true``
    (their true neighbours), ``n_found`` (true neighbours retrieved), ``recall`` and ``n_incomplete``
    (queries that miss any). A row that ties with a query's last true neighbour counts as a hit.

    Invalid and duplicate rows are handled as in ``search_index``. If either table is empty, the
    counts are zero and recall is null. The exact search is O(queries * rows) and runs in batches.
    """
    if not beams:
        raise ValueError("give at least one beam")
    exact_by_query = search_index(index, queries, count, beam=None).groupBy("query_id")
    ground_truth_df = materialize(
        exact_by_query.agg(F.count("*").alias("n_true"), F.min("score").alias("least"))
    )

    def evaluate_beam(beam: int) -> DataFrame:
        results_df = search_index(index, queries, count, beam=beam)
        hits_df = (
            ground_truth_df.join(results_df, "query_id", "left")
            .groupBy("query_id", "n_true")
            .agg(count_if(col("score") >= col("least")).alias("n_found"))
        )
        return hits_df.selectExpr(
            f"{beam:d} AS beam",
            "count(*) AS n_queries",
            "coalesce(sum(n_true), 0) AS n_true",
            "coalesce(sum(n_found), 0) AS n_found",
            "sum(n_found) / sum(n_true) AS recall",
            "count_if(n_found < n_true) AS n_incomplete",
        )

    return reduce(DataFrame.union, map(evaluate_beam, beams)).orderBy("beam")
