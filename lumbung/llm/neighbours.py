"""Approximate nearest-neighbour search by cosine similarity over a sharded graph index.

Each task builds bounded-size shards from its own partition, so the build needs no shuffle and
frequent vectors cannot skew shard sizes. The index is a regular table with one row per shard, so it
can be saved, reused and extended with a union. Queries are broadcast to all shards in bounded-size
batches (waves). Beam search candidates are rescored exactly and merged into a global top k.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, exists, lit, size

from lumbung.llm.corpus import repartition_if_small
from lumbung.llm.pruned_graph import ProximityGraph, RobustPruning
from lumbung.llm.vectors import (
    as_list,
    as_matrix,
    rebatch,
    is_finite,
    most_common_length,
)
from lumbung.operators.ordered import add_row_numbers_unsorted
from lumbung.sources.inline import inline_table
from lumbung.sources.scratch import materialize

_RESULTS_SCHEMA = "query_id bigint, vec_id bigint, score double"

# Number of queries whose candidates in a shard are scored together.
_SCORING_BATCH_SIZE = 1024


def build_index(
    embeddings: DataFrame,
    method: RobustPruning = RobustPruning(),
    *,
    shard_rows: int = 8192,
) -> DataFrame:
    """Build an index over rows of ``vec_id`` and ``embedding`` and return the materialised shards.

    Rows are dropped if their ID is null, or their vector is null, empty or all zeros, contains a
    null or non-finite value, or does not have the most common dimension. Within a shard, identical
    vectors share one node that lists all their IDs. Other columns are ignored, regardless of their
    names. Empty input produces an empty index.
    """
    if shard_rows < 1:
        raise ValueError("shard_rows must be positive")
    valid_df = _filter_valid_embeddings(embeddings)
    dim, _ = most_common_length(valid_df, "vector")

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_build_shard(batch, method) for batch in rebatch(batches, shard_rows))

    schema = f"""length int, vectors {dict(valid_df.dtypes)["vector"]}, ids array<bigint>,
        id_bounds array<bigint>, edges array<int>, starts array<int>"""
    return materialize(
        repartition_if_small(valid_df.filter(size("vector") == dim)).mapInArrow(
            build_shards, schema
        )
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    count: int = 5,
    *,
    beam: int | None = 96,
    wave_bytes: int = 32 << 20,
) -> DataFrame:
    """Find the ``count`` nearest neighbours of each query row (``vec_id``, ``embedding``).

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the cosine similarity of the
    original vectors in double precision. A wider ``beam`` improves recall but is slower; None runs
    an exact brute-force search. At most ``wave_bytes`` of queries are broadcast at a time.

    Rows with the query's own ID are excluded, ties go to the smaller ID, and if there are fewer
    than ``count`` candidates all are returned. Duplicate rows on either side count once; different
    queries with the same ID share one result list. Queries that would be invalid as index rows get
    no results. Either table may be empty, and other columns are ignored, regardless of their names.
    """
    if count < 1 or (beam is not None and beam < 1):
        raise ValueError("count and beam must be positive")
    spark, (min_dim, dim) = (
        index.sparkSession,
        index.agg(F.min("length"), F.max("length")).first(),
    )
    if min_dim != dim:
        raise ValueError("the index holds vectors of different lengths")
    queries = _filter_valid_embeddings(queries).filter(size("vector") == lit(dim))
    queries = add_row_numbers_unsorted(queries, "number", start=0)
    wave_rows = max(1, wave_bytes // (8 + 8 * (dim or 0)))

    wave_results = [inline_table(spark, [], _RESULTS_SCHEMA)]
    for offset in range(0, queries.count(), wave_rows):
        query_batch = queries.filter(
            col("number").between(offset, offset + wave_rows - 1)
        ).toArrow()
        wave = spark.sparkContext.broadcast(
            (query_batch["vec_id"].to_numpy(), as_matrix(query_batch["vector"]))
        )
        candidates_df = index.mapInArrow(
            partial(_search_shards, wave=wave, count=count, beam=beam), _RESULTS_SCHEMA
        )
        wave_results.append(
            materialize(_top_k_per_query(candidates_df, count).drop("rank"))
        )
        wave.destroy()
    top_k_df = _top_k_per_query(reduce(DataFrame.union, wave_results), count)
    return top_k_df.select("query_id", "rank", "vec_id", "score").orderBy(
        "query_id", "rank"
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    is_float32 = dict(embeddings.dtypes)["embedding"] == "array<float>"
    vectors_df = embeddings.select(
        col("vec_id").cast("bigint"),
        col("embedding")
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector"),
    )
    is_nonzero = exists("vector", lambda x: x != 0)
    return vectors_df.filter(
        col("vec_id").isNotNull() & is_finite("vector") & is_nonzero
    )


def _top_k_per_query(candidates_df: DataFrame, count: int) -> DataFrame:
    """Keep the top ``count`` rows per query. Spark applies the limit in each task before the shuffle."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        candidates_df.withColumn("rank", rank).filter(col("rank") <= count).distinct()
    )


def _build_shard(batch: pa.RecordBatch, method: RobustPruning) -> pa.RecordBatch:
    vectors, nodes = np.unique(as_matrix(batch["vector"]), axis=0, return_inverse=True)
    nodes, ids = np.unique(
        np.stack([nodes.ravel(), batch["vec_id"].to_numpy()]), axis=1
    )
    graph = method.build(_l2_normalize(vectors))
    arrays = {
        "vectors": vectors,
        "ids": ids,
        "id_bounds": nodes.searchsorted(np.arange(len(vectors) + 1)),
        "edges": graph.edges,
        "starts": graph.starts,
    }
    dim = pa.array([vectors.shape[1]], pa.int32())
    return pa.record_batch({"length": dim} | {k: as_list(v) for k, v in arrays.items()})


def _search_shards(
    shards: Iterator[pa.RecordBatch], wave: Broadcast, count: int, beam: int | None
) -> Iterator[pa.RecordBatch]:
    query_ids, queries = wave.value
    # Graph distances are single precision, so fetch extra candidates for exact rescoring.
    unit_queries = _l2_normalize(queries)
    n_candidates = 2 * count + 2
    for shard in rebatch(shards, 1):
        vectors, ids, id_bounds, edges, starts = (
            shard[name].flatten().to_numpy()
            for name in ("vectors", "ids", "id_bounds", "edges", "starts")
        )
        vectors = vectors.reshape(-1, queries.shape[1])
        graph = ProximityGraph(
            _l2_normalize(vectors), edges.reshape(len(vectors), -1), starts
        )
        vectors = _rescale_vectors(vectors)
        for offset in range(0, len(queries), _SCORING_BATCH_SIZE):
            batch_slice = slice(offset, offset + _SCORING_BATCH_SIZE)
            if beam is None:
                nodes = _brute_force_knn(
                    _rescale_vectors(queries[batch_slice]), vectors, n_candidates
                )
            else:
                nodes = graph.nearest(unit_queries[batch_slice], n_candidates, beam)
            scores = _cosine_similarities(
                _rescale_vectors(queries[batch_slice])[:, None], vectors[nodes]
            )
            yield _select_top_k_rows(
                query_ids[batch_slice], nodes, scores, ids, id_bounds, count
            )


def _brute_force_knn(
    queries: np.ndarray, vectors: np.ndarray, count: int
) -> np.ndarray:
    """Return a shard's ``count`` nearest nodes for each query in a batch, unsorted."""
    distances = queries @ (vectors.T / -np.linalg.norm(vectors, axis=1))
    return distances.argpartition(min(count, len(vectors)) - 1, axis=1)[:, :count]


def _select_top_k_rows(
    query_ids: np.ndarray,
    nodes: np.ndarray,
    scores: np.ndarray,
    ids: np.ndarray,
    id_bounds: np.ndarray,
    count: int,
) -> pa.RecordBatch:
    """Expand each query's scored nodes into its top ``count`` rows. Only a node's ``count + 1``
    smallest IDs can qualify; the extra one allows for excluding the query's own ID."""
    id_positions = id_bounds[nodes, None] + np.arange(count + 1)
    candidate_ids = ids.take(id_positions, mode="clip")
    is_valid = (id_positions < id_bounds[nodes + 1, None]) & (
        candidate_ids != query_ids[:, None, None]
    )
    scores = np.where(is_valid, scores[:, :, None], -np.inf).reshape(len(nodes), -1)
    candidate_ids = candidate_ids.reshape(scores.shape)
    top_k = np.lexsort([candidate_ids, -scores])[:, :count]
    candidate_ids, scores = (
        np.take_along_axis(values, top_k, axis=1) for values in (candidate_ids, scores)
    )
    rows, ranks = np.nonzero(scores > -np.inf)
    return pa.record_batch(
        {
            "query_id": query_ids[rows],
            "vec_id": candidate_ids[rows, ranks],
            "score": scores[rows, ranks],
        }
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to roughly unit length by a power of two, which is exact and avoids overflow when squaring."""
    exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    return np.ldexp(vectors.astype(np.float64), -exponents)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    rescaled = _rescale_vectors(vectors)
    return (rescaled / np.linalg.norm(rescaled, axis=1, keepdims=True)).astype(
        np.float32
    )


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute cosine similarities without a matrix product, so identical vectors score the same in every shard."""
    norm_products = np.linalg.norm(left, axis=-1) * np.linalg.norm(right, axis=-1)
    return (left * right).sum(axis=-1) / norm_products
