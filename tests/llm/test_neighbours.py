from math import inf, isfinite, nan

import numpy as np
import pytest

from lumbung.llm.neighbours import build_index, search_index
from lumbung.llm.pruned_graph import RobustPruning, _encode_links, _decode_node
from lumbung.llm.queries import nearest_neighbours

SCHEMA = "vec_id bigint, embedding array<double>"


def random_unit_vectors(num_rows, dim, seed=0):
    vectors = np.random.default_rng(seed).normal(size=(num_rows, dim))
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def brute_force_neighbours(rows, count=5):
    """Return exact (query id, rank, neighbour id, score) tuples for ids divisible by 50."""
    valid_rows = {
        (vec_id, tuple(vector))
        for vec_id, vector in rows
        if vec_id is not None and vector and any(vector)
        if all(entry is not None and isfinite(entry) for entry in vector)
    }
    ids, vectors = map(np.array, zip(*sorted(valid_rows)))
    norms = np.sqrt((vectors**2).sum(axis=1))
    neighbours = []
    for query_idx in np.flatnonzero(ids % 50 == 0):
        scores = (vectors * vectors[query_idx]).sum(axis=1) / (norms * norms[query_idx])
        top_k = [n for n in np.lexsort([ids, -scores])[: count + 1] if n != query_idx][
            :count
        ]
        neighbours += [
            (ids[query_idx], rank, ids[n], scores[n]) for rank, n in enumerate(top_k, 1)
        ]
    return neighbours


def assert_neighbours_equal(result, expected):
    actual = result.collect()
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row.score for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-14
    )


def recall(result, expected):
    ground_truth = {(row[0], row[2]): row[3] for row in expected}
    actual = result.collect()
    hits = [row for row in actual if (row.query_id, row.vec_id) in ground_truth]
    assert len(actual) == len(ground_truth)
    assert all(
        abs(row.score - ground_truth[row.query_id, row.vec_id]) < 1e-14 for row in hits
    )
    return len(hits) / len(ground_truth)


@pytest.mark.parametrize("alpha", [1, 1.5])
def test_pruning_matches_reference_loop(alpha):
    vectors = random_unit_vectors(80, 4)
    candidate_ids = np.arange(20, 80)
    distances = 1 - vectors @ vectors.T
    candidates = np.sort(
        _encode_links(vectors[:20] @ vectors[candidate_ids].T, candidate_ids)
    )
    for node, links in enumerate(
        RobustPruning(8, alpha=alpha).prune(vectors, candidates)
    ):
        selected, node_distances = [], distances[node]
        for factor in (1, alpha):
            for candidate in sorted(
                set(candidate_ids) - set(selected), key=node_distances.take
            ):
                nearer = (
                    n for n in selected if node_distances[n] < node_distances[candidate]
                )
                if len(selected) < 8 and all(
                    factor * distances[n, candidate] > node_distances[candidate]
                    for n in nearer
                ):
                    selected.append(candidate)
        assert set(_decode_node(links)) - {-1} == set(selected)


@pytest.mark.parametrize("rows, degree", [(1, 4), (2, 1), (400, 1), (400, 6)])
def test_wide_beam_reaches_every_node_of_sparse_graph(rows, degree):
    graph = RobustPruning(degree, beam=8).build(random_unit_vectors(rows, 8))
    assert graph.edges.shape == (rows, degree)
    for node, edges in enumerate(graph.edges):
        assert node not in edges and len(set(edges[edges >= 0])) == (edges >= 0).sum()
    assert sorted(
        graph.nearest(random_unit_vectors(1, 8, seed=1), rows, rows)[0]
    ) == list(range(rows))


def test_sample_schema_and_recall(spark, sample_data, sample_rows):
    result = nearest_neighbours(spark, sample_data("sf0.1"))
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    rows = sample_rows("embeddings", ("vec_id", "embedding"), "sf0.1")
    assert recall(result, brute_force_neighbours(rows)) >= 0.98


@pytest.mark.parametrize("crowded", [0, 2_700])
def test_full_shard_recall_on_uniform_and_clustered_vectors(crowded):
    vectors = random_unit_vectors(8_392, 64)
    vectors[:crowded] = vectors[0] + vectors[:crowded] / 20
    vectors = np.random.default_rng(1).permutation(vectors)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    queries = vectors[:200]
    graph = RobustPruning().build(vectors[200:])
    expected = np.argsort(-queries @ graph.vectors.T)[:, :5]
    actual = graph.nearest(queries, 5, search_index.__kwdefaults__["beam"])
    assert len(graph.starts) < 100
    assert np.mean([len(set(a) & set(b)) for a, b in zip(expected, actual)]) / 5 >= 0.9


def test_edge_cases_match_brute_force(scattered, corpus_folder):
    vectors = random_unit_vectors(200, 6).tolist()
    rows = [
        (n, vectors[0] if n % 3 == 0 else vector) for n, vector in enumerate(vectors)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 6,
        *([value] + vectors[0][1:] for value in (None, nan, inf)),
    ]
    rows += [
        *zip(range(200, 500, 50), invalid_vectors),
        (None, vectors[50]),
        *rows[49:52],
    ]
    rows.append((-50, vectors[7]))
    result = nearest_neighbours(
        scattered, corpus_folder(embeddings=[*rows, (550, [1.0])])
    )
    assert_neighbours_equal(result, brute_force_neighbours(rows))


def test_returns_all_candidates_when_fewer_than_k(spark, corpus_folder):
    rows = [(0, [1.0, 0.0]), (7, [-2.0, 0.0]), (8, [0.0, 3.0])]
    actual = nearest_neighbours(spark, corpus_folder(embeddings=rows)).collect()
    assert actual == [(0, 1, 8, 0.0), (0, 2, 7, -1.0)]
    assert nearest_neighbours(spark, corpus_folder(embeddings=rows[:1])).collect() == []


def test_persisted_index_supports_appends_and_batched_search(scattered, frame, out_dir):
    rows = list(enumerate(random_unit_vectors(300, 5).tolist()))
    for batch in (rows[:200], rows[180:]):
        build_index(frame(SCHEMA, batch), shard_rows=16).write.mode("append").parquet(
            out_dir
        )
    index = scattered.read.parquet(out_dir)
    queries = frame(SCHEMA, rows[::50])
    assert_neighbours_equal(
        search_index(index, queries, 3, wave_bytes=200), brute_force_neighbours(rows, 3)
    )


def test_normalization_avoids_overflow_and_underflow(frame):
    df = frame(SCHEMA, [(1, [1e300, 1e300]), (2, [1e-300, 0.0])])
    scores = [row.score for row in search_index(build_index(df), df).collect()]
    assert scores == pytest.approx([0.5**0.5] * 2)
