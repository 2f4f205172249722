import pytest

from lumbung.llm.neighbour_recall import measure_recall
from lumbung.llm.neighbours import build_index, search_index
from lumbung.llm.pruned_graph import RobustPruning
from tests.llm.test_neighbours import (
    SCHEMA,
    assert_neighbours_equal,
    brute_force_neighbours,
    random_unit_vectors,
    recall,
)


def test_measured_recall_matches_brute_force_on_low_degree_graph(frame):
    rows = list(enumerate(random_unit_vectors(3000, 24).tolist()))
    edge_cases = [(None, rows[0][1]), (3000, None), (3050, [0.0] * 24), rows[50]]
    index = build_index(frame(SCHEMA, rows + edge_cases), RobustPruning(3, beam=4))
    queries = frame(SCHEMA, rows[::50] + edge_cases)
    expected = brute_force_neighbours(rows)
    assert_neighbours_equal(search_index(index, queries, beam=None), expected)

    narrow_beam, wide_beam = measure_recall(index, queries, beams=[3000, 12]).collect()
    assert narrow_beam.recall == pytest.approx(
        recall(search_index(index, queries, beam=12), expected)
    )
    assert narrow_beam.recall < 1 and narrow_beam.n_incomplete > 0
    assert wide_beam == (3000, 60, 300, 300, 1.0, 0)


def test_tied_neighbours_count_as_hits(frame):
    df = frame(SCHEMA, [(n, [2.0**n, 0.0]) for n in range(300)])
    assert measure_recall(build_index(df), df.limit(3), beams=[1]).first().recall == 1


def test_recall_is_null_for_empty_table(frame):
    df = frame(SCHEMA, [])
    assert measure_recall(build_index(df), df, beams=[8]).collect() == [
        (8, 0, 0, 0, None, 0)
    ]
