import pytest
from pyspark.sql.functions import count

from lumbung.operators.ranking import (
    filter_max_rows,
    get_top_items_without_contact,
    dense_rank,
    get_top_actors,
    filter_top_ranks,
)
from tests.support.comparison import collect_sorted

SCHEMA = "item int, group string, n int"
TOTALS = [
    (1, "a", 9),
    (2, "a", 9),
    (3, "a", 7),
    (4, "a", 5),
    (5, None, 5),
    (6, None, None),
]


def collect_ranks(ranked_df):
    return {row.item: row["rank"] for row in ranked_df.collect()}


def test_top_ranks_keep_ties(frame):
    totals_df = frame(SCHEMA, TOTALS)
    assert collect_ranks(filter_top_ranks(totals_df, "n", 2)) == {1: 1, 2: 1, 3: 2}
    assert collect_ranks(filter_top_ranks(totals_df, "n", 1, by=["group"])) == {
        1: 1,
        2: 1,
        5: 1,
    }
    assert collect_ranks(filter_top_ranks(totals_df, "n", 5_000)) == {
        1: 1,
        2: 1,
        3: 2,
        4: 3,
        5: 3,
    }
    assert collect_sorted(filter_max_rows(totals_df, "n")) == TOTALS[:2]


@pytest.mark.parametrize(
    ("way", "expected"), [("desc", [1, 1, 2, 3, 1, 2]), ("asc", [3, 3, 2, 1, 1, 2])]
)
def test_dense_rank_puts_nulls_last(frame, way, expected):
    ranked_df = dense_rank(frame(SCHEMA, TOTALS), {"n": way}, by=["group"])
    assert collect_ranks(ranked_df) == dict(enumerate(expected, 1))


def test_top_actors_break_ties_by_id_and_exclude_nulls(frame):
    facts_df = frame("actor int", [(None,)] * 5 + [(3,), (3,), (2,), (2,), (1,)])
    assert collect_sorted(get_top_actors(facts_df, "actor", count("*"), 1)) == [(2,)]


def test_excludes_items_with_any_top_actor_contact(frame):
    contacts_df = frame(
        "item int, actor int", [(1, 7), (1, 8), (2, 7), (3, None), (None, 7)]
    )
    result_df = get_top_items_without_contact(
        frame(SCHEMA, TOTALS), "item", "n", contacts_df, frame("actor int", [(7,)])
    )
    assert collect_sorted(result_df) == [(3, "a", 7)]
