from itertools import product

import pytest

from lumbung.operators.membership import mark_not_in, where_not_in
from tests.support.comparison import query, collect_sorted

LISTS = [[], [1], [None], [1, 1, None], [3, 4]]


def reference_not_in(value, in_list):
    list_sql = ", ".join("NULL" if entry is None else str(entry) for entry in in_list)
    value_sql = "NULL" if value is None else value
    return query(
        ".", f"SELECT {value_sql}::INT NOT IN (SELECT unnest([{list_sql}]::INT[]))"
    )[0][0]


def test_grouped_not_in_matches_sql_without_nested_loop_join(frame, capsys):
    rows = list(product([*range(len(LISTS)), None], [1, 2, None])) + [(3, 2)] * 100
    entries = [
        (group, value) for group, in_list in enumerate(LISTS) for value in in_list
    ]
    df = frame("g int, v int", rows)
    in_list_df = frame("g int, v int", [*entries, (None, 1)])
    marked_df = mark_not_in(df, in_list_df, "v", "is_absent", by=["g"])

    expected = {
        (g, v): reference_not_in(v, [] if g is None else LISTS[g]) for g, v in set(rows)
    }
    assert sorted(collect_sorted(marked_df), key=str) == sorted(
        ((*r, expected[r]) for r in rows), key=str
    )
    marked_df.explain()
    assert "NestedLoop" not in capsys.readouterr().out


@pytest.mark.parametrize("listed", LISTS[:4], ids=str)
def test_ungrouped_not_in_matches_sql_without_broadcast(frame, capsys, listed):
    filtered_df = where_not_in(
        frame("v int", zip([None, 1, 2])), frame("v int", zip(listed)), "v"
    )
    assert collect_sorted(filtered_df) == [
        (v,) for v in (None, 1, 2) if reference_not_in(v, listed)
    ]
    filtered_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
