import random
from collections import Counter
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, lit, spark_partition_id

from lumbung.operators.ordered import (
    number_groups,
    add_row_numbers,
    paginate,
    add_group_row_numbers,
    add_running_totals,
)
from tests.support.comparison import collect_sorted


def test_row_numbers_are_consecutive_and_restart_per_group(frame):
    rng = random.Random(2)
    rows = [
        (i, rng.choice([1, 1, 1, 2, 3, None]))
        for i in rng.sample(range(-500, 500), 600)
    ]
    order_by = [desc_nulls_last("group"), "id"]
    numbered_df = add_row_numbers(
        frame("id long, group int", rows), order_by, "n", start=11
    )

    expected, seen = [], []
    for n, (row_id, group) in enumerate(
        sorted(rows, key=lambda r: (-(r[1] or 0), r[0])), 11
    ):
        seen.append(group)
        expected.append((row_id, group, n, seen.count(group)))
    assert collect_sorted(
        add_group_row_numbers(numbered_df, ["group"], "n", "within")
    ) == sorted(expected)


@pytest.mark.parametrize("size", [0, 1, 400])
def test_running_totals_accumulate_across_partitions(frame, size):
    steps = random.Random(3).choices([-2, 0, 1, 5, None], k=size)
    df = frame("id int, step int", enumerate(steps))
    totals_df = add_running_totals(df, ["id"], {"total": col("step")})
    assert [row[2] for row in collect_sorted(totals_df)] == list(
        accumulate(step or 0 for step in steps)
    )


def test_running_totals_restart_per_group_and_shuffle_once(frame, capsys):
    rng, large_amount = random.Random(4), 10**31 + 1
    groups = rng.choices([None, "a", "hot", "y", "z"], [2, 1, 12, 1, 3], k=500)
    rows = [
        (n, group, rng.choice([large_amount, -7, 0])) for n, group in enumerate(groups)
    ]
    source = [(n, group, Decimal(f"{cents}e-2")) for n, group, cents in rows]
    source = frame("id int, group string, amount decimal(34,2)", source)
    totals_df = add_running_totals(
        source, ["id"], {"line": lit(1), "sum": col("amount")}, ["group"]
    )

    counts, sums, expected = Counter(), Counter(), []
    for _, group, cents in rows:
        counts[group] += 1
        sums[group] += cents
        expected.append((counts[group], Decimal(f"{sums[group]}e-2")))
    assert [row[3:] for row in collect_sorted(totals_df)] == expected
    totals_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert (
        max(row[1] for row in totals_df.groupBy(spark_partition_id()).count().collect())
        < 200
    )


@pytest.mark.parametrize("offset", [0, 9_990, 9_995, 11_995, 12_000])
def test_paginate_with_small_and_large_offsets(scattered, offset):
    page = paginate(
        scattered.range(12_000), [desc("id")], offset, 10, "position"
    ).collect()
    positions = range(offset + 1, min(offset + 10, 12_000) + 1)
    assert list(map(tuple, page)) == [
        (12_000 - position, position) for position in positions
    ]


@pytest.mark.parametrize("size", [0, 1, 500])
def test_groups_are_numbered_and_summed_across_partitions(frame, size):
    group_keys = random.Random(5).choices([None, 1, 2, 3, 4], [8, 1, 14, 1, 1], k=size)
    rows = sorted(enumerate(group_keys), key=lambda row: (row[1] or 0, row[0]))
    df = frame("id int, group int", rows[::-1])
    total = F.sum("id").alias("total")
    groups_df, members_df = number_groups(
        df, ["group"], ["id"], [total], "group_no", "row_no"
    )

    group_numbers = {
        group: n for n, group in enumerate(dict.fromkeys(row[1] for row in rows), 1)
    }
    assert collect_sorted(groups_df) == [
        (n, group, sum(row[0] for row in rows if row[1] == group))
        for group, n in group_numbers.items()
    ]
    assert collect_sorted(members_df) == sorted(
        (*row, group_numbers[row[1]], n) for n, row in enumerate(rows, 1)
    )
    assert all(
        row[1] < 200
        for row in members_df.groupBy(spark_partition_id()).count().collect()
    )
