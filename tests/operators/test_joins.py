import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from lumbung.operators.joins import (
    HOT_KEY_ROWS_CONF,
    fits_broadcast,
    lookup,
    with_group_aggregates,
)
from tests.support.comparison import collect_sorted

SKEWED_KEYS = [1] * 700 + [None] * 500 + [99] * 400 + list(range(50))
TABLE = [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (77, "e")]


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_preserves_join_results(frame, how, match_nulls):
    expected = []
    for row in enumerate(SKEWED_KEYS):
        matches = [
            name
            for key, name in TABLE
            if key == row[1] and (match_nulls or key is not None)
        ]
        if how in ("inner", "left"):
            expected += [(*row, name) for name in matches or [None] * (how == "left")]
        elif bool(matches) == (how == "left_semi"):
            expected.append(row)
    df = frame("id int, key int", enumerate(SKEWED_KEYS))
    lookup_df = frame("key int, name string", TABLE)
    assert not fits_broadcast(lookup_df)
    assert (
        collect_sorted(lookup(df, lookup_df, "key", how, match_nulls=match_nulls))
        == expected
    )


@pytest.mark.parametrize(
    "hot_row", ["id, 5", "id, NULL", "1, 5"], ids=["key", "null", "copies"]
)
def test_hot_key_is_spread_across_partitions(spark, hot_row):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "30")
    session.conf.set(HOT_KEY_ROWS_CONF, "1000")
    hot_key_df = session.range(30_000, numPartitions=50).selectExpr(*hot_row.split(","))
    df = session.range(60_000).selectExpr("id", "id AS key").union(hot_key_df)
    joined_df = lookup(df, session.range(90_000).toDF("key"), "key", "left")
    partition_sizes = joined_df.groupBy(spark_partition_id()).count().collect()
    assert sum(size for _, size in partition_sizes) == 90_000
    assert max(size for _, size in partition_sizes) < 9_000


def test_only_small_tables_are_broadcast(spark):
    assert fits_broadcast(spark.range(1_000))
    assert not fits_broadcast(spark.range(10**9))


def test_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="right"):
        lookup(spark.range(1), spark.range(1), "id", "right")


def test_uniform_keys_skip_salting_and_full_count(scattered, capsys):
    df = scattered.range(5_000).toDF("key")
    lookup(df, scattered.range(9).toDF("key"), "key").explain()
    plan = capsys.readouterr().out
    assert "_salt" not in plan and "Aggregate" not in plan


@pytest.mark.parametrize(
    "keys", [SKEWED_KEYS, [None, 1, None, 1, 2], []], ids=["hot", "even", "empty"]
)
def test_group_aggregates_are_added_to_every_row(frame, keys):
    df = frame("id int, key int", enumerate(keys))
    result_df = with_group_aggregates(
        df, "key", {"size": F.count("*"), "least": F.min("id")}
    )
    assert collect_sorted(result_df) == [
        (n, k, keys.count(k), keys.index(k)) for n, k in enumerate(keys)
    ]


def test_group_aggregates_use_one_shuffle_that_excludes_hot_keys(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "30")
    session.conf.set(HOT_KEY_ROWS_CONF, "1000")
    df = session.range(90_000, numPartitions=10).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    result_df = with_group_aggregates(df, "key", {"size": F.count("*")})
    result_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    partition_stats = (
        result_df.groupBy(spark_partition_id())
        .agg(F.count("*"), F.max("size"))
        .collect()
    )
    assert sum(count for _, count, _ in partition_stats) == 90_000
    assert max(count for _, count, _ in partition_stats) <= 3_000
    assert {size for *_, size in partition_stats} == {1, 30_000}
