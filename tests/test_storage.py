from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error
from lumbung.sources.inline import inline_table
from lumbung.sources.layout import Layout
from lumbung.sources.scratch import (
    materialize,
    materialize_and_clean_up,
    scratch_folder,
    shared_folder,
)
from lumbung.sources.warehouse import Warehouse
from tests.support.comparison import collect_sorted

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def test_failed_release_leaves_tables_unchanged(spark, out_dir):
    warehouse = Warehouse(spark, out_dir)
    warehouse.publish({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(Exception, match="stopped"):
        failing_df = spark.range(5).filter(raise_error("stopped").isNull())
        warehouse.publish({"a": spark.range(5), "b": failing_df})
    current_release = Warehouse(spark, out_dir).current()
    assert collect_sorted(current_release.row_counts(["a", "b"])) == [
        ("a", 1, 0),
        ("b", 1, 0),
    ]


def test_table_can_be_overwritten_from_its_previous_version(spark, out_dir):
    warehouse = Warehouse(spark, out_dir)
    first_version_df = warehouse.publish({"t": spark.range(2)}).read("t")
    for _ in range(6):
        warehouse.publish(
            {"t": warehouse.current().read("t").selectExpr("id + 1 AS id")}
        )
    assert collect_sorted(Warehouse(spark, out_dir).current().read("t")) == [(6,), (7,)]
    assert collect_sorted(first_version_df) == [(0,), (1,)]


def test_second_concurrent_commit_fails(spark, out_dir):
    with pytest.raises(FileExistsError), Warehouse(spark, out_dir).release():
        Warehouse(spark, out_dir).publish({"t": spark.range(1)})
    assert "t" in Warehouse(spark, out_dir).current().tables


@pytest.mark.parametrize("partition", ["month", None])
def test_only_affected_files_are_rewritten(scattered, frame, out_dir, partition):
    schema = "id int, month date"
    layout = Layout(partition, ("id",))
    rows = [(n, [JANUARY, FEBRUARY, None][n % 3]) for n in range(40)]
    with Warehouse(scattered, out_dir).release() as release:
        original_files = set(
            release.replace("t", frame(schema, rows), layout).inputFiles()
        )
        release.rewrite(
            "t", lambda df: df.filter("id = 2"), lambda df: df.filter("id != 2"), layout
        )
        assert (
            len(original_files) > 3
            and len(original_files - set(release.read("t").inputFiles())) == 1
        )
        release.rewrite(
            "t",
            lambda df: df.filter("id > 37"),
            lambda df: df.filter("id <= 37"),
            layout,
        )
        release.append("t", frame(schema, [(99, JANUARY)]), layout)
    expected = [*rows[:2], *rows[3:38], (99, JANUARY)]

    with Warehouse(scattered, out_dir).release() as release:
        assert collect_sorted(release.read("t")) == expected
        with pytest.raises(ValueError, match="schema"):
            release.append("t", frame("id string, month date", []), layout)
        with pytest.raises(ValueError, match="compact"):
            release.location("t")
        release.compact("t")
    assert collect_sorted(scattered.read.parquet(release.location("t"))) == expected


def test_rows_with_reject_reason_are_quarantined(scattered, frame, out_dir):
    schema = "id int, reject_reason string"
    tables = {
        "mixed": frame(schema, [(1, None), (2, "bad")]),
        "empty": frame(schema, []),
    }
    release = Warehouse(scattered, out_dir).publish(tables)
    assert collect_sorted(release.read("mixed")) == [(1,)]
    assert collect_sorted(release.read("mixed_rejects")) == [(2, "bad")]
    assert collect_sorted(release.row_counts(list(tables))) == [
        ("empty", 0, 0),
        ("mixed", 1, 1),
    ]


def test_inline_table_preserves_special_characters(spark):
    rows = list(enumerate(["it's", "back\\slash", "{braces}", "", None]))
    assert collect_sorted(inline_table(spark, rows, "id int, text string")) == rows
    assert inline_table(spark, [], "id int, text string").count() == 0


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in file for file in materialize(spark.range(3)).inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_materialize_and_clean_up_removes_intermediate_tables(spark):
    def build_result():
        intermediate_df = materialize_and_clean_up(
            spark, lambda: materialize(existing_df).filter("id > 0")
        )
        return intermediate_df.filter("id < 3")

    existing_df = materialize(spark.range(5))
    scratch_dir = Path(scratch_folder(spark).removeprefix("file:"))
    paths_before = set(scratch_dir.iterdir())
    assert collect_sorted(materialize_and_clean_up(spark, build_result)) == [(1,), (2,)]
    assert (
        len(set(scratch_dir.iterdir()) - paths_before) == 1 and existing_df.count() == 5
    )
