"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, expr

from lumbung.sources.files import Folder

# One scratch directory per application id.
_scratch_folders: dict[str, str] = {}

# Names of the scratch tables created so far in the innermost ``temporary_tables`` block.
_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("made_in_block")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be accessible to all executors.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lumbung-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, or a unique path under the shared directory if it is None."""
    if out_dir is not None:
        return str(out_dir).rstrip("/")
    return f"{shared_folder(spark)}/lumbung-output-{uuid4().hex}"


def scratch_folder(spark: SparkSession) -> str:
    """Return the application's scratch directory, which is deleted on application exit."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _scratch_folders:
        shared_dir = Folder(spark, shared_folder(spark))
        _scratch_folders[app_id] = shared_dir.create_temporary("lumbung-scratch")
    return _scratch_folders[app_id]


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each action's shuffle files as soon as the action completes.

    Peak disk usage of a multi-step job is then that of its largest step, not the sum of all steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block when it exits."""
    table_names: list[str] = []
    token = _scoped_scratch_paths.set(table_names)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for name in table_names:
            Folder(spark, scratch_folder(spark)).remove(name)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch table path, registered for cleanup in the current scope."""
    name = uuid4().hex
    _scoped_scratch_paths.get([]).append(name)
    return f"{scratch_folder(spark)}/{name}"


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it is computed only once.

    The result has no lineage, survives executor loss and has a known size. Unlike a checkpoint it
    is columnar, so downstream reads benefit from column pruning. Scratch tables last until the
    application or the enclosing ``temporary_tables`` block exits.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_counted(rows: DataFrame, where: str = "true") -> tuple[DataFrame, int]:
    """Materialize a DataFrame and, in the same pass, count the rows matching a SQL predicate."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, count_if(expr(where)).alias("rows"))
    )
    return materialized_df, observation.get["rows"]


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete intermediate tables and shuffle files."""
    with freeing_shuffles(spark), temporary_tables(spark):
        materialized_df = materialize(build_df())
        result_name = _scoped_scratch_paths.get().pop()
    _scoped_scratch_paths.get([]).append(result_name)
    return materialized_df
