"""Incremental loading of sites and people that reference each other and arrive in any order."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lumbung.plans.deliveries import (
    validate_and_append,
    delivery_outcomes,
    retry_rejects,
)
from lumbung.sources.raw import list_available_tables, fingerprint_tables, read_table
from lumbung.sources.warehouse import Warehouse
from lumbung.staff.sites import PEOPLE, SITES, STAFF, with_managers


def append_run(
    warehouse: Warehouse, delivery: Mapping[str, DataFrame], run: int, source: str = ""
) -> DataFrame:
    """Append DataFrames of sites, people or both as a single run.

    If the sites have no ``manager_id`` column, each is assigned its lowest-id driver from the same
    delivery, if any. Returns the load outcome of every row ever delivered to the warehouse.
    """
    sites = delivery.get(SITES.name)
    people = delivery.get(PEOPLE.name)
    if sites is None and people is None:
        raise ValueError(f"a delivery holds {SITES.name}, {PEOPLE.name} or both")
    if sites is not None and people is not None and "manager_id" not in sites.columns:
        delivery = {**delivery, SITES.name: with_managers(sites, people)}
    stored = validate_and_append(
        warehouse, STAFF.tables, delivery, run, {"manager_id": None}, source
    )
    return delivery_outcomes(stored, STAFF.tables)


def site_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, run: int = 1
) -> DataFrame:
    """Append a delivery of sites and people, which may reference each other and earlier runs.

    ``data_dir`` holds one delivery, and each delivery needs a unique ``run`` number. Validation
    matches ``site_load``: an invalid row is quarantined along with all new rows that depend on it.
    Stored rows are immutable. Returns, for every row ever delivered, the run that stored it and
    its first reject reason.
    """
    table_names = tuple(
        table
        for table in list_available_tables(spark, data_dir)
        if table in STAFF.inputs
    )
    delivery = {table: read_table(spark, data_dir, table) for table in table_names}
    fingerprint = (
        fingerprint_tables(spark, data_dir, table_names) if table_names else ""
    )
    return append_run(Warehouse(spark, out_dir), delivery, run, fingerprint)


def retry_waiting(spark: SparkSession, data_dir: str, *, run: int = 2) -> DataFrame:
    """Load quarantined sites and people whose manager, supervisor and site references now resolve.

    ``data_dir`` is the warehouse root, and the retry needs a unique ``run`` number. Returns the
    load outcome of every row, like ``site_append``.
    """
    stored = retry_rejects(Warehouse(spark, data_dir), STAFF.tables, run)
    return delivery_outcomes(stored, STAFF.tables)
