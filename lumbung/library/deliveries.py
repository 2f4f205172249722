"""Batch ingestion of members and loans, with key constraints enforced across runs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from lumbung.library.members import MEMBER_DEFAULTS
from lumbung.operators.rules import foreign_key, require_values, unique
from lumbung.plans.deliveries import (
    validate_and_append,
    delivery_outcomes,
    erase_rows,
    retry_rejects,
)
from lumbung.plans.schema import Table
from lumbung.sources.inline import inline_table
from lumbung.sources.layout import Layout
from lumbung.sources.raw import list_available_tables, fingerprint_tables, read_table
from lumbung.sources.schemas import RAW_SCHEMAS
from lumbung.sources.warehouse import Warehouse

COPIES_TABLE = "eksemplar"
MEMBERS = Table(
    "anggota",
    RAW_SCHEMAS["anggota"],
    key=["anggota_id"],
    rules=[
        require_values("nomor_anggota", "email", "tanggal_daftar"),
        unique("nomor_anggota", reason="duplicate_number"),
        unique("email"),
    ],
)
LOANS = Table(
    "peminjaman",
    RAW_SCHEMAS["peminjaman"],
    key=["peminjaman_id"],
    rules=[
        require_values("tanggal_pinjam", "anggota_id", "eksemplar_id"),
        foreign_key("anggota_id", MEMBERS.name, cascade=True, reason="unknown_member"),
        foreign_key("eksemplar_id", COPIES_TABLE, reason="unknown_copy"),
    ],
    layout=Layout(order=("tanggal_pinjam", "peminjaman_id")),
)
TABLES = [MEMBERS, LOANS]


def append_run(
    warehouse: Warehouse,
    batch: Mapping[str, DataFrame],
    run: int,
    source_fingerprint: str = "",
) -> DataFrame:
    """Append members, loans or both as one run. A batch with loans must include the copies table.

    Returns the load outcome of every row ever delivered to the warehouse.
    """
    if (COPIES_TABLE if LOANS.name in batch else MEMBERS.name) not in batch:
        raise ValueError(
            f"a delivery holds {MEMBERS.name}, or {LOANS.name} and {COPIES_TABLE}, or all"
        )
    release = validate_and_append(
        warehouse, TABLES, batch, run, MEMBER_DEFAULTS, source_fingerprint
    )
    return delivery_outcomes(release, TABLES)


def checked_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, run: int = 1
) -> DataFrame:
    """Append a batch of members and loans, enforcing key constraints against all earlier runs.

    ``data_dir`` contains the batch, and each batch needs a unique ``run`` number. Members with a
    duplicate card number or email and loans with an unknown member or copy are quarantined, and
    can be resubmitted later. Stored rows are never updated. Returns, for every row ever delivered,
    the run that stored it and its first rejection reason.
    """
    supported_tables = (MEMBERS.name, LOANS.name, COPIES_TABLE)
    input_tables = tuple(
        table
        for table in list_available_tables(spark, data_dir)
        if table in supported_tables
    )
    batch = {table: read_table(spark, data_dir, table) for table in input_tables}
    source_fingerprint = (
        fingerprint_tables(spark, data_dir, input_tables) if input_tables else ""
    )
    return append_run(Warehouse(spark, out_dir), batch, run, source_fingerprint)


def erase_members(
    spark: SparkSession, data_dir: str, *, members: Sequence[int] = ()
) -> DataFrame:
    """Delete stored or quarantined members from the warehouse, cascading to their stored loans.

    ``data_dir`` is the warehouse root. Later batches may reuse the deleted members' card numbers
    and emails, and later loans that reference those members are quarantined. Returns the remaining
    and rejected row counts for each table.
    """
    members_to_delete = inline_table(
        spark, [(member_id,) for member_id in members], "anggota_id bigint"
    )
    release = erase_rows(Warehouse(spark, data_dir), TABLES, MEMBERS, members_to_delete)
    return release.row_counts(
        [t.name for t in TABLES if t.name in release.tables]
    ).orderBy("objek")


def retry_waiting(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, run: int = 2
) -> DataFrame:
    """Retry quarantined members and loans, storing those that now pass validation.

    ``data_dir`` provides the current copies table, and the retry needs a unique ``run`` number.
    Returns the load outcome of every row, like ``checked_append``.
    """
    reference_tables = {COPIES_TABLE: read_table(spark, data_dir, COPIES_TABLE)}
    return delivery_outcomes(
        retry_rejects(Warehouse(spark, out_dir), TABLES, run, reference_tables), TABLES
    )


def member_purge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete inactive members and their loans, then retry rows quarantined for key conflicts.

    Members and loans are loaded as run 1. After the delete, run 2 retries the members rejected for
    a duplicate card number or email, and their loans. Members with a null ``aktif`` flag are kept.
    Returns, for every remaining row, the run that stored it and its first rejection reason.
    """
    warehouse = Warehouse(spark, out_dir)
    checked_append(spark, data_dir, warehouse.root, run=1)
    inactive_members = (
        warehouse.current().read_with_rejects(MEMBERS.name).filter("NOT aktif")
    )
    erase_rows(warehouse, TABLES, MEMBERS, inactive_members)
    return retry_waiting(spark, data_dir, warehouse.root, run=2)
