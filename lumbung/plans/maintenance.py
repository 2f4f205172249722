"""Incremental changes to stored members, loans, fines and transactions, without a full reload.

Each call is a separate, idempotent run that is safe to repeat or restart. It reads only its own
delivery and reports the ``inserted``, ``deleted`` and ``stored`` row counts per table (``objek``).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lumbung.bank.history import TransactionHistory
from lumbung.library.members import MEMBERS_TABLE, append_members
from lumbung.library.purge import FINES, LOANS, BranchMonths, append_loans, purge
from lumbung.library.tables import read_copies
from lumbung.sources.inline import inline_table
from lumbung.sources.raw import list_available_tables, read_table
from lumbung.sources.warehouse import Warehouse

TRANSACTIONS = "transaksi"
DELIVERY_TABLES = (MEMBERS_TABLE, LOANS, TRANSACTIONS)


def append_tables(
    warehouse: Warehouse, delivery: Mapping[str, DataFrame], number: int
) -> DataFrame:
    """Insert delivered rows whose ids are not yet stored, tagging members with the delivery number.

    Loans and transactions without a timestamp are quarantined, each only once.
    """
    if not delivery or not set(delivery) <= set(DELIVERY_TABLES):
        raise ValueError(
            f"a delivery holds one or more of {', '.join(DELIVERY_TABLES)}"
        )
    counts_before = _count_stored_rows(warehouse)
    if MEMBERS_TABLE in delivery:
        append_members(warehouse, delivery[MEMBERS_TABLE], number)
    if LOANS in delivery:
        append_loans(warehouse, delivery[LOANS])
    if TRANSACTIONS in delivery:
        TransactionHistory(warehouse.spark, warehouse.root).append(
            delivery[TRANSACTIONS]
        )
    return _summarize_changes(warehouse, counts_before)


def append_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tables: Sequence[str] | None = None,
    number: int = 1,
) -> DataFrame:
    """Append a delivery's members, loans with their fines, or transactions to the stored tables.

    The delivery is read from ``data_dir``. By default, every supported table in it is appended.
    """
    available = [
        table
        for table in list_available_tables(spark, data_dir)
        if table in DELIVERY_TABLES
    ]
    if missing := set(tables or ()) - set(available):
        raise ValueError(
            f"{data_dir} holds no delivery of {', '.join(sorted(missing))}"
        )
    delivery = {
        table: read_table(spark, data_dir, table) for table in tables or available
    }
    return append_tables(Warehouse(spark, out_dir), delivery, number)


def purge_loans(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    branch_months: BranchMonths = (),
) -> DataFrame:
    """Delete the stored loans of the given branch-months, and their fines, in one release.

    The book copies in ``data_dir`` map each loan to its branch. Later deliveries are not blocked.
    """
    warehouse = Warehouse(spark, out_dir)
    if not branch_months or LOANS not in warehouse.current().tables:
        raise ValueError("a purge needs branch_months and a folder with stored loans")
    counts_before = _count_stored_rows(warehouse)
    purge(warehouse, read_copies(spark, data_dir), branch_months)
    return _summarize_changes(warehouse, counts_before)


def _count_stored_rows(warehouse: Warehouse) -> dict[str, int]:
    library_counts = (
        warehouse.current().row_counts([MEMBERS_TABLE, LOANS, FINES]).drop("rejected")
    )
    history = TransactionHistory(warehouse.spark, warehouse.root).read()
    return dict(
        library_counts.union(history.agg(lit(TRANSACTIONS), F.count("*"))).collect()
    )


def _summarize_changes(
    warehouse: Warehouse, counts_before: Mapping[str, int]
) -> DataFrame:
    """Compare row counts before and after a run, assuming it only inserted or only deleted."""
    counts = [
        (
            table,
            max(count - counts_before[table], 0),
            max(counts_before[table] - count, 0),
            count,
        )
        for table, count in sorted(_count_stored_rows(warehouse).items())
    ]
    schema = "objek string, inserted bigint, deleted bigint, stored bigint"
    return inline_table(warehouse.spark, counts, schema)
