"""Cascading deletion of closed accounts and their dependent rows from the warehouse."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    col,
    concat_ws,
    count_if,
    explode,
    lit,
    posexplode,
    size,
)

from lumbung.bank.alerts import ALERTS
from lumbung.bank.lending import LOANS
from lumbung.bank.loans import INSTALMENTS
from lumbung.bank.tables import read_accounts, read_requests
from lumbung.functions.numeric import ascending_sequence
from lumbung.operators.maintenance import conform_to_schema
from lumbung.operators.rules import foreign_key
from lumbung.plans.cascade import delete_cascading
from lumbung.plans.schema import Table
from lumbung.session import run_in_parallel
from lumbung.sources.inline import inline_table
from lumbung.sources.layout import Layout
from lumbung.sources.warehouse import Release, Warehouse

ACCOUNTS = "rekening"
CARDS = "kartu"
TRANSACTIONS = "transaksi"
# The status of a closed account.
STATUS_CLOSED = "DITUTUP"

_ACCOUNT_FOREIGN_KEY = foreign_key("rekening_id", ACCOUNTS, cascade=True)

# Card and loan ids may be null or duplicated, so both tables are keyed by account id and array
# position. Every row inherits the branch id of its parent account or transaction.
TABLES = (
    Table(
        ACCOUNTS,
        """rekening_id bigint, nomor_rekening string, nasabah_id bigint, cabang_id bigint,
           tanggal_buka date, saldo decimal(20,2), status string""",
        key=["rekening_id"],
    ),
    Table(
        CARDS,
        """rekening_id bigint, position int, cabang_id bigint, kartu_id bigint, tanggal_terbit date,
           tanggal_kedaluwarsa date, status string""",
        key=["rekening_id", "position"],
        rules=[_ACCOUNT_FOREIGN_KEY],
    ),
    Table(
        LOANS,
        """loan_key string, rekening_id bigint, cabang_id bigint, pinjaman_id bigint,
           jumlah_pinjaman decimal(20,2), suku_bunga decimal(8,4), tenor int,
           tanggal_pencairan timestamp_ntz, status string, skor_kredit int,
           pendapatan_bulanan decimal(20,2), rasio_utang decimal(8,4)""",
        key=["loan_key"],
        rules=[_ACCOUNT_FOREIGN_KEY],
    ),
    Table(
        INSTALMENTS,
        "loan_key string, angsuran_ke int, cabang_id bigint, tanggal_jatuh_tempo date",
        key=["loan_key", "angsuran_ke"],
        rules=[foreign_key("loan_key", LOANS, cascade=True)],
    ),
    Table(
        TRANSACTIONS,
        """transaksi_id bigint, nasabah_id bigint, rekening_id bigint, cabang_id bigint,
           kode_jenis int, kode_channel int, tanggal_transaksi timestamp_ntz, jumlah decimal(20,2),
           status string, keterangan string, rekening_penerima_id bigint, merchant_id bigint,
           kategori_merchant string""",
        key=["transaksi_id"],
        rules=[
            _ACCOUNT_FOREIGN_KEY,
            foreign_key("rekening_penerima_id", ACCOUNTS, "rekening_id", cascade=True),
        ],
        layout=Layout(order=("rekening_id", "transaksi_id")),
    ),
    Table(
        ALERTS,
        """transaksi_id bigint, position int, cabang_id bigint, tingkat_risiko string,
           tanggal_alert timestamp_ntz, risk_score decimal(8,2), status string""",
        key=["transaksi_id", "position"],
        rules=[foreign_key("transaksi_id", TRANSACTIONS, cascade=True)],
    ),
)


def store_accounts(
    warehouse: Warehouse, accounts: DataFrame, transactions: DataFrame
) -> Release:
    """Normalize raw accounts and deduplicated transactions into six tables and publish them."""
    loan_key = concat_ws("/", "rekening_id", "position")
    loans = _explode_child_rows(accounts, "rekening_id", "pinjaman").withColumn(
        "loan_key", loan_key
    )
    instalments = loans.withColumn(
        "angsuran_ke", explode(ascending_sequence(1, col("tenor")))
    )
    due_date = add_months(col("tanggal_pencairan").cast("date"), "angsuran_ke")
    dfs_by_table = {
        ACCOUNTS: accounts,
        CARDS: _explode_child_rows(accounts, "rekening_id", "kartu"),
        LOANS: loans,
        INSTALMENTS: instalments.withColumn("tanggal_jatuh_tempo", due_date),
        TRANSACTIONS: transactions,
        ALERTS: _explode_child_rows(transactions, "transaksi_id", "fraud_alert"),
    }
    with warehouse.release() as release:

        def write_table(table: Table) -> None:
            release.replace(
                table.name,
                conform_to_schema(dfs_by_table[table.name], table.schema),
                table.layout,
            )

        run_in_parallel(warehouse.spark, write_table, TABLES)
    return release


def purge_accounts(warehouse: Warehouse, accounts_to_delete: DataFrame) -> DataFrame:
    """Cascade-delete the accounts whose ``rekening_id`` appears in ``accounts_to_delete``.

    All tables are updated in a single release. Returns the ``deleted`` and ``remaining`` row counts
    per table (``objek``) and branch.
    """
    before = warehouse.current()
    if missing := [table.name for table in TABLES if table.name not in before.tables]:
        raise ValueError(f"{warehouse.root} lacks the tables {', '.join(missing)}")
    with warehouse.release() as after:
        delete_cascading(after, TABLES, ACCOUNTS, accounts_to_delete)

    snapshots = (
        release.read(table.name).select(
            lit(table.name), "cabang_id", lit(release is after)
        )
        for release in (before, after)
        for table in TABLES
    )
    remaining_count = count_if("is_after")
    return (
        reduce(DataFrame.union, snapshots)
        .toDF("objek", "cabang_id", "is_after")
        .groupBy("objek", "cabang_id")
        .agg(
            (count_if(~col("is_after")) - remaining_count).alias("deleted"),
            remaining_count.alias("remaining"),
        )
    )


def account_purge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    status: str = STATUS_CLOSED,
) -> DataFrame:
    """Delete accounts with the given status, and their cards, loans, transactions and alerts.

    The first run loads the raw tables into the warehouse. Later runs use the stored tables, so
    deleted rows do not reappear. A transfer is deleted if either its sender or its receiver is.
    Returns the ``deleted`` and ``remaining`` row counts per table and branch.
    """
    warehouse = Warehouse(spark, out_dir)
    if ACCOUNTS not in warehouse.current().tables:
        store_accounts(
            warehouse, read_accounts(spark, data_dir), read_requests(spark, data_dir)
        )
    accounts = warehouse.current().read(ACCOUNTS)
    return purge_accounts(warehouse, accounts.filter(col("status") == status))


def delete_accounts(
    spark: SparkSession, store_dir: str, *, accounts: Sequence[int] = ()
) -> DataFrame:
    """Cascade-delete the given accounts from a warehouse written by ``account_purge``.

    Unknown or already deleted account ids are ignored.
    """
    account_ids = inline_table(
        spark, [(account_id,) for account_id in accounts], "rekening_id bigint"
    )
    return purge_accounts(Warehouse(spark, store_dir), account_ids)


def _explode_child_rows(parents: DataFrame, key: str, array_col: str) -> DataFrame:
    """Explode non-null array elements into rows with parent key, branch and 1-based position."""
    exploded = parents.filter(size(array_col) > 0).select(
        key, "cabang_id", posexplode(array_col)
    )
    exploded = exploded.filter("col IS NOT NULL")
    return exploded.selectExpr(key, "cabang_id", "pos + 1 AS position", "col.*")
