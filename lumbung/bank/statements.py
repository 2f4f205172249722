"""Account statements, served from account and ledger entry tables optimized for key lookups.

Both tables are co-bucketed by account id. Each entry stores its line number and the account's
running total (``movement``), so a statement for any period can be built without earlier entries.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

from lumbung.bank.posting import KNOWN_TYPE, direction
from lumbung.bank.tables import (
    TRANSFER_OUT,
    has_type,
    is_settled_transaction,
    read_accounts,
    read_requests,
)
from lumbung.functions.numeric import MONEY_TOTAL, zero_if_null
from lumbung.functions.temporal import midnight
from lumbung.operators.joins import lookup
from lumbung.operators.ordered import add_running_totals
from lumbung.session import run_in_parallel
from lumbung.sources.keyed import (
    BucketedLayout,
    estimate_bucket_count,
    read_bucketed,
    replace_bucketed,
)
from lumbung.sources.raw import read_table
from lumbung.sources.scratch import materialize, materialize_counted, temporary_tables
from lumbung.sources.warehouse import Release, Warehouse

ACCOUNTS, ENTRIES = "rekening", "mutasi_rekening"

_LINE_ORDER = ("tanggal_transaksi", "transaksi_id")


def build_account_entries(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Convert settled transactions to ledger entries with a signed ``amount`` on known accounts.

    A transfer debits the sender and credits the receiver. It is dropped unless both accounts exist
    and are different.
    """

    def build_entry(account: str, amount: Column) -> Column:
        return struct(col(account).alias("rekening_id"), amount.alias("amount"))

    account_ids = accounts.select("rekening_id")
    amount = col("jumlah")
    receiver_col = "rekening_penerima_id"
    transfers = transactions.filter(
        has_type(TRANSFER_OUT) & (col("rekening_id") != col(receiver_col))
    )
    postable = transactions.filter(~has_type(TRANSFER_OUT))
    postable = postable.union(
        lookup(transfers, account_ids.toDF(receiver_col), receiver_col, "left_semi")
    )
    primary_entry = build_entry(
        "rekening_id", when(direction() == "KREDIT", amount).otherwise(-amount)
    )
    transfer_entries = array(primary_entry, build_entry(receiver_col, amount))
    return lookup(
        postable, account_ids, "rekening_id", "left_semi", skew_of=transactions
    ).select(
        *_LINE_ORDER,
        inline(
            when(has_type(TRANSFER_OUT), transfer_entries).otherwise(
                array(primary_entry)
            )
        ),
    )


class StatementStore:
    """The account and ledger entry tables of a warehouse's latest release.

    Args:
        lines_per_task: Skew threshold. An account's lines beyond this count are processed
            separately instead of by the single task that reads its bucket.
    """

    def __init__(self, release: Release, lines_per_task: int = 1_000_000):
        if ENTRIES not in release.tables:
            raise ValueError(f"{release.root} holds no account statements")
        self.accounts = read_bucketed(release, ACCOUNTS)
        self.entries = read_bucketed(release, ENTRIES)
        self._release = release
        self._lines_per_task = lines_per_task

    @staticmethod
    def write(
        warehouse: Warehouse,
        accounts: DataFrame,
        entries: DataFrame,
        buckets: int,
        **options,
    ) -> Release:
        """Publish both tables in one release, passing ``options`` to each ``BucketedLayout``.

        Entries are shuffled only once, as the running-total partitions align with the buckets.
        """
        account_layout = BucketedLayout("rekening_id", buckets, **options)
        entry_layout = BucketedLayout(
            "rekening_id", buckets, _LINE_ORDER, ["transaksi_id"], **options
        )
        with warehouse.release() as release, temporary_tables(warehouse.spark):
            lines = add_running_totals(
                entries.withColumn("bucket", entry_layout.number()),
                _LINE_ORDER,
                {"line_no": lit(1), "movement": col("amount")},
                by=["bucket", "rekening_id"],
            )
            writes = [
                (
                    ACCOUNTS,
                    account_layout.arrange(accounts.drop("kartu", "pinjaman")),
                    account_layout,
                ),
                (ENTRIES, lines.drop("bucket"), entry_layout),
            ]
            run_in_parallel(
                warehouse.spark, lambda args: replace_bucketed(release, *args), writes
            )
        return release

    def all_statements(self) -> DataFrame:
        """Return the statement lines of all accounts, using a shuffle-free bucketed join.

        To mitigate skew, lines beyond ``lines_per_task`` are read in a separate non-bucketed scan
        that spreads them across tasks. File statistics let each scan skip the other's rows.
        """
        line_no = col("line_no")
        limit = self._lines_per_task
        unbucketed = self._release.read(ENTRIES)
        hot_accounts, hot_count = materialize_counted(
            unbucketed.filter(line_no == limit + 1).select("rekening_id")
        )
        lines = _to_statement(
            self.entries.filter(line_no <= limit).join(self.accounts, "rekening_id")
        )
        if not hot_count:
            return lines
        hot_accounts = materialize(
            lookup(self.accounts, hot_accounts, "rekening_id", "left_semi")
        )
        return lines.union(
            _to_statement(
                lookup(unbucketed.filter(line_no > limit), hot_accounts, "rekening_id")
            )
        )

    def statement(
        self, account: int, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Return an account's ordered lines for an inclusive date range, using bucket pruning."""
        lines = self.entries.join(self.accounts, "rekening_id")
        lines = lines.filter(col("rekening_id") == account)
        timestamp = col("tanggal_transaksi")
        if first_day is not None:
            lines = lines.filter(timestamp >= midnight(first_day))
        if last_day is not None:
            lines = lines.filter(timestamp < midnight(last_day + timedelta(days=1)))
        return _to_statement(lines).orderBy("line_no")

    def transaction(self, transaction: int) -> DataFrame:
        """Return a transaction's one or two statement lines.

        The entries are located using Bloom filters, then their accounts are looked up by id.
        """
        entries = materialize(self.entries.filter(col("transaksi_id") == transaction))
        account_ids = [row.rekening_id for row in entries.select("rekening_id").take(2)]
        accounts = self.accounts.filter(col("rekening_id").isin(account_ids))
        return _to_statement(entries.join(accounts, "rekening_id")).orderBy("amount")


def _to_statement(lines: DataFrame) -> DataFrame:
    balance = (
        (zero_if_null("saldo") + col("movement")).cast(MONEY_TOTAL).alias("balance")
    )
    keys = ("rekening_id", "transaksi_id", "nasabah_id")
    return lines.select(*keys, "line_no", "tanggal_transaksi", "amount", balance)


def account_statements(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Write the bucketed account and entry tables, and return all statements with running balances.

    Only successful transactions with a timestamp, a positive amount and a known type are included.
    Lines are numbered in timestamp and id order. The opening balance is the account's stored
    balance, or zero if null. By default, ``buckets`` is estimated from the transaction table size.
    """
    is_postable = (
        is_settled_transaction()
        & expr(KNOWN_TYPE)
        & col("tanggal_transaksi").isNotNull()
    )
    columns = (
        "rekening_id",
        "rekening_penerima_id",
        "kode_jenis",
        "tanggal_transaksi",
        "jumlah",
    )
    accounts = read_accounts(spark, data_dir)
    entries = build_account_entries(
        read_requests(spark, data_dir, *columns, where=is_postable), accounts
    )
    buckets = buckets or estimate_bucket_count(read_table(spark, data_dir, "transaksi"))
    release = StatementStore.write(
        Warehouse(spark, out_dir), accounts, entries, buckets
    )
    return StatementStore(release).all_statements()


def fetch_statement(
    spark: SparkSession,
    store_dir: str,
    *,
    account: int | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    transaction: int | None = None,
) -> DataFrame:
    """Fetch lines written by ``account_statements``, by account and date range or transaction."""
    if (account is None) == (transaction is None):
        raise ValueError("name either an account or a transaction")
    store = StatementStore(Warehouse(spark, store_dir).current())
    if account is None:
        return store.transaction(transaction)
    return store.statement(account, first_day, last_day)
