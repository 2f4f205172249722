"""Readers, constants and predicates for the bank tables. Statuses always require an exact match."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from lumbung.functions.temporal import Period
from lumbung.sources.raw import DataSource, read_deduplicated, read_table

# Transaction types (kode_jenis).
DEPOSIT = 1
WITHDRAWAL = 2
CARD_PAYMENT = 3
TRANSFER_OUT = 4
TRANSFER_IN = 5
LOAN_PAYOUT = 6
INSTALMENT = 7
FEE = 8
# Channels (kode_channel).
MOBILE = 1
INTERNET = 2
CASH_MACHINE = 3
COUNTER = 4
CARD_TERMINAL = 5
API = 6

# Transaction statuses, and the status of an active account or card.
TRANSACTION_STATUSES = ("MENUNGGU", "BERHASIL", "GAGAL", "DIBATALKAN")
STATUS_SUCCEEDED = "BERHASIL"
STATUS_ACTIVE = "AKTIF"
# Fraud alert risk levels, from low to critical.
RISK_LEVELS = ("RENDAH", "SEDANG", "TINGGI", "KRITIS")
HIGH_RISK_LEVELS = ("TINGGI", "KRITIS")

MAX_NOTE_LENGTH = 250


def is_settled_transaction() -> Column:
    """Return a predicate matching successful transactions with a positive amount."""
    return (col("status") == STATUS_SUCCEEDED) & (col("jumlah") > 0)


def has_type(type_code: int) -> Column:
    """Return a predicate matching transactions of the given type."""
    return col("kode_jenis") == type_code


def read_requests(
    spark: SparkSession,
    data_dir: DataSource,
    *columns: Column | str,
    where: Column | None = None,
    during: Period | None = None,
) -> DataFrame:
    """Read deduplicated posting requests, selecting the id and ``columns``."""
    return read_deduplicated(
        spark, data_dir, "transaksi", *columns, where=where, during=during
    )


def read_accounts(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Read the accounts, including their nested card and loan arrays."""
    return read_table(spark, data_dir, "rekening")


def explode_account_items(
    accounts: DataFrame, array_col: str, position_col: str
) -> DataFrame:
    """Explode each account's cards or loans, with the 1-based array index in ``position_col``."""
    exploded = accounts.select(
        "rekening_id", posexplode(array_col).alias(position_col, "entry")
    )
    return exploded.select(
        "rekening_id", (col(position_col) + 1).alias(position_col), "entry.*"
    )
