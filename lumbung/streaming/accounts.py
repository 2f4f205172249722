"""Stream bank requests into the ledger and maintain running totals per account."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    unix_date,
    when,
)

from lumbung.bank import posting
from lumbung.bank.tables import TRANSFER_IN, TRANSFER_OUT, has_type, read_accounts
from lumbung.functions.numeric import money_sum, zero_if_null
from lumbung.operators.joins import fits_broadcast, lookup
from lumbung.operators.rules import filter_accepted, apply_checks, require_true
from lumbung.sources.scratch import materialize
from lumbung.sources.warehouse import REJECT_REASON, Release
from lumbung.streaming.runner import Stream, daily_partition_layout
from lumbung.streaming.upsert import RunningTotals

_TOTALS = RunningTotals(
    "account_totals",
    "rekening_id",
    {
        "entries": "sum(entries)",
        "total_debit": "sum(total_debit)",
        "total_kredit": "sum(total_kredit)",
        "last_time": "max(last_time)",
    },
)
_DETAIL_COLUMNS = ("rekening_penerima_id", "tanggal_transaksi", "jumlah", "status")
_CHECKS = (
    posting.HAS_SUCCEEDED,
    posting.HAS_TIME,
    posting.HAS_AMOUNT,
    require_true("bad_code", posting.KNOWN_TYPE),
    require_true("unknown_account", "has_account"),
    require_true(
        "bad_receiver",
        f"kode_jenis != {TRANSFER_OUT} OR (has_receiver AND rekening_penerima_id != rekening_id)",
    ),
)


def _select_columns(requests: DataFrame) -> DataFrame:
    day = unix_date(col("tanggal_transaksi").cast("date")).alias("day")
    return requests.select(
        "transaksi_id", "rekening_id", "kode_jenis", *_DETAIL_COLUMNS, day
    )


def _deduplicate_batch(
    release: Release, batch: DataFrame, days: list, in_id_range: Column
) -> DataFrame:
    """Deduplicate a batch against itself, the ledger and its quarantine, without a state store.

    Duplicates share an id and a day, so the scan is pruned to the batch's day partitions and its
    id range.
    """
    requests = batch.distinct()
    if posting.LEDGER not in release.tables:
        return requests
    existing = release.read_with_rejects(posting.LEDGER, days).filter(in_id_range)
    return requests.join(existing.select("transaksi_id"), "transaksi_id", "left_anti")


def _filter_batch_accounts(accounts: DataFrame, batch: DataFrame) -> DataFrame:
    """Return account ids; if too large to broadcast, keep only the batch's to limit the shuffle."""
    accounts = accounts.select("rekening_id")
    if fits_broadcast(accounts):
        return accounts
    referenced_ids = batch.select(
        explode(array("rekening_id", "rekening_penerima_id"))
    ).distinct()
    referenced_ids = materialize(referenced_ids.toDF("rekening_id"))
    return materialize(lookup(accounts, referenced_ids, "rekening_id", "left_semi"))


def _build_ledger_entries(
    requests: DataFrame, accounts: DataFrame, batch: DataFrame
) -> DataFrame:
    """Return two entries per posted transfer and one row per other request, posted or rejected."""
    account_flags = accounts.select("rekening_id", lit(True))
    for key, flag in (
        ("rekening_id", "has_account"),
        ("rekening_penerima_id", "has_receiver"),
    ):
        requests = lookup(
            requests, account_flags.toDF(key, flag), key, "left", skew_of=batch
        )
    primary_leg = struct("rekening_id", "kode_jenis")
    receiver_leg = struct(
        col("rekening_penerima_id").alias("rekening_id"),
        lit(TRANSFER_IN).alias("kode_jenis"),
    )
    is_posted_transfer = col(REJECT_REASON).isNull() & has_type(TRANSFER_OUT)
    legs = when(is_posted_transfer, array(primary_leg, receiver_leg)).otherwise(
        array(primary_leg)
    )
    return (
        apply_checks(requests, _CHECKS)
        .select("transaksi_id", inline(legs), *_DETAIL_COLUMNS, "day", REJECT_REASON)
        .withColumn("arah", when(col(REJECT_REASON).isNull(), posting.direction()))
    )


def _sum_by_direction(direction: str) -> Column:
    return zero_if_null(money_sum(when(col("arah") == direction, col("jumlah"))))


def _post_batch(release: Release, batch: DataFrame, data_dir: str) -> None:
    accounts = _filter_batch_accounts(read_accounts(release.spark, data_dir), batch)
    min_id, max_id, days, has_null_day = batch.selectExpr(
        "min(transaksi_id)",
        "max(transaksi_id)",
        "collect_set(day)",
        "bool_or(day IS NULL)",
    ).first()
    days = [*days, None] if has_null_day else days
    new_requests = _deduplicate_batch(
        release, batch, days, col("transaksi_id").between(min_id, max_id)
    )
    entries = materialize(_build_ledger_entries(new_requests, accounts, batch))
    release.append(
        posting.LEDGER,
        entries,
        daily_partition_layout(release.spark, days, "transaksi_id"),
    )
    changes = (
        filter_accepted(entries)
        .groupBy("rekening_id")
        .agg(
            count("*").alias("entries"),
            _sum_by_direction("DEBIT").alias("total_debit"),
            _sum_by_direction("KREDIT").alias("total_kredit"),
            F.max("tanggal_transaksi").alias("last_time"),
        )
    )
    _TOTALS.add(release, changes)


ACCOUNT_TOTALS = Stream(
    _TOTALS.name, "transaksi", _select_columns, _post_batch, _TOTALS.read
)


def bank_account_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Post each valid request to the ledger exactly once and update each account's totals.

    A transfer debits its sender and credits its receiver. Invalid requests are quarantined.
    """
    return ACCOUNT_TOTALS.catch_up(spark, data_dir, out_dir, batches)
