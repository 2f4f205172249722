"""Streaming alerts for customers with frequent device changes or repeated login failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    greatest,
    unix_date,
    when,
    window,
)

from lumbung.bank.tables import STATUS_SUCCEEDED
from lumbung.operators.joins import lookup
from lumbung.sources.inline import is_in_literals
from lumbung.sources.warehouse import Release
from lumbung.streaming.runner import Stream, daily_partition_layout
from lumbung.streaming.upsert import upsert

# Sliding window duration and slide interval.
WINDOW, SLIDE = "24 hours", "6 hours"
# Minimum number of distinct devices, or of failed attempts, in one window to raise an alert.
ALERT_THRESHOLD = 3
FAILED_STATUSES = ("GAGAL", "DITOLAK")

_TABLE = "login_alerts"
_EVIDENCE = "login_evidence"


def _extract_login_signals(logins: DataFrame) -> DataFrame:
    """Extract the device id of each successful login and the activity id of each failed one.

    Both feed distinct counts, so reprocessing a duplicate login is idempotent.
    """
    status = col("status_login")
    return (
        logins.dropna(subset=["nasabah_id", "waktu_login"])
        .select(
            unix_date(col("waktu_login").cast("date")).alias("day"),
            "waktu_login",
            "nasabah_id",
            when(status == STATUS_SUCCEEDED, col("perangkat_id")).alias("device"),
            when(status.isin(*FAILED_STATUSES), col("aktivitas_id")).alias("failure"),
        )
        .filter("device IS NOT NULL OR failure IS NOT NULL")
    )


def _compute_alerts(signals: DataFrame) -> DataFrame:
    window_start = window("waktu_login", WINDOW, SLIDE).start.alias("window_start")
    return (
        signals.select("nasabah_id", window_start, "device", "failure")
        .distinct()
        .groupBy("nasabah_id", "window_start")
        .agg(count("device").alias("devices"), count("failure").alias("failures"))
        .filter(greatest("devices", "failures") >= ALERT_THRESHOLD)
    )


def _update_alerts(release: Release, batch: DataFrame, data_dir: str) -> None:
    """Append the batch's login signals, then recompute the affected windows for its customers."""
    days = batch.agg(collect_set("day")).first()[0]
    release.append(
        _EVIDENCE,
        batch,
        daily_partition_layout(release.spark, days, "nasabah_id", "waktu_login"),
    )
    # A login falls in windows that start on its day or the day before, and end by the day after.
    start_days = sorted({day - offset for day in days for offset in (0, 1)})
    scan_days = sorted(
        {start_day + offset for start_day in start_days for offset in (0, 1)}
    )
    signals = release.read(_EVIDENCE, scan_days)
    customer_signals = lookup(
        signals, batch.select("nasabah_id").distinct(), "nasabah_id", "left_semi"
    )
    alerts = _compute_alerts(customer_signals).filter(
        is_in_literals("unix_date(date(window_start))", start_days)
    )
    # Counts never decrease, so the maximum is the latest value and alerts are never retracted.
    merge_aggs = {column: F.max(column) for column in ("devices", "failures")}
    upsert(release, _TABLE, alerts, ["window_start", "nasabah_id"], merge_aggs)


LOGIN_ALERTS = Stream(_TABLE, "aktivitas_login", _extract_login_signals, _update_alerts)


def login_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Raise an alert per customer and 24-hour window with at least three devices or failures."""
    return LOGIN_ALERTS.catch_up(spark, data_dir, out_dir, batches)
