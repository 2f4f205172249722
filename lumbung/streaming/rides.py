"""Daily ride KPIs per pickup zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lumbung.ride.kpis import outcome_measures
from lumbung.sources.warehouse import Release
from lumbung.streaming.runner import Stream
from lumbung.streaming.upsert import upsert

_TABLE = "ride_daily_kpis"
_KEY = ["tanggal", "zona_pickup_id"]


def _select_dated_orders(orders: DataFrame) -> DataFrame:
    order_date = col("waktu_order").cast("date").alias("tanggal")
    dated_orders = orders.filter(col("waktu_order").isNotNull())
    return dated_orders.select(order_date, "zona_pickup_id", "status", "tarif_final")


def _upsert_daily_kpis(release: Release, batch: DataFrame, data_dir: str) -> None:
    changes = batch.groupBy(*_KEY).agg(*outcome_measures())
    merge_aggs = {
        column: F.sum(column) for column in changes.columns if column not in _KEY
    }
    upsert(release, _TABLE, changes, _KEY, merge_aggs)


DAILY_KPIS = Stream(_TABLE, "ride_order", _select_dated_orders, _upsert_daily_kpis)


def ride_daily_kpis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Incrementally aggregate order counts and completed revenue per day and pickup zone."""
    return DAILY_KPIS.catch_up(spark, data_dir, out_dir, batches)
