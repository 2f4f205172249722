"""Order counts, revenue and outcome rates. Each report scans the orders once."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from lumbung.functions.numeric import (
    money_sum,
    ratio,
    rounded_quotient,
    share_percent,
    zero_if_null,
)
from lumbung.functions.temporal import (
    iso_weekday,
    month_start,
    shift_time_of_day,
    weekday_name,
)
from lumbung.ride.tables import (
    CANCELLED,
    COMPLETED,
    IN_PROGRESS,
    has_status,
    read_orders,
)

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def outcome_measures() -> list[Column]:
    """Return aggregates for total, completed and cancelled order counts and completed revenue."""
    return [
        count("*").alias("total_order"),
        count_if(has_status(COMPLETED)).alias("order_selesai"),
        count_if(has_status(CANCELLED)).alias("order_batal"),
        zero_if_null(money_sum(_completed_fare())).alias("gross_revenue"),
    ]


def _completed_fare() -> Column:
    return when(has_status(COMPLETED), col("tarif_final"))


def _outcome_rates() -> list[Column]:
    return [
        share_percent("order_selesai", "total_order").alias("completion_rate_pct"),
        share_percent("order_batal", "total_order").alias("cancellation_rate_pct"),
    ]


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall counts, outcome rates, revenue, and fare and distance ranges in one row.

    ``gross_revenue`` and ``avg_tarif_final`` cover completed orders; the other monetary metrics
    cover all orders. Null fares and distances are ignored.
    """
    avg_completed_fare = rounded_quotient(
        F.sum(_completed_fare()), count(_completed_fare()), 2
    )
    trip_measures = {
        "avg_tarif_final": avg_completed_fare.cast("decimal(18,2)"),
        "total_revenue": money_sum("tarif_final"),
        "avg_tarif_all": ratio(F.sum("tarif_final"), count("tarif_final"), scale=2),
        "min_tarif_final": F.min("tarif_final"),
        "max_tarif_final": F.max("tarif_final"),
        "min_jarak_km": F.min("jarak_km"),
        "max_jarak_km": F.max("jarak_km"),
    }
    totals = read_orders(spark, data_dir).agg(
        *outcome_measures(),
        count_if(has_status(IN_PROGRESS)).alias("order_dalam_perjalanan"),
        *(measure.alias(name) for name, measure in trip_measures.items()),
    )
    count_columns = (
        "total_order",
        "order_selesai",
        "order_batal",
        "order_dalam_perjalanan",
    )
    return totals.select(
        *count_columns, *_outcome_rates(), "gross_revenue", *trip_measures
    )


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts, completed revenue and outcome rates for each month with orders.

    Orders with a null timestamp are grouped into a final row with a null month.
    """
    return (
        read_orders(spark, data_dir)
        .groupBy(month_start("waktu_order").alias("bulan"))
        .agg(*outcome_measures())
        .select("*", *_outcome_rates())
        .orderBy(asc_nulls_last("bulan"))
    )


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per status; ``jumlah_driver`` counts those with an assigned driver."""
    return (
        read_orders(spark, data_dir)
        .groupBy("status")
        .agg(count("*").alias("total_order"), count("driver_id").alias("jumlah_driver"))
        .orderBy(desc("total_order"), "status")
    )


def orders_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per hour of the day, with null timestamps sorted last."""
    return _count_by(read_orders(spark, data_dir), F.hour("waktu_order"), "jam")


def orders_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per ISO weekday (Monday is 1), with null timestamps sorted last."""
    return _count_by(
        read_orders(spark, data_dir), iso_weekday("waktu_order"), "hari_iso"
    )


def _count_by(orders: DataFrame, group_key: Column, alias: str) -> DataFrame:
    counts = orders.groupBy(group_key.alias(alias)).agg(count("*").alias("total_order"))
    return counts.orderBy(asc_nulls_last(alias))


def driver_weekly_roster(
    spark: SparkSession, data_dir: str, *, shift_hours: int = 4
) -> DataFrame:
    """Count each driver's completed trips per weekday name and shift.

    Shifts are aligned to midnight, and their start and end are given in seconds since midnight.
    """
    hour = F.hour("waktu_order")
    shift_start = (hour - hour % shift_hours) * 3600
    return (
        read_orders(spark, data_dir)
        .filter(has_status(COMPLETED))
        .dropna(subset=["driver_id", "waktu_order"])
        .groupBy(
            "driver_id",
            weekday_name("waktu_order").alias("hari"),
            shift_start.alias("jam_mulai"),
        )
        .agg(count("*").alias("trips"))
        .withColumn(
            "jam_selesai", shift_time_of_day(col("jam_mulai"), shift_hours * 3600)
        )
        .select("driver_id", "hari", "jam_mulai", "jam_selesai", "trips")
    )


def active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct riders with a completed trip, per month and pickup zone.

    Rows with a null zone are monthly rollups. They merge the per-zone HyperLogLog sketches, so
    the orders are scanned once and a rider active in several zones is counted once.
    """
    zone_sketches = (
        read_orders(spark, data_dir)
        .filter(has_status(COMPLETED))
        .dropna(subset=["user_id", "zona_pickup_id", "waktu_order"])
        .groupBy(month_start("waktu_order").alias("bulan"), "zona_pickup_id")
        .agg(
            count("*").alias("trips"),
            hll_sketch_agg("user_id", _SKETCH_BITS).alias("riders"),
        )
    )
    return (
        zone_sketches.withColumn(
            "zona_pickup_id", explode(array("zona_pickup_id", lit(None)))
        )
        .groupBy("bulan", "zona_pickup_id")
        .agg(
            F.sum("trips").alias("trips"),
            hll_sketch_estimate(hll_union_agg("riders")).alias("active_users"),
        )
    )
