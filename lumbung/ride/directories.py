"""Reports on the ride master data: zones, riders, drivers and promotions."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    when,
)

from lumbung.functions.numeric import money_sum
from lumbung.operators.joins import lookup
from lumbung.ride.tables import DRIVER, RIDER, read_orders, read_people, read_zone_names
from lumbung.sources.raw import read_table


def master_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count riders per tier, drivers and zones per premium flag, and promotions per type.

    ``report`` identifies the grouping, ``nilai`` is the group value as a string and ``jumlah`` is
    the row count.
    """
    groupings = {
        "user_tier": (read_people(spark, data_dir, RIDER), "tier"),
        "driver_premium": (read_people(spark, data_dir, DRIVER), "is_mitra_premium"),
        "zone_premium": (read_table(spark, data_dir, "zona"), "is_premium"),
        "promo_type": (read_table(spark, data_dir, "promo"), "tipe"),
    }
    value_dfs = (
        df.select(
            lit(report).alias("report"), col(column).cast("string").alias("nilai")
        )
        for report, (df, column) in groupings.items()
    )
    combined_df = reduce(DataFrame.union, value_dfs)
    return combined_df.groupBy("report", "nilai").agg(count("*").alias("jumlah"))


def incentive_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum the incentives paid per type, ordered by descending count."""
    return (
        read_table(spark, data_dir, "ride_person")
        .select(inline("insentif"))
        .groupBy("tipe_insentif")
        .agg(count("*").alias("jumlah_data"), money_sum("jumlah").alias("total_jumlah"))
        .orderBy(desc("jumlah_data"), "tipe_insentif")
    )


def zone_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the zones that belong to a region, with the region name and province."""
    return (
        read_table(spark, data_dir, "zona")
        .filter(col("wilayah_id").isNotNull())
        .select("zona_id", "nama_zona", "nama_wilayah", "provinsi", "is_premium")
        .orderBy("zona_id")
    )


def user_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the riders who live in a known zone, with the zone name."""
    riders = read_people(spark, data_dir, RIDER).select(
        "user_id", col("nama").alias("nama_user"), "tier", "zona_id", "tanggal_daftar"
    )
    return (
        lookup(riders, read_zone_names(spark, data_dir), "zona_id")
        .select("user_id", "nama_user", "tier", "nama_zona", "tanggal_daftar")
        .orderBy("user_id")
    )


def driver_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List drivers once per matching ``listing``: ``vehicle`` type, known ``zone``, or ``both``."""
    detail_columns = ("nama_tipe", "status", "is_mitra_premium")
    drivers = read_people(spark, data_dir, DRIVER).select(
        "driver_id", col("nama").alias("nama_driver"), "zona_id", *detail_columns
    )
    zones = read_zone_names(spark, data_dir).withColumn("has_zone", lit(True))
    has_vehicle = col("nama_tipe").isNotNull()
    has_zone = col("has_zone")
    listing = explode(
        array(
            when(has_vehicle, "vehicle"),
            when(has_zone, "zone"),
            when(has_vehicle & has_zone, "both"),
        )
    )
    return (
        lookup(drivers, zones, "zona_id", "left")
        .select(
            listing.alias("listing"),
            "driver_id",
            "nama_driver",
            "nama_zona",
            *detail_columns
        )
        .filter(col("listing").isNotNull())
        .orderBy("listing", "driver_id")
    )


def unused_promos(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the promotions that no order used.

    Usage is determined from the order status, so a promotion referenced by any order with a null
    status is also listed.
    """
    used_promos = (
        read_orders(spark, data_dir)
        .filter(col("promo_id").isNotNull())
        .groupBy("promo_id")
        .agg(bool_and(col("status").isNotNull()).alias("all_have_status"))
        .filter("all_have_status")
    )
    promos = read_table(spark, data_dir, "promo")
    return promos.join(used_promos, "promo_id", "left_anti").orderBy("promo_id")


def orders_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each rider's orders regardless of status, including riders with no orders."""
    orders = read_orders(spark, data_dir)
    counts = orders.groupBy("user_id").agg(count("*").alias("actual_total_order"))
    return (
        read_people(spark, data_dir, RIDER)
        .select("user_id", "nama", "tier")
        .join(counts, "user_id", "left")
        .fillna({"actual_total_order": 0})
        .orderBy("user_id")
    )
