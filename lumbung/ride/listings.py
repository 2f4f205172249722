"""Listings of ride orders.

Every sort uses the order id as its final tiebreaker. This makes the ordering deterministic and
lets Spark spread rows with equal or null timestamps across many tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_first, lit

from lumbung.operators.joins import lookup
from lumbung.operators.ordered import paginate
from lumbung.ride.tables import (
    CANCELLED,
    COMPLETED,
    DRIVER,
    IN_PROGRESS,
    RIDER,
    has_status,
    read_orders,
    read_people,
    read_zone_names,
)
from lumbung.sources.raw import read_table
from lumbung.sources.warehouse import Warehouse

_ID_COLUMNS = ("order_id", "user_id", "driver_id")
_FARE_COLUMNS = ("tarif_normal", "diskon", "tarif_final")


def first_orders(spark: SparkSession, data_dir: str, *, n: int = 10) -> DataFrame:
    """Return the ``n`` orders with the lowest ids."""
    return read_orders(spark, data_dir).orderBy("order_id").limit(n)


def completed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the completed orders, sorted by id."""
    return (
        read_orders(spark, data_dir)
        .filter(has_status(COMPLETED))
        .select(*_ID_COLUMNS, "waktu_order", "tarif_final", "status")
        .orderBy("order_id")
    )


def cancelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cancelled orders with their cancellation reasons, oldest first."""
    return (
        read_orders(spark, data_dir)
        .filter(has_status(CANCELLED))
        .select(*_ID_COLUMNS, "waktu_order", "alasan_batal", "status")
        .orderBy(asc_nulls_last("waktu_order"), "order_id")
    )


def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the in-progress trips, oldest first."""
    return (
        read_orders(spark, data_dir)
        .filter(has_status(IN_PROGRESS))
        .select(*_ID_COLUMNS, "waktu_order", "waktu_pickup", "jarak_km", "tarif_final")
        .orderBy(asc_nulls_last("waktu_order"), "order_id")
    )


def longest_trips(spark: SparkSession, data_dir: str, *, n: int = 10) -> DataFrame:
    """Return the top ``n`` trips by distance. Nulls sort first, as in PostgreSQL."""
    return (
        read_orders(spark, data_dir)
        .select(*_ID_COLUMNS, "jarak_km", "tarif_final", "status")
        .orderBy(desc_nulls_first("jarak_km"), "order_id")
        .limit(n)
    )


def highest_fares(spark: SparkSession, data_dir: str, *, n: int = 10) -> DataFrame:
    """Return the top ``n`` orders by final fare. Nulls sort first, as in PostgreSQL."""
    return (
        read_orders(spark, data_dir)
        .select(*_ID_COLUMNS, *_FARE_COLUMNS, "status")
        .orderBy(desc_nulls_first("tarif_final"), "order_id")
        .limit(n)
    )


def orders_page(
    spark: SparkSession, data_dir: str, *, offset: int = 200, size: int = 100
) -> DataFrame:
    """Return one page of orders, newest first, with the global row number in ``position``."""
    output_columns = ("user_id", "waktu_order", "tarif_final", "status")
    orders = read_orders(spark, data_dir).select("order_id", *output_columns)
    newest_first = [desc_nulls_first("waktu_order"), "order_id"]
    page_df = paginate(orders, newest_first, offset, size, "position")
    return page_df.select("order_id", "position", *output_columns)


def promo_listing(spark: SparkSession, data_dir: str, *, with_promo: bool) -> DataFrame:
    """List the orders with or without a ``promo_id``, sorted by id. The promotion need not exist."""
    promo_id = col("promo_id")
    return (
        read_orders(spark, data_dir)
        .filter(promo_id.isNotNull() if with_promo else promo_id.isNull())
        .select("order_id", "user_id", "promo_id", *_FARE_COLUMNS, "status")
        .orderBy("order_id")
    )


def orders_by_promo_use(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the orders as two sorted tables, ``with_promo`` and ``without_promo``.

    Returns their union, with the source table name in the ``listing`` column.
    """
    listings = {
        "with_promo": promo_listing(spark, data_dir, with_promo=True),
        "without_promo": promo_listing(spark, data_dir, with_promo=False),
    }
    release = Warehouse(spark, out_dir).publish(listings)
    promo_df, no_promo_df = (
        release.read(name).withColumn("listing", lit(name)) for name in listings
    )
    union_df = promo_df.union(no_promo_df)
    return union_df.select(
        "order_id", "listing", "user_id", "promo_id", *_FARE_COLUMNS, "status"
    )


def orders_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders to their rider and driver names, dropping orders where either is unmatched."""
    output_columns = ("waktu_order", "tarif_final", "status")
    joined_df = orders = read_orders(spark, data_dir).select(
        *_ID_COLUMNS, *output_columns
    )
    for role in (DRIVER, RIDER):
        names = read_people(spark, data_dir, role).selectExpr(
            f"{role}_id", f"nama AS nama_{role}"
        )
        joined_df = lookup(joined_df, names, f"{role}_id", skew_of=orders)
    return joined_df.select(
        "order_id", "nama_user", "nama_driver", *output_columns
    ).orderBy("order_id")


def orders_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders to their pickup and dropoff zone names, dropping orders where either is unmatched."""
    output_columns = ("jarak_km", "tarif_final", "status")
    zones = read_zone_names(spark, data_dir)
    orders = read_orders(spark, data_dir)
    joined_df = orders = orders.select(
        "order_id", "zona_pickup_id", "zona_dropoff_id", *output_columns
    )
    for endpoint in ("pickup", "dropoff"):
        join_key = f"zona_{endpoint}_id"
        joined_df = lookup(
            joined_df,
            zones.toDF(join_key, f"{endpoint}_zone"),
            join_key,
            skew_of=orders,
        )
    return joined_df.select(
        "order_id", "pickup_zone", "dropoff_zone", *output_columns
    ).orderBy("order_id")


def orders_with_promos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders to their promotion code and type, dropping unmatched orders."""
    orders = read_orders(spark, data_dir).select(
        "order_id", "promo_id", *_FARE_COLUMNS, "status"
    )
    promos = read_table(spark, data_dir, "promo").select(
        "promo_id", "kode_promo", "tipe"
    )
    return (
        lookup(orders, promos, "promo_id")
        .select("order_id", "kode_promo", "tipe", *_FARE_COLUMNS, "status")
        .orderBy("order_id")
    )
