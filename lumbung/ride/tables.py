"""Readers and constants for the ride tables. Statuses and roles are always matched exactly."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from lumbung.sources.raw import read_table

# Order statuses.
COMPLETED = "selesai"
CANCELLED = "dibatalkan"
IN_PROGRESS = "dalam_perjalanan"
# Roles in the person table.
RIDER, DRIVER = "user", "driver"


def has_status(status: str) -> Column:
    """Return a predicate that matches orders with the given status."""
    return col("status") == status


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ride orders."""
    return read_table(spark, data_dir, "ride_order")


def read_people(spark: SparkSession, data_dir: str, role: str) -> DataFrame:
    """Read the riders or the drivers, keyed by ``user_id`` or ``driver_id``."""
    people = read_table(spark, data_dir, "ride_person")
    return people.filter(col("peran") == role).withColumnRenamed(
        "person_id", f"{role}_id"
    )


def read_zone_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each zone's id and name."""
    return read_table(spark, data_dir, "zona").select("zona_id", "nama_zona")
