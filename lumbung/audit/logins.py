"""Audit of login source IP addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lumbung.functions.text import ipv4_number, ipv4_subnet, is_ipv4
from lumbung.operators.rules import apply_checks, require_true
from lumbung.sources.raw import read_deduplicated
from lumbung.sources.warehouse import Warehouse

LOGIN_ADDRESSES_TABLE = "login_addresses"


def login_addresses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each login's IPv4 address and, if valid, derive its integer value and /24 subnet.

    Addresses are not trimmed or repaired. Logins without a valid address are quarantined.
    """
    address = col("ip_address")
    is_valid = col("is_valid")
    parsed = (
        read_deduplicated(spark, data_dir, "aktivitas_login")
        .withColumn("is_valid", is_ipv4(address))
        .withColumn("ip_number", when(is_valid, ipv4_number(address)))
        .withColumn("subnet", when(is_valid, ipv4_subnet(address)))
    )
    checked = apply_checks(parsed, [require_true("bad_ip_address", "is_valid")])
    logins = (
        Warehouse(spark, out_dir)
        .publish({LOGIN_ADDRESSES_TABLE: checked})
        .read_with_rejects(LOGIN_ADDRESSES_TABLE)
    )
    return logins.select("aktivitas_id", "is_valid", "ip_number", "subnet")
