"""Incremental, append-only loading of the member table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_add, lit, md5

from lumbung.operators.maintenance import conform_to_schema
from lumbung.sources.schemas import RAW_SCHEMAS
from lumbung.sources.warehouse import Warehouse

MEMBERS_TABLE = "anggota"
# Defaults for columns that a batch may omit.
MEMBER_DEFAULTS = {"aktif": True, "nama_belakang": None}
MEMBERSHIP_DAYS = 365


def append_members(
    warehouse: Warehouse, batch: DataFrame, batch_number: int
) -> DataFrame:
    """Append a batch's new members to the member table, creating it if needed; return the table.

    Existing members are never updated, so the load is idempotent. Each row records its batch
    number in ``delivery``, its membership expiry date, and an email hash for matching against
    other systems. The hash is a join key and does not anonymise the email.
    """
    members = conform_to_schema(batch, RAW_SCHEMAS["anggota"], MEMBER_DEFAULTS)
    members = members.dropDuplicates(["anggota_id"]).withColumns(
        {
            "delivery": lit(batch_number),
            "email_hash": md5("email"),
            "valid_until": date_add("tanggal_daftar", MEMBERSHIP_DAYS),
        }
    )
    with warehouse.release() as release:
        if MEMBERS_TABLE in release.tables:
            members = members.join(
                release.read(MEMBERS_TABLE), "anggota_id", "left_anti"
            )
        release.append(MEMBERS_TABLE, members)
    return release.read(MEMBERS_TABLE)
