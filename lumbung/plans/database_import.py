"""Import the normalized tables of a library or ride-hailing database.

The jobs read wide tables in which small lookup and child tables are denormalized into their
parents. This module builds them from one CSV file or directory per source table, as written by
PostgreSQL's ``COPY <table> TO '<table>.csv' CSV HEADER``. Columns that no job needs are ignored.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, collect_set, lit, sort_array, struct

from lumbung.operators.joins import lookup
from lumbung.operators.maintenance import conform_to_schema
from lumbung.session import run_in_parallel
from lumbung.sources.exports import read_csv
from lumbung.sources.raw import table_path
from lumbung.sources.schemas import RAW_SCHEMAS

Reader = Callable[[str], DataFrame]

# Null defaults for wide-table columns that the source databases do not have.
_OPTIONAL_COLUMN_DEFAULTS = dict.fromkeys(("biaya_tambahan", "atasan_id"))


def _denormalize_library(read: Reader) -> dict[str, DataFrame]:
    categories = read("kategori").select("kategori_id", "nama")
    book_categories = lookup(
        read("buku_kategori").select("buku_id", "kategori_id"),
        categories,
        "kategori_id",
    )
    # The collected set is bounded: a book has at most one entry per category.
    categories_per_book = book_categories.groupBy("buku_id").agg(
        sort_array(collect_set("nama")).alias("kategori")
    )
    books = (
        read("buku")
        .select("buku_id", "judul")
        .join(categories_per_book, "buku_id", "left")
    )
    fine = struct("jumlah", "tanggal_bayar", "metode", "status").alias("denda")
    fines = read("pembayaran_denda").select("peminjaman_id", fine)
    return {
        "anggota": read("anggota"),
        "eksemplar": lookup(read("eksemplar"), books, "buku_id"),
        "peminjaman": read("peminjaman").join(fines, "peminjaman_id", "left"),
    }


def _denormalize_ride(read: Reader) -> dict[str, DataFrame]:
    """Union riders, drivers and incentives into one table, with ``peran`` as the discriminator.

    Riders and drivers keep their original ids, since the reports only compare ids within a role.
    """
    regions = read("wilayah").select("wilayah_id", "nama_wilayah", "provinsi")
    vehicles = read("tipe_kendaraan").selectExpr(
        "tipe_id AS tipe_kendaraan_id", "nama_tipe"
    )
    drivers = lookup(read("driver"), vehicles, "tipe_kendaraan_id", "left")
    incentive = array(struct("tipe_insentif", "jumlah")).alias("insentif")
    dfs_by_role = {
        "user": read("user").withColumnsRenamed(
            {"user_id": "person_id", "zona_domisili_id": "zona_id"}
        ),
        "driver": drivers.withColumnRenamed("driver_id", "person_id"),
        # Keep one row per incentive to avoid collecting a list per driver.
        "insentif": read("insentif_driver").select(incentive),
    }
    people, *other_dfs = (
        df.withColumn("peran", lit(role)) for role, df in dfs_by_role.items()
    )
    for df in other_dfs:
        people = people.unionByName(df, allowMissingColumns=True)
    return {
        "ride_order": read("order"),
        "ride_person": people,
        "zona": lookup(read("zona"), regions, "wilayah_id", "left"),
        "promo": read("promo"),
    }


DATABASES = {"library": _denormalize_library, "ride": _denormalize_ride}


def import_database(
    spark: SparkSession, database: str, csv_dir: str, data_dir: str
) -> list[str]:
    """Write a database's CSV exports as new raw tables and return the table names."""
    tables = DATABASES[database](lambda name: read_csv(spark, f"{csv_dir}/{name}.csv"))

    def write_table(table: str) -> None:
        typed_df = conform_to_schema(
            tables[table], RAW_SCHEMAS[table], _OPTIONAL_COLUMN_DEFAULTS
        )
        typed_df.write.parquet(table_path(data_dir, table))

    run_in_parallel(spark, write_table, tables)
    return list(tables)
