"""Reader, constants and helpers for the raw enrolment table.

A student may request the same class more than once. Deduplication always keeps the row with the
lowest ``baris_id``, which is the first to arrive.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from lumbung.sources.raw import DataSource, read_table

# Status values for an approved enrolment and a successful tuition payment.
APPROVED, PAID = "DISETUJUI", "BERHASIL"
PASS_MARK = 60

ENROLMENT_KEY = ["mahasiswa_id", "kelas_id"]
STUDENT_TERM_KEY = ["mahasiswa_id", "periode"]


def read_enrolments(spark: SparkSession, data_dir: DataSource) -> DataFrame:
    """Read existing enrolments and enrolment requests."""
    return read_table(spark, data_dir, "krs")


def is_approved() -> Column:
    """Return a predicate matching approved enrolments."""
    return col("status") == APPROVED


def current_term(enrolments: DataFrame) -> Column:
    """Return a scalar subquery for the latest term in which any student is approved for a class."""
    approved = enrolments.filter(is_approved() & col("mahasiswa_id").isNotNull())
    return approved.agg(F.max("periode")).scalar()


def get_tuition_payments(enrolments: DataFrame) -> DataFrame:
    """Return one successful tuition payment per student and term.

    The payment is denormalized onto each of the student's enrolments for the term. If the amounts
    differ, the maximum ``ukt_jumlah`` is used; it is null if all the amounts are null.
    """
    paid = enrolments.filter(col("ukt_status") == PAID).dropna(subset=STUDENT_TERM_KEY)
    return paid.groupBy(*STUDENT_TERM_KEY).agg(F.max("ukt_jumlah").alias("ukt_jumlah"))


def get_prerequisite_edges(enrolments: DataFrame) -> DataFrame:
    """Return the distinct pairs of course (``kode_mk``) and direct prerequisite."""
    return (
        enrolments.select("kode_mk", explode("prasyarat").alias("prasyarat"))
        .dropna()
        .distinct()
    )
