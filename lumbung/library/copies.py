"""Label book copies and look up copies in a borrower's home branch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, char, col, concat, lit, lpad, pmod

from lumbung.functions.text import zero_pad
from lumbung.library.tables import read_copies, read_loans, read_members
from lumbung.operators.joins import lookup
from lumbung.operators.ordered import add_row_numbers, add_group_row_numbers

NUM_SHELVES = 20


def copy_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all copies by book and branch, and assign each a label, shelf code and building.

    ``nomor`` is the global row number and ``copy_no`` is the row number per book and branch. The
    label pads or truncates the book id to three digits, and is null if the branch is null.
    """
    group_keys = ["buku_id", "cabang_id"]
    copies = read_copies(spark, data_dir).select("eksemplar_id", *group_keys)
    order_by = ["buku_id", asc_nulls_last("cabang_id"), "eksemplar_id"]
    numbered = add_group_row_numbers(
        add_row_numbers(copies, order_by, "nomor"), group_keys, "nomor", "copy_no"
    )

    book_code = lpad(col("buku_id").cast("string"), 3, "0")
    dash = lit("-")
    # Book 1 maps to the first shelf. Apply the modulo before subtracting to avoid overflow.
    shelf_index = pmod(col("buku_id") % NUM_SHELVES - 1, lit(NUM_SHELVES))
    return numbered.select(
        "eksemplar_id",
        "nomor",
        "copy_no",
        concat(lit("EKS-"), book_code, dash, "cabang_id", dash, "copy_no").alias(
            "label"
        ),
        concat(lit("R-"), zero_pad(shelf_index + 1, 2)).alias("kode_rak"),
        char(shelf_index + ord("A")).alias("gedung"),
    )


def first_copy_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each loan, find the lowest-id copy of the same book in the member's home branch.

    Loans are dropped if the home branch has no copy of the book.
    """
    loans = read_loans(spark, data_dir, "eksemplar_id", "anggota_id")
    copies = read_copies(spark, data_dir)
    home_branches = read_members(spark, data_dir).select("anggota_id", "cabang_id")
    join_keys = ["buku_id", "cabang_id"]
    first_copies = copies.groupBy(*join_keys).agg(
        F.min("eksemplar_id").alias("first_eksemplar_id")
    )

    enriched_loans = lookup(
        loans, copies.select("eksemplar_id", "buku_id"), "eksemplar_id"
    )
    enriched_loans = lookup(
        enriched_loans, home_branches, "anggota_id", skew_of=loans
    ).select("peminjaman_id", *join_keys)
    return lookup(enriched_loans, first_copies, join_keys)
