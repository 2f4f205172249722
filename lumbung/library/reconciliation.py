"""Reconcile each branch's members against its borrowers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lumbung.library.tables import read_copies, read_loans, read_members
from lumbung.operators.joins import lookup
from lumbung.operators.membership import mark_not_in
from lumbung.session import run_in_parallel
from lumbung.sources.scratch import materialize


def borrower_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag members who never borrowed at their branch, and loans to non-members of a branch.

    A loan belongs to the branch of its copy. ``is_absent`` follows SQL ``NOT IN`` semantics: it is
    null for a loan with a null member id, and for the members of a branch with such a loan unless
    they have a matching loan. It is true if the other side has no rows for the branch.
    """
    copy_branches = read_copies(spark, data_dir).select("eksemplar_id", "cabang_id")
    loans = read_loans(spark, data_dir, "anggota_id", "eksemplar_id")
    loans = materialize(
        lookup(loans, copy_branches, "eksemplar_id", "left").drop("eksemplar_id")
    )
    members = read_members(spark, data_dir).select("anggota_id", "cabang_id")

    def flag_unmatched(comparison: tuple[str, DataFrame, DataFrame]) -> DataFrame:
        table, df, reference_df = comparison
        flagged = mark_not_in(
            df, reference_df, "anggota_id", "is_absent", by=["cabang_id"]
        )
        id_cols = lit(table).alias("objek"), col(f"{table}_id").alias("row_id")
        return flagged.select(*id_cols, "cabang_id", "is_absent")

    comparisons = [("anggota", members, loans), ("peminjaman", loans, members)]
    return DataFrame.union(*run_in_parallel(spark, flag_unmatched, comparisons))
