"""Site managers, supervisors and reporting chains."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, when

from lumbung.operators.graphs import follow_chains
from lumbung.operators.joins import lookup
from lumbung.ride.tables import DRIVER
from lumbung.sources.raw import read_table
from lumbung.sources.scratch import materialize
from lumbung.sources.warehouse import Warehouse

PEOPLE, SITES = "ride_person", "site_managers"


def _get_supervisor_candidates(staff: DataFrame) -> DataFrame:
    """Return each site's manager and its two lowest staff ids.

    A person's lowest-id colleague is always one of those two, which avoids a pairwise self-join.
    """
    staff = staff.filter(col("zona_id").isNotNull())
    # Spark applies the rank limit within each task before it shuffles a site's staff.
    seniority = row_number().over(Window.partitionBy("zona_id").orderBy("person_id"))
    second_ids = (
        staff.withColumn("seniority", seniority)
        .filter(col("seniority") == 2)
        .select("zona_id", col("person_id").alias("second_id"))
    )
    min_ids = staff.groupBy("zona_id").agg(
        F.min(when(col("is_mitra_premium"), col("person_id"))).alias("manager_id"),
        F.min("person_id").alias("first_id"),
    )
    return min_ids.join(second_ids, "zona_id", "left")


def manager_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill each site's manager and the supervisors of its non-premium staff.

    The manager is the site's lowest-id premium partner. Staff whose premium flag is false (not
    null) report to the lowest-id colleague at their site, or to nobody if there is none; everyone
    else keeps their supervisor. Publishes the full updated person table and the site managers, and
    returns the staff rows.
    """
    people = read_table(spark, data_dir, PEOPLE)
    is_staff = col("peran") == DRIVER
    sites = materialize(_get_supervisor_candidates(people.filter(is_staff)))
    is_first = col("person_id") == col("first_id")
    first_colleague = when(is_first, col("second_id")).otherwise(col("first_id"))
    old_supervisor = col("atasan_id")
    new_supervisor = when(
        is_staff & ~col("is_mitra_premium"), first_colleague
    ).otherwise(old_supervisor)

    joined = lookup(people, sites, "zona_id", "left")
    updated = joined.withColumns(
        {
            "changed": ~new_supervisor.eqNullSafe(old_supervisor),
            "atasan_id": new_supervisor,
        }
    )
    Warehouse(spark, out_dir).publish(
        {
            PEOPLE: updated.select(*people.columns),
            SITES: sites.select("zona_id", "manager_id"),
        }
    )
    return updated.filter(is_staff).select(
        "person_id", "manager_id", "atasan_id", "changed"
    )


def reporting_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse each staff member's reporting chain to its root, detecting orphans and cycles.

    ``outcome`` is ``root``, ``orphan`` (the chain ends at a non-staff supervisor) or ``cycle``.
    """
    staff = read_table(spark, data_dir, PEOPLE).filter(col("peran") == DRIVER)
    return follow_chains(staff, "person_id", "atasan_id")
