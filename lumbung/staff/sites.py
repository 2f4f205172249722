"""Load the site and person tables, which have circular and self-referencing foreign keys."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lumbung.operators.rules import foreign_key, require_values
from lumbung.plans.loading import Domain, Step, load_domain
from lumbung.plans.schema import Table
from lumbung.ride.tables import DRIVER
from lumbung.sources.raw import read_table
from lumbung.sources.schemas import RAW_SCHEMAS
from lumbung.sources.warehouse import REJECT_DEPTH, REJECT_REASON, Release, Warehouse

_UNKNOWN_REFERENCE = "unknown_reference"

SITES = Table(
    "zona",
    f"{RAW_SCHEMAS['zona']}, manager_id bigint",
    key=["zona_id"],
    rules=[
        require_values("nama_zona"),
        foreign_key(
            "manager_id", "ride_person", "person_id", reason=_UNKNOWN_REFERENCE
        ),
    ],
)
PEOPLE = Table(
    "ride_person",
    RAW_SCHEMAS["ride_person"],
    key=["person_id"],
    rules=[
        require_values("nama", "zona_id", "tanggal_daftar"),
        foreign_key("zona_id", SITES.name, reason=_UNKNOWN_REFERENCE),
        foreign_key("atasan_id", "ride_person", "person_id", reason=_UNKNOWN_REFERENCE),
    ],
)


def with_managers(sites: DataFrame, people: DataFrame) -> DataFrame:
    """Add ``manager_id``: each site's lowest driver id in ``people``, or null if it has none."""
    drivers_by_site = people.filter(col("peran") == DRIVER).groupBy("zona_id")
    managers = drivers_by_site.agg(F.min("person_id").alias("manager_id"))
    return sites.join(managers, "zona_id", "left")


def _build_staff_tables(
    spark: SparkSession, data_dir: str, loaded: Release
) -> dict[str, DataFrame]:
    sites, people = (
        read_table(spark, data_dir, table.name) for table in (SITES, PEOPLE)
    )
    return {SITES.name: with_managers(sites, people), PEOPLE.name: people}


STAFF = Domain(
    "staff", (SITES.name, PEOPLE.name), [Step(_build_staff_tables, [SITES, PEOPLE])]
)


def site_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load sites with their managers, and people with their sites and supervisors.

    A site's manager is its lowest-id driver. Rows with a missing value or an unknown reference are
    quarantined, and rejection cascades along foreign keys to preserve referential integrity.
    Self-references and cycles among supervisors are allowed. Returns each site and person with its
    ``reject_reason`` and its ``depth``, the minimum number of hops to an invalid row.
    """
    warehouse = Warehouse(spark, out_dir)
    load_domain(spark, data_dir, STAFF, warehouse.root)
    release = warehouse.current()
    manager_exprs = ((SITES, "manager_id"), (PEOPLE, "bigint(NULL)"))
    validation_results = (
        release.read_with_rejects(table.name).selectExpr(
            f"'{table.name}' AS objek",
            f"{table.key[0]} AS row_id",
            f"{manager_expr} AS manager_id",
            REJECT_REASON,
            f"int({REJECT_DEPTH}) AS depth",
        )
        for table, manager_expr in manager_exprs
    )
    return reduce(DataFrame.union, validation_results)
