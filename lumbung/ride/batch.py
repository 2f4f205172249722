"""Definitions of the 40 standard ride reports, and the batch job that writes them."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lumbung.plans.report_batch import Report, run_reports
from lumbung.ride import directories, kpis, listings

_COMPLETION_COLUMNS = ("total_order", "order_selesai", "completion_rate_pct")
_CANCELLATION_COLUMNS = ("total_order", "order_batal", "cancellation_rate_pct")


def _overall_report(name: str, *columns: str) -> Report:
    return Report(name, kpis.kpi_summary, columns)


def _monthly_report(name: str, *columns: str) -> Report:
    return Report(name, kpis.monthly_kpis, ("bulan", *columns), ascending="bulan")


def _status_count_report(name: str, count: str) -> Report:
    return Report(name, kpis.status_counts, ("status", count), descending=count)


def _value_count_report(
    name: str, grouping: str, value_column: str, count: str
) -> Report:
    columns = (f"nilai AS {value_column}", f"jumlah AS {count}")
    predicate = f"report = '{grouping}'"
    return Report(name, directories.master_counts, columns, predicate, descending=count)


def _flag_count_report(
    name: str, grouping: str, flag_column: str, count: str
) -> Report:
    columns = (f"nilai = 'true' AS {flag_column}", f"jumlah AS {count}")
    predicate = f"report = '{grouping}'"
    return Report(
        name, directories.master_counts, columns, predicate, descending=flag_column
    )


def _driver_report(name: str, listing: str, *columns: str) -> Report:
    columns = ("driver_id", "nama_driver", *columns)
    predicate = f"listing = '{listing}'"
    return Report(
        name, directories.driver_directory, columns, predicate, ascending="driver_id"
    )


REPORTS = {
    report.name: report
    for report in (
        Report("first_orders", listings.first_orders),
        Report("completed_orders", listings.completed_orders),
        Report("cancelled_orders", listings.cancelled_orders),
        Report("trips_in_progress", listings.trips_in_progress),
        Report("longest_trips", listings.longest_trips),
        Report("highest_fares", listings.highest_fares),
        Report("promo_orders", partial(listings.promo_listing, with_promo=True)),
        Report("non_promo_orders", partial(listings.promo_listing, with_promo=False)),
        _overall_report("order_count", "total_order"),
        _status_count_report("orders_per_status", "total_order"),
        _overall_report("completed_revenue", "gross_revenue"),
        _overall_report("mean_completed_fare", "avg_tarif_final"),
        _overall_report("distance_range", "min_jarak_km", "max_jarak_km"),
        _overall_report(
            "fare_summary",
            "total_revenue",
            "avg_tarif_all AS avg_tarif_final",
            "min_tarif_final",
            "max_tarif_final",
        ),
        _value_count_report("users_per_tier", "user_tier", "tier", "jumlah_user"),
        _status_count_report("assigned_orders_per_status", "jumlah_driver"),
        _flag_count_report(
            "premium_drivers", "driver_premium", "is_mitra_premium", "jumlah_driver"
        ),
        _flag_count_report(
            "premium_zones", "zone_premium", "is_premium", "jumlah_zona"
        ),
        _value_count_report("promos_per_type", "promo_type", "tipe", "jumlah_promo"),
        Report("incentive_totals", directories.incentive_totals),
        Report("zone_directory", directories.zone_directory),
        _driver_report(
            "driver_vehicles", "vehicle", "nama_tipe", "status", "is_mitra_premium"
        ),
        _driver_report("driver_zones", "zone", "nama_zona", "status"),
        _driver_report(
            "driver_zones_and_vehicles", "both", "nama_zona", "nama_tipe", "status"
        ),
        Report("user_directory", directories.user_directory),
        Report("orders_with_names", listings.orders_with_names),
        Report("orders_with_zones", listings.orders_with_zones),
        Report("orders_with_promos", listings.orders_with_promos),
        _monthly_report("monthly_orders", "total_order"),
        _monthly_report("monthly_completed_orders", "order_selesai AS total_order"),
        _monthly_report("monthly_revenue", "gross_revenue"),
        Report("orders_by_hour", kpis.orders_by_hour),
        Report("orders_by_weekday", kpis.orders_by_weekday),
        _overall_report(
            "outcome_counts", "order_selesai", "order_batal", "order_dalam_perjalanan"
        ),
        _overall_report("completion_rate", *_COMPLETION_COLUMNS),
        _overall_report("cancellation_rate", *_CANCELLATION_COLUMNS),
        _monthly_report("monthly_completion_rate", *_COMPLETION_COLUMNS),
        _monthly_report("monthly_cancellation_rate", *_CANCELLATION_COLUMNS),
        Report("unused_promos", directories.unused_promos),
        Report("orders_per_user", directories.orders_per_user),
    )
}


def report_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    reports: Sequence[str] | None = None,
) -> DataFrame:
    """Write all 40 standard reports, or only the named ones, each to its own CSV directory.

    A rerun with the same ``out_dir`` writes only the reports that are missing or stale.
    Returns each report's row count.
    """
    names = list(dict.fromkeys(REPORTS if reports is None else reports))
    if unknown := [name for name in names if name not in REPORTS]:
        raise ValueError(f"unknown reports {unknown}; choose from {', '.join(REPORTS)}")
    return run_reports(
        spark,
        data_dir,
        out_dir,
        [REPORTS[name] for name in names],
        inputs=("ride_order", "ride_person", "zona", "promo"),
        summaries=(
            kpis.kpi_summary,
            kpis.monthly_kpis,
            kpis.status_counts,
            directories.master_counts,
        ),
    )
