"""Ride-hailing reports on orders, riders, drivers, zones and promotions."""

from lumbung.ride.batch import report_batch
from lumbung.ride.directories import (
    driver_directory,
    incentive_totals,
    master_counts,
    orders_per_user,
    unused_promos,
    user_directory,
    zone_directory,
)
from lumbung.ride.kpis import (
    active_users_approx,
    driver_weekly_roster,
    kpi_summary,
    monthly_kpis,
    orders_by_hour,
    orders_by_weekday,
    status_counts,
)
from lumbung.ride.listings import (
    cancelled_orders,
    completed_orders,
    first_orders,
    highest_fares,
    longest_trips,
    orders_by_promo_use,
    orders_page,
    orders_with_names,
    orders_with_promos,
    orders_with_zones,
    trips_in_progress,
)

__all__ = [
    "active_users_approx",
    "cancelled_orders",
    "completed_orders",
    "driver_directory",
    "driver_weekly_roster",
    "first_orders",
    "highest_fares",
    "incentive_totals",
    "kpi_summary",
    "longest_trips",
    "master_counts",
    "monthly_kpis",
    "orders_by_hour",
    "orders_by_promo_use",
    "orders_by_weekday",
    "orders_page",
    "orders_per_user",
    "orders_with_names",
    "orders_with_promos",
    "orders_with_zones",
    "report_batch",
    "status_counts",
    "trips_in_progress",
    "unused_promos",
    "user_directory",
    "zone_directory",
]
