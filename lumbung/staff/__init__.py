"""Staff reporting hierarchy jobs. Staff are the ride drivers, and a driver's zone is their site."""

from lumbung.staff.deliveries import retry_waiting, site_append
from lumbung.staff.sites import site_load
from lumbung.staff.supervision import manager_backfill, reporting_chain

__all__ = [
    "manager_backfill",
    "reporting_chain",
    "retry_waiting",
    "site_append",
    "site_load",
]
