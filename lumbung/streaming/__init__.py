"""Streaming jobs that update tables incrementally.

Late data is always processed, which rules out watermarks. State is therefore kept in Parquet
tables rather than in a state store, where it could never be evicted. Results do not depend on
batch boundaries, arrival order or restarts.
"""

from lumbung.streaming.accounts import ACCOUNT_TOTALS, bank_account_totals
from lumbung.streaming.enrolments import ENROLMENT_MERGE, enrolment_merge
from lumbung.streaming.logins import LOGIN_ALERTS, login_alerts
from lumbung.streaming.rides import DAILY_KPIS, ride_daily_kpis

STREAMS = {
    stream.table: stream
    for stream in (ACCOUNT_TOTALS, DAILY_KPIS, ENROLMENT_MERGE, LOGIN_ALERTS)
}

__all__ = ["bank_account_totals", "enrolment_merge", "login_alerts", "ride_daily_kpis"]
