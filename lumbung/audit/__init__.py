"""Data quality audits that report violations without modifying the raw tables."""

from lumbung.audit.integrity import (
    check_rules,
    duplicate_keys,
    missing_and_long_values,
    orphan_references,
)
from lumbung.audit.logins import login_addresses

__all__ = [
    "check_rules",
    "duplicate_keys",
    "login_addresses",
    "missing_and_long_values",
    "orphan_references",
]
