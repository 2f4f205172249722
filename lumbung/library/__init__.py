"""Jobs for a multi-branch lending library: members, book copies, loans and fines."""

from lumbung.library.copies import copy_numbering, first_copy_lookup
from lumbung.library.deliveries import (
    checked_append,
    erase_members,
    member_purge,
    retry_waiting,
)
from lumbung.library.fees import late_fees
from lumbung.library.purge import branch_month_purge
from lumbung.library.reconciliation import borrower_reconciliation

__all__ = [
    "borrower_reconciliation",
    "branch_month_purge",
    "checked_append",
    "copy_numbering",
    "erase_members",
    "first_copy_lookup",
    "late_fees",
    "member_purge",
    "retry_waiting",
]
