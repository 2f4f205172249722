"""Retail banking jobs: posting, lending, performance reports and fraud review."""

from lumbung.bank.closure import account_purge, delete_accounts
from lumbung.bank.repayments import loan_repayments
from lumbung.bank.statements import account_statements, fetch_statement

__all__ = [
    "account_purge",
    "account_statements",
    "delete_accounts",
    "fetch_statement",
    "loan_repayments",
]
