"""Declarative integrity rules and their enforcement at load time.

Unlike a database, which aborts a load at the first invalid row, this module validates every row
and sets ``reject_reason`` on invalid rows to the name of the first rule they violate.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from lumbung.operators.joins import lookup
from lumbung.operators.key_sets import missing_keys, shared_keys
from lumbung.session import run_in_parallel
from lumbung.sources.warehouse import REJECT_REASON


@dataclass(frozen=True)
class Check:
    """A row-level SQL condition. As with a SQL CHECK constraint, a null result passes."""

    name: str
    condition: str
    column: str | None = None

    def broken(self) -> Column:
        """Return a non-null boolean column that is true where the check is violated."""
        return expr(f"({self.condition}) IS FALSE")


@dataclass(frozen=True)
class Unique:
    """A unique constraint on ``columns``. Keys that contain a null never count as duplicates."""

    columns: tuple[str, ...]
    reason: str | None = None

    @property
    def name(self) -> str:
        return self.reason or f"duplicate_{'_'.join(self.columns)}"


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key constraint: non-null ``column`` values must exist in ``parent.parent_key``.

    With ``cascade``, deleting a parent row deletes its children; otherwise they block the delete.
    """

    column: str
    parent: str
    parent_key: str
    cascade: bool = False
    reason: str | None = None

    @property
    def name(self) -> str:
        return self.reason or f"unknown_{self.column}"

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,)


Rule = Check | Unique | ForeignKey


def require_true(name: str, condition: str) -> Check:
    """Require a condition to be true. Unlike in a plain ``Check``, a null result fails."""
    return Check(name, f"({condition}) IS TRUE")


def not_null(*columns: str) -> list[Check]:
    """Create a NOT NULL check for each column. Empty strings pass."""
    return [
        Check(f"missing_{column}", f"{column} IS NOT NULL", column)
        for column in columns
    ]


def require_values(*columns: str) -> Check:
    """Require all columns to be non-null, with the single reject reason ``missing_value``."""
    return Check(
        "missing_value", " AND ".join(f"{column} IS NOT NULL" for column in columns)
    )


def max_length(column: str, limit: int) -> Check:
    """Limit a string column to ``limit`` code points."""
    return Check(f"long_{column}", f"length({column}) <= {limit}", column)


def in_list_sql(column: str, values: Sequence[str]) -> str:
    """Build a SQL ``IN`` predicate from simple strings that need no escaping."""
    return f"{column} IN ({', '.join(map(repr, values))})"


def one_of(column: str, values: Sequence[str]) -> Check:
    """Require a string column to exactly match one of the allowed ``values``."""
    return Check(f"bad_{column}", in_list_sql(column, values), column)


def bounded(column: str, comparison: str) -> Check:
    """Require a column to satisfy a comparison such as ``> 0`` or ``BETWEEN 0 AND 100``."""
    return Check(f"bad_{column}", f"{column} {comparison}", column)


def unique(*columns: str, reason: str | None = None) -> Unique:
    """Declare a single-column or composite unique key, with an optional reject ``reason``."""
    return Unique(columns, reason)


def foreign_key(
    column: str,
    parent: str,
    parent_key: str | None = None,
    *,
    cascade: bool = False,
    reason: str | None = None,
) -> ForeignKey:
    """Declare a foreign key. ``parent_key`` defaults to the same name as ``column``."""
    return ForeignKey(column, parent, parent_key or column, cascade, reason)


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed all rules."""
    return validated.filter(col(REJECT_REASON).isNull()).drop(REJECT_REASON)


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that violated a rule, with their reject reason."""
    return validated.filter(col(REJECT_REASON).isNotNull())


def apply_checks(rows: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Set ``reject_reason`` to the first failed check, preserving any existing reason."""
    existing_reason = (
        col(REJECT_REASON)
        if REJECT_REASON in rows.columns
        else lit(None).cast("string")
    )
    check_reasons = (when(check.broken(), check.name) for check in checks)
    return rows.withColumn(REJECT_REASON, coalesce(existing_reason, *check_reasons))


def mark_shared_keys(rows: DataFrame, key: Sequence[str], mark: str) -> DataFrame:
    """Add a boolean column ``mark`` flagging non-null keys duplicated among non-rejected rows."""
    accepted = filter_accepted(rows) if REJECT_REASON in rows.columns else rows
    duplicate_keys = shared_keys(accepted, key)
    if duplicate_keys is None:
        return rows.withColumn(mark, lit(False))
    return lookup(rows, duplicate_keys.withColumn(mark, lit(True)), key, "left").fillna(
        {mark: False}
    )


def apply_rules(
    rows: DataFrame,
    key: Sequence[str],
    rules: Sequence[Rule],
    read_parent: Callable[[str], DataFrame] | None = None,
) -> DataFrame:
    """Validate rows against their primary ``key`` and any check, unique or foreign key rules.

    Rows with a null in the primary key are rejected, as are all rows with a duplicate primary key,
    since there is no way to tell which is correct. Among duplicates under a ``Unique`` rule, only
    the row with the lowest primary key passes that rule, even if it fails others. This keeps the
    rules independent of each other.

    Each key constraint is evaluated on its own columns, and only the violating values are joined
    back. If they are small enough to broadcast, the full rows are never shuffled. The input is
    scanned several times, so materialize it first.
    """
    primary_key_sql = key[0] if len(key) == 1 else f"struct({', '.join(key)})"

    def find_violating_values(rule: Unique | ForeignKey) -> DataFrame | None:
        if isinstance(rule, Unique):
            return shared_keys(
                rows, rule.columns, expr(f"min({primary_key_sql}) AS _holder")
            )
        parent_keys = read_parent(rule.parent).select(rule.parent_key)
        return missing_keys(rows.select(rule.column), parent_keys)

    key_rules = [rule for rule in rules if not isinstance(rule, Check)]
    jobs = [partial(mark_shared_keys, rows, key, "_shared_key")]
    jobs += [partial(find_violating_values, rule) for rule in key_rules]
    flagged, *rule_results = run_in_parallel(rows.sparkSession, lambda job: job(), jobs)
    violations_by_rule = dict(zip(key_rules, rule_results))

    checks = [*not_null(*key), Check("duplicate_key", "NOT _shared_key")]
    for index, rule in enumerate(rules):
        marker_col = f"_rule_{index}"
        if isinstance(rule, Check):
            checks.append(rule)
        elif violations_by_rule[rule] is not None:
            if isinstance(rule, Unique):
                violations = violations_by_rule[rule].withColumnRenamed(
                    "_holder", marker_col
                )
                checks.append(Check(rule.name, f"{marker_col} = {primary_key_sql}"))
            else:
                violations = violations_by_rule[rule].withColumn(marker_col, lit(True))
                checks.append(Check(rule.name, f"{marker_col} IS NULL"))
            flagged = lookup(flagged, violations, rule.columns, "left", skew_of=rows)
    columns = [column for column in rows.columns if column != REJECT_REASON]
    return apply_checks(flagged, checks).select(*columns, REJECT_REASON)
