"""Audits of not-null, length, key and check constraints.

Each audit publishes two tables: ``<audit>_rows`` with every violating row and the rule it violates,
and ``<audit>_counts`` with the violation count per rule, including rules with no violations.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from lumbung.audit import rule_books
from lumbung.operators.rules import Rule
from lumbung.operators.violations import (
    KeyRulesByTable,
    count_violations_per_rule,
    find_violating_keys,
    find_check_violations,
    find_key_violations,
)
from lumbung.sources.inline import inline_table
from lumbung.sources.raw import read_table
from lumbung.sources.warehouse import Release, Warehouse


def _write_audit_report(
    release: Release,
    audit_name: str,
    violations: DataFrame,
    rules: Mapping[str, Sequence[Rule]],
) -> tuple[DataFrame, DataFrame]:
    """Write an audit's violating rows and per-rule counts, and return both written tables."""
    rows = release.replace(f"{audit_name}_rows", violations)
    return rows, release.replace(
        f"{audit_name}_counts", count_violations_per_rule(rows, rules)
    )


def _audit_keys(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    audit_name: str,
    rules: KeyRulesByTable,
) -> DataFrame:
    read = partial(read_table, spark, data_dir)
    with Warehouse(spark, out_dir).release() as release:
        violating_keys = release.replace(
            f"{audit_name}_values", find_violating_keys(read, rules)
        )
        _write_audit_report(
            release, audit_name, find_key_violations(read, rules, violating_keys), rules
        )
    return violating_keys


def duplicate_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find duplicate values of single-column and composite unique keys."""
    return _audit_keys(
        spark, data_dir, out_dir, "duplicate_key", rule_books.UNIQUE_KEYS
    )


def orphan_references(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find foreign key values with no matching parent row, and the row count for each."""
    orphans = _audit_keys(spark, data_dir, out_dir, "orphan", rule_books.FOREIGN_KEYS)
    return orphans.select(
        "rule", col("key_value").cast("bigint").alias("missing_id"), "row_count"
    )


def check_rules(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the ids of rows that violate a range, enum or cross-column constraint."""
    violations = find_check_violations(
        partial(read_table, spark, data_dir), rule_books.CHECKS
    )
    with Warehouse(spark, out_dir).release() as release:
        rows, _ = _write_audit_report(
            release, "failed_check", violations, rule_books.CHECKS
        )
    return rows.select("rule", "row_id", "table_name").distinct()


def missing_and_long_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the rows checked and the violations for each not-null and max-length rule."""
    rules_by_kind = {
        "not_null": rule_books.REQUIRED_VALUES,
        "max_length": rule_books.LENGTH_LIMITS,
    }
    all_rules, rule_metadata = {}, []
    for kind, rules in rules_by_kind.items():
        for table, checks in rules.items():
            all_rules.setdefault(table, []).extend(checks)
            rule_metadata += [
                (table, check.name, check.column, kind) for check in checks
            ]

    read = partial(read_table, spark, data_dir)
    with Warehouse(spark, out_dir).release() as release:
        _, counts = _write_audit_report(
            release, "bad_value", find_check_violations(read, all_rules), all_rules
        )

    row_counts = (
        read(t).agg(lit(t).alias("table_name"), count("*").alias("checked"))
        for t in all_rules
    )
    schema = "table_name string, rule string, column_name string, kind string"
    return (
        counts.join(inline_table(spark, rule_metadata, schema), ["table_name", "rule"])
        .join(reduce(DataFrame.union, row_counts), "table_name")
        .selectExpr(
            "table_name", "column_name", "kind AS rule", "checked", "violations"
        )
    )
