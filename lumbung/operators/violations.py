"""Audit existing tables for violations of declared integrity rules.

Rules are passed as a mapping from table name to that table's rules. Violations from all tables
share one schema: ``table_name``, ``rule``, ``row_id`` (first column) and the full ``row`` as JSON.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from lumbung.operators.joins import lookup
from lumbung.operators.rules import Check, ForeignKey, Rule, Unique
from lumbung.sources.inline import is_in_literals, inline_table

Reader = Callable[[str], DataFrame]
KeyRulesByTable = Mapping[str, Sequence[Unique | ForeignKey]]

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def rule_label(table: str, rule: Rule) -> str:
    """Return a rule's report label: a check's name, or ``table.column[,column]`` for a key."""
    return rule.name if isinstance(rule, Check) else f"{table}.{','.join(rule.columns)}"


def find_check_violations(
    read_table: Reader, rules_by_table: Mapping[str, Sequence[Check]]
) -> DataFrame:
    """Return one violation per row and failed check, scanning each table once."""

    def find_table_violations(table: str) -> DataFrame:
        rows = read_table(table)
        checks = rules_by_table[table]
        failed_check = explode(
            array(*(when(check.broken(), check.name) for check in checks))
        )
        invalid_rows = rows.filter(reduce(or_, (check.broken() for check in checks)))
        violations = invalid_rows.withColumn("rule", failed_check).filter(
            col("rule").isNotNull()
        )
        return _format_violations(violations, table, rows.columns)

    return reduce(DataFrame.union, map(find_table_violations, rules_by_table))


def find_violating_keys(
    read_table: Reader, rules_by_table: KeyRulesByTable
) -> DataFrame:
    """Return each duplicate or orphaned ``key_value`` (a string) with its ``rule`` and ``row_count``.

    Keys are aggregated before any join, so even a heavily skewed key contributes only one row.
    """

    def find_keys_for_rule(table: str, rule: Unique | ForeignKey) -> DataFrame:
        non_null_rows = read_table(table).filter(
            " AND ".join(f"{c} IS NOT NULL" for c in rule.columns)
        )
        key_counts = non_null_rows.groupBy(*rule.columns).agg(
            count("*").alias("row_count")
        )
        if isinstance(rule, Unique):
            key_counts = key_counts.filter(col("row_count") > 1)
        else:
            parent_keys = read_table(rule.parent).select(
                col(rule.parent_key).alias(rule.column)
            )
            key_counts = key_counts.join(parent_keys, rule.column, "left_anti")
        return key_counts.select(*_labelled_key_columns(table, rule), "row_count")

    return reduce(
        DataFrame.union,
        (
            find_keys_for_rule(t, rule)
            for t in rules_by_table
            for rule in rules_by_table[t]
        ),
    )


def find_key_violations(
    read_table: Reader, rules_by_table: KeyRulesByTable, keys: DataFrame
) -> DataFrame:
    """Return the rows matching ``keys`` from ``find_violating_keys``, scanning each table once."""

    def find_table_violations(table: str) -> DataFrame:
        rows = read_table(table)
        join_keys = ["rule", "key_value"]
        exploded_keys = inline(
            array(
                *(
                    struct(*_labelled_key_columns(table, rule))
                    for rule in rules_by_table[table]
                )
            )
        )
        table_keys = keys.filter(
            is_in_literals(
                "rule", [rule_label(table, rule) for rule in rules_by_table[table]]
            )
        )
        violations = lookup(
            rows.select("*", exploded_keys),
            table_keys.select(*join_keys),
            join_keys,
            "left_semi",
        )
        return _format_violations(violations, table, rows.columns)

    return reduce(DataFrame.union, map(find_table_violations, rules_by_table))


def count_violations_per_rule(
    violations: DataFrame, rules_by_table: Mapping[str, Sequence[Rule]]
) -> DataFrame:
    """Count the violating rows for each rule, including rules with no violations."""
    zero_rows = [
        (table, rule_label(table, rule), 0)
        for table in rules_by_table
        for rule in rules_by_table[table]
    ]
    zero_counts = inline_table(
        violations.sparkSession, zero_rows, "table_name string, rule string, n int"
    )
    return (
        zero_counts.union(violations.select("table_name", "rule", lit(1)))
        .groupBy("table_name", "rule")
        .agg(F.sum("n").alias("violations"))
    )


def _labelled_key_columns(table: str, rule: Unique | ForeignKey) -> list[Column]:
    key_value = expr(
        " || ',' || ".join(f"CAST({column} AS string)" for column in rule.columns)
    )
    return [lit(rule_label(table, rule)).alias("rule"), key_value.alias("key_value")]


def _format_violations(
    violations: DataFrame, table: str, columns: list[str]
) -> DataFrame:
    return violations.select(
        lit(table).alias("table_name"),
        "rule",
        col(columns[0]).alias("row_id"),
        to_json(struct(*columns), _JSON_OPTIONS).alias("row"),
    )
