import json

import pytest

from lumbung.operators import rules
from lumbung.operators.maintenance import (
    select_new_rows,
    assign_surrogate_keys,
    conform_to_schema,
    delete_matching,
)
from lumbung.operators.violations import (
    count_violations_per_rule,
    find_violating_keys,
    find_check_violations,
    find_key_violations,
)
from tests.support.comparison import collect_sorted


def test_null_passes_check_but_fails_require_true(frame):
    df = frame("x int", [(None,), (0,), (1,)])
    checks = [rules.Check("checked", "x > 0"), rules.require_true("required", "x > 0")]
    validated_df = rules.apply_checks(df, checks)
    assert collect_sorted(validated_df) == [
        (None, "required"),
        (0, "checked"),
        (1, None),
    ]
    assert [
        row[2]
        for row in collect_sorted(assign_surrogate_keys(validated_df, ["x"], "id", 5))
    ] == [None, None, 5]


def test_rejection_reason_is_first_violated_rule(frame):
    cases = [
        ((1, "long", 1), "long_code"),
        ((2, "a", 9), "unknown_parent"),
        ((3, "a", 9), "duplicate_code"),
        ((4, "A", None), None),
        ((5, None, 1), None),
        ((6, None, 1), None),
    ]
    df = frame("id int, code string, parent int", [row for row, _ in cases])
    ruleset = [
        rules.max_length("code", 3),
        rules.unique("code"),
        rules.foreign_key("parent", "p", "id"),
    ]
    validated_df = rules.apply_rules(
        df, ["id"], ruleset, {"p": frame("id int", [(1,)])}.get
    )
    assert collect_sorted(validated_df) == [(*row, reason) for row, reason in cases]


def test_violation_reports_include_full_rows_and_zero_counts(frame):
    df = frame(
        "id long, a int, b int", [(1, 1, 2), (2, 1, 2), (3, 1, None), (4, 9, None)]
    )
    read_table = {"t": df}.get
    key_rules = {
        "t": [
            rules.unique("a", "b"),
            rules.unique("id"),
            rules.foreign_key("a", "t", "id"),
        ]
    }
    violating_keys_df = find_violating_keys(read_table, key_rules)
    assert collect_sorted(violating_keys_df) == [("t.a", "9", 1), ("t.a,b", "1,2", 2)]
    counts_df = count_violations_per_rule(
        find_key_violations(read_table, key_rules, violating_keys_df), key_rules
    )
    assert collect_sorted(counts_df) == [
        ("t", "t.a", 1),
        ("t", "t.a,b", 2),
        ("t", "t.id", 0),
    ]

    (violation,) = find_check_violations(
        read_table, {"t": [rules.bounded("a", "< 5")]}
    ).collect()
    assert (violation.rule, violation.row_id) == ("bad_a", 4)
    assert json.loads(violation.row) == {"id": 4, "a": 9, "b": None}


def test_defaults_fill_only_omitted_columns(frame):
    schema = "id bigint, active boolean"
    defaults = {"active": True}
    assert collect_sorted(
        conform_to_schema(frame("id int", [(1,)]), schema, defaults)
    ) == [(1, True)]
    explicit_null_df = frame("active boolean, id int", [(None, 1)])
    assert collect_sorted(conform_to_schema(explicit_null_df, schema, defaults)) == [
        (1, None)
    ]
    with pytest.raises(ValueError, match="active"):
        conform_to_schema(frame("id int", []), schema)


def test_new_rows_exclude_existing_keys_and_keep_first_duplicate(frame):
    incoming_df = frame(
        "arrival int, key int, note string", [(1, 1, "x"), (3, 2, "y"), (2, 2, None)]
    )
    existing_df = frame("key int", [(1,), (1,)])
    assert collect_sorted(
        select_new_rows(incoming_df, existing_df, ["key"], "arrival")
    ) == [(2, 2, None)]
    assert collect_sorted(delete_matching(incoming_df, existing_df, ["key"])) == [
        (2, 2, None),
        (3, 2, "y"),
    ]


def test_primary_keys_are_enforced_and_duplicate_parents_do_not_fan_out(frame):
    df = frame("id int, parent int", [(1, 1), (2, 1), (2, None), (None, 1)])
    read_table = {"p": frame("id int", [(1,), (1,)])}.get
    validated_df = rules.apply_rules(
        df, ["id"], [rules.foreign_key("parent", "p", "id")], read_table
    )
    reasons = [reason for *_, reason in collect_sorted(validated_df)]
    assert reasons == ["missing_id", None, "duplicate_key", "duplicate_key"]


def test_validation_does_not_shuffle_rows(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    df = session.range(20_000).selectExpr(
        "id", "id + 1 AS parent", "greatest(id, 1) AS code"
    )
    ruleset = [rules.foreign_key("parent", "p", "id"), rules.unique("code")]
    validated_df = rules.apply_rules(
        df, ["id"], ruleset, {"p": session.range(20_000)}.get
    )
    validated_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert sorted(map(tuple, rules.filter_rejected(validated_df).collect())) == [
        (1, 2, 1, "duplicate_code"),
        (19_999, 20_000, 19_999, "unknown_parent"),
    ]
