"""Tests for incremental loads with circular foreign keys. All people and sites are synthetic."""

from itertools import count
from random import Random

import pytest

from lumbung import staff
from lumbung.operators.rules import foreign_key
from lumbung.sources.warehouse import Warehouse
from tests.support.comparison import collect_sorted, collect_stored_tables
from tests.test_circular_references import make_person

FOREIGN_KEYS = [
    foreign_key(column, "nodes", "id", reason="unknown") for column in ("boss", "coach")
]


def reference_validate(stored_ids, rows):
    """Validate a batch row by row, mapping each new id to (reject reason, depth), or None if valid."""
    new_rows = {row[0]: row for row in rows if row[0] not in stored_ids}
    rejects = {}
    for row_id, name, *parent_ids in new_rows.values():
        if name is None:
            rejects[row_id] = ("missing_name", 0)
        elif not set(parent_ids) <= {None, *stored_ids, *new_rows}:
            rejects[row_id] = ("unknown", 0)
    for depth in count(1):
        child_ids = [
            n
            for n, row in new_rows.items()
            if n not in rejects and set(row[2:]) & set(rejects)
        ]
        if not child_ids:
            return {row_id: rejects.get(row_id) for row_id in new_rows}
        rejects |= dict.fromkeys(child_ids, ("rejected_parent", depth))


def test_retry_loads_cycle_split_across_batches(spark, data_folder, out_dir):
    def append_batch(run_id, table, rows):
        batch = {
            table: spark.read.parquet(f"{data_folder(**{table: rows})}/{table}.parquet")
        }
        staff.deliveries.append_run(Warehouse(spark, out_dir), batch, run_id)

    first_batch = [make_person(1, 1, 2, "driver"), make_person(3, 2), make_person(4, 2)]
    staff.site_append(
        spark, data_folder(zona=[(1, "North")], ride_person=first_batch), out_dir
    )
    # Only the latest version of person 4 is retried, and its name is null.
    append_batch(2, "ride_person", [make_person(2, 1, 1), make_person(4, 2, name=None)])
    append_batch(3, "zona", [(2, "South"), (3, None)])

    assert [
        row[1:] for row in collect_sorted(staff.retry_waiting(spark, out_dir, run=4))
    ] == [
        *[(person_id, 4, "unknown_reference") for person_id in (1, 2, 3)],
        (4, None, "unknown_reference"),
        (1, 4, "rejected_parent"),
        (2, 3, None),
        (3, None, "missing_value"),
    ]
    tables = collect_stored_tables(spark, out_dir)
    assert [site.manager_id for site in tables["zona"]] == [1, None]
    staff.retry_waiting(spark, out_dir, run=4)
    assert collect_stored_tables(spark, out_dir) == tables
    with pytest.raises(ValueError, match="another delivery"):
        staff.retry_waiting(spark, out_dir, run=3)
