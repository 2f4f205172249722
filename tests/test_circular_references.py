"""Tests for loads and deletes on tables with circular foreign keys. All names are synthetic."""

from datetime import date

import pytest

from lumbung import staff
from lumbung.operators.rules import foreign_key
from lumbung.sources.warehouse import Release
from tests.support.comparison import collect_sorted, collect_stored_tables


def make_person(person_id, site_id, supervisor_id=None, role="user", name="Ayu"):
    defaults = dict(tanggal_daftar=date(2024, 1, 1))
    return dict(
        person_id=person_id,
        zona_id=site_id,
        atasan_id=supervisor_id,
        peran=role,
        nama=name,
        **defaults
    )


def test_rejects_propagate_through_supervisors_and_managers(
    spark, data_folder, out_dir, monkeypatch
):
    valid_rows = [
        make_person(1, 1, 2, "driver"),
        make_person(2, 1, 1),
        make_person(3, 1, 3),
    ]
    invalid_rows = [
        make_person(4, 1, name=None),
        make_person(5, 1, 99),
        make_person(6, 99),
        make_person(7, None, 99),
    ]
    # Person 8 manages site 2, and rejects reach the cycle between 10 and 11 via two paths.
    dependent_rows = [
        make_person(8, 2, 4, "driver"),
        make_person(9, 2),
        make_person(10, 2, 11),
        make_person(11, 3, 10),
    ]
    sites = [(1, "North"), (2, "South"), (3, None), (4, "Empty")]
    data_dir = data_folder(
        ride_person=valid_rows + invalid_rows + dependent_rows, zona=sites
    )

    def fail_after_first_table(release, name, *args):
        if release.tables:
            raise InterruptedError
        return original_replace(release, name, *args)

    original_replace = Release.replace
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Release, "replace", fail_after_first_table)
        staff.site_load(spark, data_dir, out_dir)
    assert collect_stored_tables(spark, out_dir) == {}

    missing = "missing_value"
    unknown = "unknown_reference"
    rejected_parent = "rejected_parent"
    results = [
        row[1:] for row in collect_sorted(staff.site_load(spark, data_dir, out_dir))
    ]
    assert [row[2:] for row in results[:11]] == [
        *[(None, None)] * 3,
        *[(missing, 0), (unknown, 0), (unknown, 0), (missing, 0)],
        *[
            (rejected_parent, 1),
            (rejected_parent, 3),
            (rejected_parent, 2),
            (rejected_parent, 1),
        ],
    ]
    assert results[11:] == [
        (1, 1, None, None),
        (2, 8, rejected_parent, 2),
        (3, None, missing, 0),
        (4, None, None, None),
    ]
    tables = collect_stored_tables(spark, out_dir)
    assert [row.person_id for row in tables["ride_person"]] == [1, 2, 3]
    assert "reject_depth" not in tables["zona"][0].asDict()
    staff.site_load(spark, data_dir, out_dir)
    assert collect_stored_tables(spark, out_dir) == tables
