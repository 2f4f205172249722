"""Tests for the warehouse tables written by the campus, shop, factory, ride, staff and audit jobs."""

import json
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from lumbung import audit, campus, factory, ride, shop, staff
from lumbung.sources.raw import read_table
from lumbung.sources.warehouse import Warehouse
from tests.support.comparison import collect_sorted, collect_stored_tables
from tests.support.rows import make_member, make_request


def test_backfill_changes_only_supervisors_and_is_idempotent(
    spark, sample_data, tmp_path, out_dir
):
    data_dir = sample_data("sf0.001")
    assert (
        staff.manager_backfill(spark, data_dir, out_dir).filter("changed").count() > 0
    )
    old_df = read_table(spark, data_dir, "ride_person")
    new_df = Warehouse(spark, out_dir).current().read("ride_person")
    assert collect_sorted(new_df.drop("atasan_id")) == collect_sorted(
        old_df.drop("atasan_id")
    )
    assert collect_sorted(new_df.filter("peran = 'user'")) == collect_sorted(
        old_df.filter("peran = 'user'")
    )
    new_df.write.parquet(str(tmp_path / "ride_person.parquet"))
    assert staff.manager_backfill(spark, str(tmp_path)).filter("changed").count() == 0


def test_audits_write_violating_rows_and_a_count_for_every_rule(
    spark, data_folder, out_dir
):
    data_dir = data_folder(
        anggota=[
            make_member(1),
            make_member(2, email="m1@example.test", nama_depan=None),
        ],
        transaksi=[make_request(1, jumlah=Decimal(0))],
        aktivitas_login=[dict(aktivitas_id=1, ip_address="not an address")],
    )
    for name in audit.__all__:
        getattr(audit, name)(spark, data_dir, out_dir)
    tables = collect_stored_tables(spark, out_dir)
    expected = {
        "duplicate_key": (7, {"anggota.email": 2}),
        "orphan": (10, {"transaksi.rekening_id": 1}),
        "failed_check": (10, {"amount_positive": 1}),
        "bad_value": (14, {"missing_nama_depan": 1}),
    }
    for name, (num_rules, expected_violations) in expected.items():
        counts, rows = tables[f"{name}_counts"], tables[f"{name}_rows"]
        assert len(counts) == num_rules
        assert {
            row.rule: row.violations for row in counts if row.violations
        } == expected_violations
        assert len(rows) == sum(expected_violations.values())
    assert json.loads(tables["bad_value_rows"][0].row)["nomor_anggota"] == "M2"
    assert [row.ip_address for row in tables["login_addresses_rejects"]] == [
        "not an address"
    ]


def test_both_promo_tables_are_sorted_across_files(scattered, data_folder, out_dir):
    orders = [dict(order_id=37 * n % 100, promo_id=n % 2 or None) for n in range(100)]
    ride.orders_by_promo_use(scattered, data_folder(ride_order=orders), out_dir)
    release = Warehouse(scattered, out_dir).current()
    for first_id, table in enumerate(("without_promo", "with_promo")):
        files = sorted(Path(release.location(table)).glob("*.parquet"))
        ids = [
            order_id
            for file in files
            for order_id in pq.read_table(file)["order_id"].to_pylist()
        ]
        assert len(files) > 1 and ids == list(range(first_id, 100, 2))
