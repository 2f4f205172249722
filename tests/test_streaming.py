"""Streaming results are independent of batch boundaries, batch order, and restarts."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lumbung import streaming
from lumbung.sources.warehouse import Warehouse
from lumbung.streaming.upsert import RunningTotals
from tests.support.comparison import collect_sorted, collect_stored_tables
from tests.support.rows import account, make_enrolment, make_request
from tests.support.tables import write_rows

CASES = [
    (streaming.DAILY_KPIS, streaming.ride_daily_kpis),
    (streaming.ACCOUNT_TOTALS, streaming.bank_account_totals),
    (streaming.ENROLMENT_MERGE, streaming.enrolment_merge),
    (streaming.LOGIN_ALERTS, streaming.login_alerts),
]


def stop_after(action):
    def wrapper(*args):
        action(*args)
        raise InterruptedError("stopped")

    return wrapper


def test_duplicate_requests_are_posted_or_rejected_exactly_once(
    spark, tmp_path, out_dir
):
    requests = [
        make_request(1, kode_jenis=4, rekening_penerima_id=2),
        make_request(2, status="GAGAL"),
    ]
    write_rows(tmp_path / "rekening.parquet", "rekening", [account(1), account(2)])
    for batch_id in range(2):
        write_rows(
            tmp_path / f"transaksi.parquet/{batch_id}.parquet",
            "transaksi",
            requests * 2,
        )
        streaming.bank_account_totals(spark, str(tmp_path), out_dir)
    tables = collect_stored_tables(spark, out_dir)
    assert [(e.rekening_id, e.arah) for e in tables["buku_besar"]] == [
        (1, "DEBIT"),
        (2, "KREDIT"),
    ]
    assert [row.reject_reason for row in tables["buku_besar_rejects"]] == [
        "not_succeeded"
    ]


def test_running_stream_upserts_rows_from_new_files(spark, tmp_path, out_dir):
    source_dir = tmp_path / "krs.parquet"
    warehouse = Warehouse(spark, out_dir)
    source_dir.mkdir()
    query = streaming.ENROLMENT_MERGE.start(warehouse, str(tmp_path), every="1 second")
    try:
        for attempts, row_id in enumerate((9, 4), 1):
            # Write, then rename atomically, so the stream never reads a partial file.
            write_rows(tmp_path / "next.parquet", "krs", [make_enrolment(row_id)])
            (tmp_path / "next.parquet").rename(source_dir / f"{row_id}.parquet")
            # The first call may return based on a directory listing taken just before the file arrived.
            for _ in range(2):
                query.processAllAvailable()
            (merged,) = collect_stored_tables(spark, out_dir)["enrolments"]
            assert (merged.baris_id, merged.attempts) == (row_id, attempts)
    finally:
        query.stop()


def test_failed_logins_at_max_timestamp_raise_alerts(spark, data_folder):
    failed_login = dict(nasabah_id=1, waktu_login=datetime.max, status_login="GAGAL")
    data_dir = data_folder(
        aktivitas_login=[dict(failed_login, aktivitas_id=n) for n in (1, 2, 3)]
    )
    assert streaming.login_alerts(spark, data_dir).count() == 4


def test_rejects_modified_single_file_source(spark, data_folder, out_dir):
    data_dir = data_folder(krs=[make_enrolment(1)])
    streaming.enrolment_merge(spark, data_dir, out_dir)
    write_rows(
        Path(data_dir) / "krs.parquet", "krs", [make_enrolment(1), make_enrolment(2)]
    )
    with pytest.raises(ValueError, match="must be a folder"):
        streaming.enrolment_merge(spark, data_dir, out_dir)


@pytest.mark.parametrize(
    ("stream", "job"), CASES, ids=[stream.table for stream, _ in CASES]
)
def test_empty_source_directory_produces_empty_table(spark, tmp_path, stream, job):
    write_rows(tmp_path / "rekening.parquet", "rekening", [])
    (tmp_path / f"{stream.source}.parquet").mkdir()
    assert job(spark, str(tmp_path)).count() == 0


def test_warehouse_rejects_checkpoint_from_another_query(
    spark, data_folder, tmp_path, out_dir
):
    data_dir = data_folder(
        krs=[make_enrolment(1), make_enrolment(2, mahasiswa_id=None)]
    )
    streaming.enrolment_merge(spark, data_dir, out_dir, batches=1)
    assert [
        row.baris_id
        for row in collect_stored_tables(spark, out_dir)["enrolments_rejects"]
    ] == [2]

    with Warehouse(spark, out_dir).release() as release:
        release.notes["stream enrolments"]["query"] = "another query"
    write_rows(
        Path(release.location("krs_inbox")) / "more.parquet", "krs", [make_enrolment(3)]
    )
    with pytest.raises(StreamingQueryException, match="another stream checkpoint"):
        streaming.enrolment_merge(spark, data_dir, out_dir)


def corrupt_first_partition(release, table):
    """Overwrite the files in a table's earliest date partition with invalid bytes so reads fail."""
    for file in Path(min(release.paths(table))).glob("*.parquet"):
        file.write_bytes(b"not parquet")


def test_small_batch_prunes_partitions_and_does_not_rewrite_totals(
    spark, tmp_path, out_dir
):
    def run_batch(batch_name, requests):
        write_rows(
            tmp_path / f"transaksi.parquet/{batch_name}.parquet", "transaksi", requests
        )
        totals_df = streaming.bank_account_totals(spark, str(tmp_path), out_dir)
        return Warehouse(spark, out_dir).current(), collect_sorted(
            totals_df.select("rekening_id", "entries")
        )

    second_day = dict(tanggal_transaksi=datetime(2025, 1, 2))
    write_rows(tmp_path / "rekening.parquet", "rekening", map(account, range(1, 21)))
    first_day_requests = [make_request(n, rekening_id=n) for n in range(2, 21)]
    before, _ = run_batch("a", [*first_day_requests, make_request(1, **second_day)])
    corrupt_first_partition(before, "buku_besar")

    after, totals = run_batch(
        "b", [make_request(1, **second_day), make_request(99, **second_day)]
    )
    assert totals == [(1, 2), *((n, 1) for n in range(2, 21))]
    assert after.paths("account_totals_folded") == before.paths("account_totals_folded")
    assert after.read("account_totals_pending").count() == 1


def test_login_batch_reads_only_nearby_date_partitions(spark, tmp_path, out_dir):
    def run_batch(batch_name, id_day_pairs):
        failed_login = dict(nasabah_id=1, status_login="GAGAL")
        rows = [
            dict(failed_login, aktivitas_id=n, waktu_login=datetime(2025, 1, d))
            for n, d in id_day_pairs
        ]
        write_rows(
            tmp_path / f"aktivitas_login.parquet/{batch_name}.parquet",
            "aktivitas_login",
            rows,
        )
        return streaming.login_alerts(spark, str(tmp_path), out_dir).count()

    assert run_batch("a", [(1, 1), (2, 9), (3, 9)]) == 0
    corrupt_first_partition(Warehouse(spark, out_dir).current(), "login_evidence")
    assert run_batch("b", [(4, 9)]) == 4


def test_pending_totals_are_merged_and_compacted_at_thresholds(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr("lumbung.streaming.upsert._MAX_PENDING_PIECES", 2)
    totals = RunningTotals("totals", "id", {"n": "sum(n)"})
    pending_path_counts = []
    for num_keys in (10, 1, 1, 1, 4):
        with Warehouse(spark, out_dir).release() as release:
            totals.add(release, spark.range(num_keys).selectExpr("id", "1L AS n"))
        pending_path_counts.append(len(release.paths("totals_pending")))
    assert pending_path_counts == [0, 1, 2, 1, 0]
    assert [n for _, n in collect_sorted(totals.read(release))] == [
        5,
        2,
        2,
        2,
        1,
        1,
        1,
        1,
        1,
        1,
    ]
