import random
from bisect import bisect_left, bisect_right
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from lumbung.bank.history import TransactionHistory
from lumbung.sources.raw import read_table
from tests.support.comparison import query, collect_sorted
from tests.support.rows import make_request
from tests.support.tables import write_rows


def test_history_handles_late_duplicate_and_null_timestamp_rows(
    spark, data_folder, out_dir
):
    def make_batch(*rows):
        requests = [
            make_request(n, tanggal_transaksi=timestamp, rekening_id=-n)
            for n, timestamp in rows
        ]
        return read_table(spark, data_folder(transaksi=requests), "transaksi")

    january = datetime(2024, 1, 31, 23)
    february = datetime(2024, 2, 1)
    history = TransactionHistory(spark, out_dir)
    first_df = make_batch((1, january), (2, february), (3, february), (4, None))
    overlapping_df = make_batch((2, february), (4, None), (5, january), (5, january))
    for batch_df, expected_count in [
        (make_batch(), 0),
        (first_df, 3),
        (overlapping_df, 4),
        (overlapping_df, 4),
    ]:
        history.append(batch_df)
        assert history.read().count() == expected_count
    assert collect_sorted(
        history.rejects().select("transaksi_id", "reject_reason")
    ) == [(4, "no_time")]
    assert "4 rows" in str(
        spark.sql(f"DESCRIBE EXTENDED {history.analyze()}").collect()
    )

    # Partition pruning: reading January must succeed even when February's file is corrupt.
    (file,) = Path(out_dir).glob("riwayat_transaksi/bulan=2024-02-01/*.parquet")
    assert pq.read_table(file)["rekening_id"].to_pylist() == [-3, -2]
    file.write_bytes(b"corrupted on purpose for this test")
    assert collect_sorted(history.read([date(2024, 1, 15)]).select("transaksi_id")) == [
        (1,),
        (5,),
    ]


def test_history_ignores_uncommitted_task_output(spark, data_folder, out_dir):
    history = TransactionHistory(spark, out_dir)
    rows = [make_request(1)]
    # Simulate the task output left behind when the application crashes before the job commits.
    uncommitted_path = "riwayat_transaksi/_temporary/0/task_1_0001_m_000000/bulan=2025-01-01/part-0.parquet"
    write_rows(Path(out_dir) / uncommitted_path, "transaksi", rows)
    history.append(read_table(spark, data_folder(transaksi=rows), "transaksi"))
    assert history.read().count() == 1


def area_under_curve(labelled_scores):
    positive_scores = [score for defaulted, score in labelled_scores if defaulted]
    negative_scores = sorted(
        score for defaulted, score in labelled_scores if not defaulted
    )
    u_statistic = (
        sum(
            bisect_left(negative_scores, score) + bisect_right(negative_scores, score)
            for score in positive_scores
        )
        / 2
    )
    return u_statistic / len(positive_scores) / len(negative_scores)
