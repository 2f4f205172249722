import csv
from pathlib import Path

import pytest

from lumbung import ride
from tests.support.comparison import query


def test_report_batch_raises_on_unknown_report(spark, data_folder):
    with pytest.raises(ValueError, match="nonsense"):
        ride.report_batch(spark, data_folder(), reports=["nonsense"])


def test_rider_estimates_are_within_five_percent(spark, sample_data):
    data_dir = sample_data("sf0.1")
    exact_counts_sql = """
        SELECT date_trunc('month', waktu_order)::DATE AS bulan, zona_pickup_id,
               count(*), count(DISTINCT user_id)
        FROM ride_order
        WHERE status = 'selesai' AND user_id IS NOT NULL AND zona_pickup_id IS NOT NULL
          AND waktu_order IS NOT NULL
        GROUP BY bulan, ROLLUP (zona_pickup_id)"""
    expected = {
        (month, zone): counts
        for month, zone, *counts in query(data_dir, exact_counts_sql)
    }
    estimates = ride.active_users_approx(spark, data_dir).collect()
    assert len(estimates) == len(expected)
    for row in estimates:
        trip_count, rider_count = expected[row.bulan, row.zona_pickup_id]
        assert row.trips == trip_count
        assert abs(row.active_users - rider_count) <= max(0.05 * rider_count, 2)
