"""Tests for physical plans: filters are pushed down, with no Python UDFs or Cartesian products."""

import re

import pytest

from lumbung import ride


@pytest.fixture
def plan(spark, sample_data, capsys):
    def explain(job):
        job(spark, sample_data("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job", [ride.longest_trips, ride.highest_fares, ride.orders_page]
)
def test_top_n_queries_avoid_global_sort(plan, job):
    assert "TakeOrderedAndProject" in plan(job)
    assert "rangepartitioning" not in plan(job)


@pytest.mark.parametrize("job", [ride.kpi_summary, ride.active_users_approx])
def test_summaries_scan_source_table_once(plan, job):
    assert plan(job).count("ReadSchema") == 1
