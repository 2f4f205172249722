"""Shared fixtures. ``TEST_DATA_DIR`` must point to the directory with sf0.001, sf0.01 and sf0.1."""

import os
from itertools import count

import pytest

from lumbung.operators.joins import HOT_KEY_ROWS_CONF
from tests.support.awkward import generate_edge_case_tables
from tests.support.sessions import local_session
from tests.support.tables import to_arrow_table, write_data_folder


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture(scope="session")
def scattered(spark):
    """A session that forces large-data plans: no broadcast joins, a low salting threshold and no
    partition coalescing. Its time zone observes daylight saving, which must not affect results.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(HOT_KEY_ROWS_CONF, "40")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def sample_data():
    """Return the path to the sample tables for a scale factor."""
    return lambda scale="sf0.01": os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture
def frame(scattered):
    """Build a DataFrame from a DDL schema and tuples."""
    return lambda schema, rows: scattered.createDataFrame(
        to_arrow_table(schema, rows), schema
    )


@pytest.fixture
def data_folder(spark, tmp_path):
    """Write the given rows for each table to a new data directory."""
    counter = count()
    return lambda **tables: write_data_folder(
        tmp_path / f"data{next(counter)}", **tables
    )


@pytest.fixture(params=["sample", "awkward"])
def any_data(request, sample_data, data_folder):
    return (
        sample_data()
        if request.param == "sample"
        else data_folder(**generate_edge_case_tables(seed=2))
    )


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out dir")
