"""Shared fixtures for the Spark session and test data directories."""

import os

import pandas as pd
import pytest

from tests.faults import NO_BROADCAST_CONF
from tests.odd_data import generate_edge_case_tables, write_tables
from tripflow.schemas import DROPOFF, PICKUP
from tripflow.session import build_session
from tripflow.sources.inputs import input_path
from tripflow.sources.lake import Lake
from tripflow.sources.tables import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a DST time zone; results must not depend on the time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    time_zone = "America/New_York"
    java_options = [
        f"-Duser.timezone={time_zone}",
        # Test data is too small to benefit from the optimizing JIT compiler.
        "-XX:TieredStopAtLevel=1",
        "-XX:ReservedCodeCacheSize=512m",
    ]
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.session.timeZone": time_zone,
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.checkpoint.dir": str(base_dir / "scratch"),
            "spark.buffer.pageSize": "2m",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": " ".join(java_options),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def trips(any_dir):
    """Load the raw trips from ``any_dir`` into pandas for computing expected results."""
    trips_pdf = pd.read_parquet(input_path(any_dir, "trip_records"))
    duration_min = (trips_pdf[DROPOFF] - trips_pdf[PICKUP]).dt.total_seconds() / 60
    return trips_pdf.assign(
        pickup_date=trips_pdf[PICKUP].dt.date,
        trip_duration_min=duration_min,
        has_sound_distance=trips_pdf.trip_distance.between(0, 100, inclusive="right"),
        has_sound_duration=duration_min.between(0, 180, inclusive="right"),
    )


@pytest.fixture
def configure(spark):
    """Override Spark configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def without_broadcasts(configure):
    """Disable broadcast joins so small tables exercise the large-table code path."""
    for key, value in NO_BROADCAST_CONF.items():
        configure(key, value)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
