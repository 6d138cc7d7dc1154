"""Tests for session settings scoped to a single step."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_rows
from tripflow.session import default_setting
from tripflow.sources.lake import overwrite_folder

MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def test_default_setting_persists_until_last_context_exits(spark):
    with default_setting(spark, MAX_WRITERS_SETTING, 5):
        with default_setting(spark, MAX_WRITERS_SETTING, 5):
            pass
        assert spark.conf.get(MAX_WRITERS_SETTING) == "5"
    assert spark.conf.get(MAX_WRITERS_SETTING, None) is None


def test_default_setting_does_not_override_session_value(spark, configure):
    configure(MAX_WRITERS_SETTING, "0")
    with default_setting(spark, MAX_WRITERS_SETTING, 5):
        assert spark.conf.get(MAX_WRITERS_SETTING) == "0"
    assert spark.conf.get(MAX_WRITERS_SETTING, None) == "0"


@pytest.mark.parametrize("target", ["table", "folder"])
def test_write_succeeds_when_another_thread_exits_default_setting(
    spark, warehouse, tmp_path, target
):
    planned_marker = tmp_path / "planned"
    release_marker = tmp_path / "released"

    def block_until_released(batches):
        planned_marker.touch()
        while not release_marker.exists():
            time.sleep(0.05)
        yield from batches

    ids_df = spark.range(6, numPartitions=1).mapInArrow(
        block_until_released, "id bigint"
    )
    # Use more partition values than tasks so some task gets interleaved rows from several of them.
    df = ids_df.selectExpr("id", "explode(sequence(0, 19)) AS part").repartition("part")
    writers = {
        "table": lambda: warehouse.table("parts").replace(df, partition_by=["part"]),
        "folder": lambda: overwrite_folder(df, str(tmp_path / "parts"), "part"),
    }
    with ThreadPoolExecutor(max_workers=1) as pool:
        with default_setting(spark, MAX_WRITERS_SETTING, 32):
            write_future = pool.submit(writers[target])
            while not (planned_marker.exists() or write_future.done()):
                time.sleep(0.05)
        release_marker.touch()
    assert_rows(
        write_future.result(),
        [(row_id, part) for row_id in range(6) for part in range(20)],
    )
    assert spark.conf.get(MAX_WRITERS_SETTING, None) is None
