"""Tests for reading, writing and loading CSV files. The malformed lines are synthetic."""

import gzip
import re
from datetime import datetime
from pathlib import Path

import pytest

from tests.builders import create_df, create_csv_lines_df
from tests.compare import assert_rows
from tripflow.errors import VerificationError
from tripflow.schemas import CSV_LINE, ZONE
from tripflow.sources import csv_files, jdbc
from tripflow.sources.inputs import read_input

HEADER = "VendorID,trip_distance,fare_amount"


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "csv").mkdir()
    return tmp_path / "csv"


def test_columns_resolve_by_name_in_plain_compressed_and_crlf_files(spark, folder):
    (folder / "a 2021-01.csv").write_text("﻿VendorID,extra,note\r\n2.0,.5,x\r\n\r\n")
    (folder / "b_2021-02.csv.gz").write_bytes(
        gzip.compress(b"EXTRA,vendorid,extra\nNaN,1,9")
    )
    trips = csv_files.read_csv(spark, str(folder))
    expected = [
        ("a 2021-01.csv", "2021-01", 2, 0.5),
        ("b_2021-02.csv.gz", "2021-02", 1, None),
    ]
    assert_rows(
        trips.select("file_name", "source_month", "vendorid", "extra"), expected
    )


def test_line_numbers_are_preserved_across_input_splits(spark, folder, configure):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    lines = [HEADER] + [HEADER if n % 100 == 0 else f"{n},1,1" for n in range(2, 1001)]
    (folder / "trips_2021-01.csv").write_text("\n".join(lines))
    parsed = csv_files.parse_files(csv_files.open_folder(spark, str(folder))).lines
    expected = [
        (n, None, "vendorid") if n % 100 == 0 else (n, n, None) for n in range(2, 1001)
    ]
    assert_rows(parsed.select("line_no", "vendorid", "bad_column"), expected)


def test_large_compressed_file_is_parsed_in_parallel(spark, folder):
    lines = [HEADER] + [f"{line_no},1,1" for line_no in range(2, 30_001)]
    (folder / "trips_2021-01.csv.gz").write_bytes(
        gzip.compress("\n".join(lines).encode())
    )
    parsed = csv_files.parse_files(csv_files.open_folder(spark, str(folder))).lines
    assert len(parsed.inputFiles()) == 8
    assert parsed.count() == parsed.filter("line_no = vendorid").count() == 29_999


@pytest.mark.parametrize("lines_per_piece", [7, 1000])
def test_csv_lines_round_trip(spark, odd_dir, folder, lines_per_piece):
    lines = read_input(spark, odd_dir, "trip_csv_lines")
    csv_files.write_files(lines, str(folder), "gzip", lines_per_piece)
    assert_rows(csv_files.read_lines(spark, str(folder)), lines)


def test_each_part_file_is_a_standalone_csv(spark, folder):
    lines = create_csv_lines_df(spark, {"long.csv": ["h", "1", "2", "3"]}).repartition(
        3
    )
    csv_files.write_files(lines, str(folder), lines_per_piece=2)
    part_files = sorted(Path(folder).glob("*/file_name=long.csv/*/part-*"))
    assert [part_file.read_text() for part_file in part_files] == [
        "h\n1\n2\n",
        "h\n3\n",
    ]


def test_zone_lookup_round_trip(spark, odd_dir, folder):
    zones = read_input(spark, odd_dir, "zone_lookup").select(*ZONE)
    csv_files.write_zones(zones, str(folder))
    assert_rows(csv_files.read_zones(spark, str(folder)), zones)


def test_schema_is_inferred_from_all_values_in_all_files(spark, folder):
    (folder / "a_2021-01.csv").write_text(
        "id,Fee (usd),at,none\n1,2,2021-01-01 10:00:00,\n"
    )
    (folder / "b_2021-01.csv").write_text("fee (USD),id\n2.0,3\n")
    df = csv_files.read_inferred(spark, str(folder)).drop(*CSV_LINE, "problem")
    expected = {
        "id": "bigint",
        "fee (usd)": "double",
        "at": "timestamp_ntz",
        "none": "string",
    }
    assert dict(df.dtypes) == expected
    assert_rows(df.select("id", "at"), [(1, datetime(2021, 1, 1, 10)), (3, None)])


def test_inferred_columns_can_share_names_with_metadata_columns(spark, folder):
    (folder / "a_2021-01.csv").write_text(
        "\ufeffreason,problem,file_name\r\nlate,1,x\r\n"
    )
    df = csv_files.read_inferred(spark, str(folder))
    columns = ("reason", "problem", "file_name", "_problem", "_file_name")
    assert_rows(df.select(*columns), [("late", 1, "x", None, "a_2021-01.csv")])


def test_header_is_read_without_scanning_the_whole_file(spark, folder):
    compressed = gzip.compress(
        "\n".join([HEADER, *map(str, range(3_000_000))]).encode(), 1
    )
    (folder / "cut_2021-01.csv.gz").write_bytes(compressed[:-1000])
    assert_rows(
        csv_files.open_folder(spark, str(folder)).headers.select("header"), [(HEADER,)]
    )


@pytest.mark.parametrize("root", ["file://{}", "hdfs://shared{}"])
def test_embedded_database_works_under_any_scratch_root(
    spark, tmp_path, monkeypatch, root
):
    monkeypatch.setattr(
        jdbc, "new_folder", lambda *_: root.format(tmp_path / "database")
    )
    assert (
        jdbc.replace_table(spark.range(3), jdbc.get_session_database(spark), "ids") == 3
    )


def test_jdbc_load_retries_after_duplicate_inserts(spark, monkeypatch):
    original_append = jdbc.append_rows
    inserts_per_attempt = iter([2, 2, 1])
    monkeypatch.setattr(
        jdbc,
        "append_rows",
        lambda *args: [
            original_append(*args) for _ in range(next(inserts_per_attempt))
        ][0],
    )
    df = create_df(spark, [(1,), (2,)], {"id": "bigint"})
    target = jdbc.get_session_database(spark)
    with pytest.raises(VerificationError):
        jdbc.replace_table(df, target, "ids", attempts=1)
    assert jdbc.replace_table(df, target, "ids") == 2
    assert_rows(jdbc.read_table(spark, target, "ids", {"id": "bigint"}), df)


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_shared_header_is_written_to_every_part_file(
    spark, folder, configure, compression
):
    configure("spark.tripflow.rowsPerTask", "2")
    lines = create_csv_lines_df(
        spark, {"a.csv": [HEADER, *"12345"], "b.csv": [HEADER, "6"]}
    )
    csv_files.write_files(
        lines.filter("line_no > 1"), str(folder), compression, 2, header=HEADER
    )
    headers = csv_files.open_folder(spark, str(folder)).headers
    assert_rows(headers.select("header"), [(HEADER,)] * 4)
    assert_rows(csv_files.read_lines(spark, str(folder)), lines)


def test_parsed_lines_are_stored_without_their_paths(spark, folder):
    for month in (1, 2):
        (folder / f"trips_2021-0{month}.csv").write_text(f'"ID"\n"{month}"\n"x"\n')
    raw_files = csv_files.open_folder(spark, str(folder))
    lines = csv_files.parse_files(raw_files, {"id": "bigint"}, quoting=True).lines
    assert "path" not in spark.read.parquet(*lines.inputFiles()).columns
    expected = [
        (f"trips_2021-0{month}.csv", *line)
        for month in (1, 2)
        for line in [(2, month, None), (3, None, "bad_value")]
    ]
    assert_rows(lines.select("file_name", "line_no", "id", "reason"), expected)
