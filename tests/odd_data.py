"""Generate a small dataset covering the data quality issues the input tables may contain.

All data is synthetic, including the malformed CSV text.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import day, trip
from tripflow.schemas import DAILY, MEASURES, TRIP
from tripflow.sources.inputs import INPUT_TABLES, input_path

NAN = float("nan")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_EDGE_CASE_TEXTS = [
    "",
    " ",
    " N ",
    "n",
    'a "b", c',
    "back\\slash",
    "\\N",
    "null",
    "ñ🚕ß",
    "a\r\nb\rc",
]
_EDGE_CASE_TIMESTAMPS = [
    "2021-03-14 01:55:00.000001",
    "2021-03-14 02:30:00",
    "2021-11-07 01:30:00",
    "2021-11-07 05:30:00",
    "2021-01-03 23:59:59.999999",
    "2001-01-01 00:00:00",
    "2030-06-15 12:00:00",
]
_EDGE_CASE_CSV_FIELDS = [
    *(
        "2.0",
        "2.5",
        "2.",
        ".0",
        "-.5",
        "-",
        "+1",
        " 1",
        "1 ",
        "1e3",
        "0x1",
        "٣",
        "nan",
        "Infinity",
    ),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808.00",
        "007",
        "two",
        '"1"',
    ),
    *(
        "2021-02-30 10:00:00",
        "2021-01-01 24:00:00",
        "2021-01-01 10:00:60",
        "2021-01-01T10:00:00",
    ),
    *(
        "2021-1-1 10:00:00",
        "2021-01-01",
        "2020-02-29 10:00:00",
        "1 ",
        "1\r1",
        "9" * 50 + "x",
    ),
]


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet. Tables missing from `tables` are written empty."""
    for name, column_types in INPUT_TABLES.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in column_types.items()}
        )
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, input_path(str(data_dir), name))
    return str(data_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random rows for all input tables."""
    rng = random.Random(seed)
    records = _generate_trips(
        rng, ["2020-12", "2021-01", "2021-03", "2021-04", "2021-05", "2022-01"], 150
    )
    for row in records:
        if row["source_month"] == "2021-04":
            row["extra"] = None
    unchanged_rows = [
        row
        for row in records
        if row["source_month"] == "2021-01" and rng.random() < 0.9
    ]
    invalid_rows = [
        row | {"trip_distance": 0.0}
        for row in _generate_trips(rng, ["2021-05", "2021-07"], 5)
    ]
    reissues = (
        unchanged_rows
        + unchanged_rows[:5]
        + _generate_trips(rng, ["2021-01", "2021-02"], 30)
        + invalid_rows
    )
    fleets = {
        fleet_id: _generate_daily_rows(rng, rng.randint(-40, 0), rng.randint(1, 70))
        for fleet_id in range(1, 13)
    }
    fleets[20] = [
        row | {"total_revenue": 0.1} for row in _generate_daily_rows(rng, 1, 40)
    ]
    fleets[21] = [
        row | {"pickup_date": None} for row in _generate_daily_rows(rng, 1, 3)
    ]
    return {
        "trip_records": _add_row_seq(rng, records),
        "trip_reissues": _add_row_seq(rng, reissues),
        "trip_csv_lines": _generate_csv_lines(rng),
        "zone_lookup": [
            {
                "locationid": zone_id,
                "borough": rng.choice(["A", "a", "A ", None]),
                "zone_name": name,
            }
            for zone_id, name in enumerate([*_EDGE_CASE_TEXTS, None])
        ],
        "daily_warehouse": _generate_daily_rows(rng, -30, 60),
        "fleet_warehouse": [
            row | {"fleet_id": fleet_id}
            for fleet_id in fleets
            for row in fleets[fleet_id]
        ],
        "fleet_loads": [
            row | {"fleet_id": fleet_id, "load_no": load_no}
            for fleet_id in range(3, 17)
            for load_no in rng.sample([-4, 0, 1, 2, 7, 2**40], rng.randint(1, 5))
            for row in _generate_daily_rows(rng, rng.randint(-10, 40), 8)
            + fleets.get(fleet_id, [])[:2]
        ],
    }


def _generate_trips(
    rng: random.Random, months: list[str], trips_per_month: int
) -> list[dict]:
    rows = []
    for month in months:
        for _ in range(trips_per_month):
            pickup_time = datetime.fromisoformat(f"{month}-01") + timedelta(
                days=rng.gauss(4, 6)
            )
            fare = rng.randint(5, 60) / 2
            row = trip(
                (
                    rng.choice(_EDGE_CASE_TIMESTAMPS)
                    if rng.random() < 0.05
                    else str(pickup_time)
                ),
                rng.choice([None, 0, -3, 5000, *range(1, 30)]),
                source_month=month,
                vendorid=rng.randint(1, 2),
                passenger_count=rng.randint(0, 3),
                trip_distance=rng.choice(
                    [0.0, -1.0, 9e4, 1.0, 5.0, rng.uniform(0, 9), 2.25]
                ),
                pulocationid=rng.choice([3, 3, 3, *range(14)]),
                dolocationid=rng.randrange(14),
                store_and_fwd_flag=rng.choice(["N"] * 9 + _EDGE_CASE_TEXTS),
                fare_amount=fare,
                total_amount=fare + rng.choice([2.0, 2.0, 2.25, 1.5]),
            )
            for name, dtype in TRIP.items():
                if rng.random() < 0.025:
                    row[name] = rng.choice([None, NAN]) if dtype == "double" else None
            rows.append(row)
            if rng.random() < 0.1:
                amount_columns = ("fare_amount", "total_amount", "extra")
                refund = row | {
                    name: -row[name] for name in amount_columns if row[name] is not None
                }
                rows += [refund] * rng.randint(1, 3)
            if rng.random() < 0.15:
                rows += [
                    _replace_nan_with_null(row)
                    | {"source_month": rng.choice([month, *months])}
                ] * 2
    return rows


def _replace_nan_with_null(row: dict) -> dict:
    return {name: None if value != value else value for name, value in row.items()}


def _add_row_seq(rng: random.Random, rows: list[dict]) -> list[dict]:
    row_seqs = rng.sample(range(-(2**61), 2**61), len(rows))
    return [row | {"row_seq": row_seq} for row, row_seq in zip(rows, row_seqs)]


def _generate_daily_rows(
    rng: random.Random, start_day: int, num_days: int
) -> list[dict]:
    rows = []
    for day_number in range(start_day, start_day + num_days):
        for _ in range(rng.choices([0, 1, 2], [10, 84, 6])[0]):
            revenue = rng.choice(
                [0.0, -7.5, 9e3, 9e5] + [rng.randint(400, 600) / 4] * 60
            )
            values = (
                day(day_number),
                rng.randint(0, 2),
                rng.randint(0, 2),
                2.5,
                9.0,
                revenue,
            )
            row = dict(zip(DAILY, values))
            for name in DAILY:
                if rng.random() < 0.04:
                    row[name] = (
                        rng.choice([None, NAN])
                        if MEASURES.get(name) == "double"
                        else None
                    )
            rows += [row] * rng.choices([1, 2], [97, 3])[0]
    return rows


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    file_names = [
        "plain.csv",
        "a b+c%20.csv",
        "_ñ=1:2.csv",
        "sub/folder[1].csv",
        "007",
        "e.csv",
    ]
    rows = []
    for file_index, file_name in enumerate(file_names):
        header = (
            rng.sample(list(TRIP), len(TRIP) - file_index % 3)
            + ["note", "VENDORID"][: file_index % 3]
        )
        lines = [",".join(rng.choice([column, column.upper()]) for column in header)]
        for row in _generate_trips(
            rng, ["2021-03"], 0 if file_name == "e.csv" else 120
        ):
            fields = [_format_csv_field(row.get(column, "x")) for column in header]
            if file_index % 2 and rng.random() < 0.6:
                fields[rng.randrange(len(fields))] = rng.choice(_EDGE_CASE_CSV_FIELDS)
            lines += [",".join(fields)] + [""] * (rng.random() < 0.05)
        if file_name == file_names[1]:
            lines += [
                lines[0],
                " ",
                lines[1] + lines[1],
                lines[1][:20],
                "," * (len(header) - 1),
            ]
        rows += [
            {
                "file_name": file_name,
                "line_no": line_no,
                "source_month": f"2021-0{file_index // 2 + 1}",
                "line_text": text,
            }
            for line_no, text in enumerate(lines, start=1)
        ]
    rng.shuffle(rows)
    return rows


def _format_csv_field(value) -> str:
    if isinstance(value, datetime):
        return f"{value:%Y-%m-%d %H:%M:%S}"
    if isinstance(value, str):
        return value.replace(",", "").replace("\n", "")
    return (
        ""
        if value is None
        else "NaN" if value != value else f"{value:.2f}".removesuffix(".00")
    )
