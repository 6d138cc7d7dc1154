"""Run a pipeline job. Exits with status 1 if the job fails, is incomplete or fails a data test."""

import argparse
import logging
import os
import re
from argparse import Namespace
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripflow.errors import EmptyStageError, PipelineError
from tripflow.plans import (
    backfill,
    bronze,
    compaction,
    database,
    fleets,
    gold,
    intake,
    medallion,
    models,
    publishing,
    reissues,
    silver,
    warehouse,
)
from tripflow.queries.catalog import get_all_queries
from tripflow.schemas import DAILY, RAW_TRIP
from tripflow.session import build_session
from tripflow.sources import csv_files
from tripflow.sources.deliveries import open_trip_source, require_months
from tripflow.sources.frames import conform_and_union
from tripflow.sources.jdbc import Database
from tripflow.sources.lake import Lake
from tripflow.sources.tables import Warehouse
from tripflow.streaming import closing, ingest, landing, totals

log = logging.getLogger(__name__)

# Credentials come from the environment, because a command line is visible to other users.
CREDENTIAL_ENV_VARS = {"user": "TRIPFLOW_DB_USER", "password": "TRIPFLOW_DB_PASSWORD"}


def _month(text: str) -> str:
    if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", text):
        raise argparse.ArgumentTypeError(f"{text!r} is not a month like 2021-01")
    return text


_OPTIONS = {
    "lake": {"help": "folder of the bronze, silver and gold datasets"},
    "warehouse": {"help": "folder of the warehouse tables"},
    "database": {"help": "catalog database in which to publish the warehouse tables"},
    "trips": {
        "help": "monthly Parquet file, folder of such files, or table of raw trips"
    },
    "files": {
        "help": "monthly Parquet files, each with its month in its name",
        "nargs": "+",
    },
    "csv": {"help": "folder of CSV trip files, plain or compressed"},
    "quoting": {
        "help": "CSV fields may stand in double quotes",
        "action": "store_true",
    },
    "as-of": {
        "help": "date on which to judge freshness, YYYY-MM-DD",
        "type": date.fromisoformat,
    },
    "rows-per-file": {
        "help": "most rows in a file",
        "type": int,
        "default": compaction.FILE_ROWS,
    },
    "loads": {"help": "Parquet table of fleet loads"},
    "initial": {
        "help": "Parquet table of fleet rows to start from, if the warehouse has none yet"
    },
    "zones": {"help": "the zone lookup in CSV"},
    "month": {"help": "a source month, YYYY-MM", "type": _month},
    "months": {"help": "source months; all if omitted", "type": _month, "nargs": "+"},
    "start": {
        "help": "first month to try; all delivered ones if omitted",
        "type": _month,
    },
    "count": {
        "help": "months wanted from the start month on",
        "type": int,
        "default": 3,
    },
    "max-attempts": {"help": "most months to try", "type": int, "default": 12},
    "lean": {
        "help": "only trips and revenue, from three columns",
        "action": "store_true",
    },
    "keep-history": {
        "help": "do not delete dates that the month lacks",
        "action": "store_true",
    },
    "url": {
        "help": f"JDBC URL; credentials are read from {' and '.join(CREDENTIAL_ENV_VARS.values())}"
    },
    "table": {"help": "table to replace"},
    "landing": {"help": "folder in which new files land"},
    "checkpoint": {"help": "folder in which the stream remembers its progress"},
    "files-per-batch": {"help": "most files in one batch", "type": int},
    "name": {
        "help": "the query",
        "choices": list(get_all_queries()),
        "metavar": "NAME",
    },
    "data": {"help": "folder of the input tables"},
    "output": {
        "help": "new folder for the result in Parquet; its first rows are shown if omitted"
    },
}


def _land(spark: SparkSession, args: Namespace) -> bool:
    """Load source files into bronze unchanged."""
    summary_df = bronze.land(
        Lake(spark, args.lake),
        trips=_read_source_dfs(spark, args) if args.trips else (),
        lines=csv_files.read_lines(spark, args.csv) if args.csv else None,
        zones=csv_files.read_zones(spark, args.zones) if args.zones else None,
    )
    _show_all(summary_df)
    return True


def _intake(spark: SparkSession, args: Namespace) -> bool:
    """Ingest monthly Parquet files unchanged and build their lean gold metrics."""
    summary_df = intake.ingest_files(Lake(spark, args.lake), *args.files)
    _show_all(summary_df)
    return summary_df.filter("gold_rows = 0").isEmpty()


def _ingest_csv(spark: SparkSession, args: Namespace) -> bool:
    """Store CSV exports as typed Parquet."""
    result = bronze.ingest_csv(Lake(spark, args.lake), args.csv, quoting=args.quoting)
    return _check_no_rejections(result.unbound_files)


def _silver(spark: SparkSession, args: Namespace) -> bool:
    """Clean Parquet trips into silver and quarantine rejected rows."""
    lake = Lake(spark, args.lake)
    raw_df = _read_raw_trips(spark, args)
    silver.build_silver(lake, raw_df)
    silver.quarantine_rejects(lake, raw_df)
    return True


def _silver_csv(spark: SparkSession, args: Namespace) -> bool:
    """Clean CSV trip files into silver."""
    result = silver.build_silver_from_csv(
        Lake(spark, args.lake), args.csv, args.quoting
    )
    return _check_no_rejections(result.refused_files)


def _gold(spark: SparkSession, args: Namespace) -> bool:
    """Build daily metrics for the selected months."""
    source = open_trip_source(spark, args.trips)
    build = gold.build_lean_gold if args.lean else gold.build_gold
    return not build(
        Lake(spark, args.lake), source, args.months or source.months()
    ).failed


def _backfill(spark: SparkSession, args: Namespace) -> bool:
    """Backfill months through bronze, null-free silver and lean gold, resuming interrupted runs."""
    lake = Lake(spark, args.lake)
    if args.start:
        report = backfill.backfill_from(
            lake, args.trips, args.start, args.count, args.max_attempts
        )
    else:
        report = backfill.Backfill(open_trip_source(spark, args.trips), lake).run()
    _show_all(report.to_frame(spark))
    return report.succeeded


def _reissue(spark: SparkSession, args: Namespace) -> bool:
    """Overwrite republished months in silver, unless they are empty after cleaning."""
    lake = Lake(spark, args.lake)
    existing_months = list(lake["silver/trips"].row_counts())
    report_df = reissues.replace_silver(
        lake, _read_raw_trips(spark, args), existing_months
    )
    _show_all(report_df)
    return report_df.filter("outcome = 'refused'").isEmpty()


def _sync(spark: SparkSession, args: Namespace) -> bool:
    """Sync one month of gold to the warehouse table, deleting all other dates by default."""
    load = warehouse.upsert_daily if args.keep_history else warehouse.sync_daily
    load(
        _get_warehouse(spark, args), gold.read_gold(Lake(spark, args.lake), args.month)
    )
    return True


def _models(spark: SparkSession, args: Namespace) -> bool:
    """Rebuild and test the staging view, metrics and KPIs; with --as-of, also check freshness."""
    target = _get_warehouse(spark, args)
    reports = [models.check_freshness(target, args.as_of)] if args.as_of else []
    reports.append(models.check_models(models.build_models(target)))
    for report in reports:
        _show_all(report.results)
    return all(report.passed for report in reports)


def _run(spark: SparkSession, args: Namespace) -> bool:
    """Run the full pipeline from raw trips to the validated KPI table."""
    lake = Lake(spark, args.lake)
    target = _get_warehouse(spark, args)
    result = medallion.run_medallion(lake, target, *_read_source_dfs(spark, args))
    _show_all(result.checks.results)
    return result.checks.passed and not result.refused


def _compact(spark: SparkSession, args: Namespace) -> bool:
    """Compact a trip table into fewer files, clustered by month and pickup time."""
    table = _get_warehouse(spark, args).table(args.table)
    if args.trips:
        table.create(_read_raw_trips(spark, args))
    _show_all(
        compaction.build_file_report(compaction.compact(table, args.rows_per_file))
    )
    return True


def _fleet_sync(spark: SparkSession, args: Namespace) -> bool:
    """Sync each fleet's warehouse rows with its latest load."""
    target = _get_warehouse(spark, args)
    if args.initial:
        fleets.get_fleet_table(target).create(spark.read.parquet(args.initial))
    return fleets.sync_newest_loads(
        target, spark.read.parquet(args.loads)
    ).refused_fleets.isEmpty()


def _fleet_replay(spark: SparkSession, args: Namespace) -> bool:
    """Merge fleet loads in order, skipping those already applied or rejected."""
    target = _get_warehouse(spark, args)
    if args.initial:
        fleets.get_replayed_table(target).create(spark.read.parquet(args.initial))
    fleets.replay_loads(target, spark.read.parquet(args.loads))
    return True


def _fleet_publish(spark: SparkSession, args: Namespace) -> bool:
    """Merge fleet loads, audit the result, and publish the fleets that pass."""
    target = _get_warehouse(spark, args)
    if args.initial:
        fleets.get_fleet_table(target).create(spark.read.parquet(args.initial))
    result = publishing.merge_and_publish(
        target, spark.read.parquet(args.loads), args.as_of
    )
    return _check_no_rejections(result.withheld)


def _load_database(spark: SparkSession, args: Namespace) -> bool:
    """Overwrite a database table with trips from CSV files."""
    credentials = {
        key: os.environ[name]
        for key, name in CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    target = Database(args.url, credentials)
    result = database.load_csv_files(
        spark, args.csv, target, args.table, quoting=args.quoting
    )
    return _check_no_rejections(result.refused_files)


def _stream_csv(spark: SparkSession, args: Namespace) -> bool:
    """Ingest the CSV files that landed since the last run."""
    lines_df = landing.read_csv_stream(spark, args.landing, args.files_per_batch)
    landing.run_available_now(
        ingest.CsvIngest(Lake(spark, args.lake))(lines_df), args.checkpoint
    )
    return True


def _stream_silver(spark: SparkSession, args: Namespace) -> bool:
    """Clean the Parquet trips that landed since the last run."""
    return _run_trip_stream(spark, args, ingest.SilverIngest(Lake(spark, args.lake)))


def _stream_gold(spark: SparkSession, args: Namespace) -> bool:
    """Update the live daily metrics with the Parquet trips that landed since the last run."""
    table = _get_warehouse(spark, args).table("live_daily_trips", DAILY)
    session = totals.create_streaming_session(spark)
    return _run_trip_stream(
        session, args, lambda trips_df: totals.keep_daily_gold(trips_df, table)
    )


def _stream_close(spark: SparkSession, args: Namespace) -> bool:
    """Record the Parquet trips that landed since the last run and finalize days that are due."""
    return _run_trip_stream(spark, args, closing.DailyClose(Lake(spark, args.lake)))


def _query(spark: SparkSession, args: Namespace) -> bool:
    """Run a built-in query on a data directory."""
    result_df = get_all_queries()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)
    return True


# Command name -> (handler, required options, optional options).
_COMMANDS = {
    "land": (_land, "lake", "trips months csv zones"),
    "intake": (_intake, "lake files", ""),
    "ingest-csv": (_ingest_csv, "lake csv", "quoting"),
    "silver": (_silver, "lake trips", "months"),
    "silver-csv": (_silver_csv, "lake csv", "quoting"),
    "gold": (_gold, "lake trips", "months lean"),
    "backfill": (_backfill, "lake trips", "start count max-attempts"),
    "reissue": (_reissue, "lake trips", "months"),
    "sync": (_sync, "lake warehouse month", "database keep-history"),
    "models": (_models, "warehouse", "database as-of"),
    "run": (_run, "lake warehouse trips", "database months"),
    "compact": (_compact, "warehouse table", "database trips months rows-per-file"),
    "fleet-sync": (_fleet_sync, "warehouse loads", "database initial"),
    "fleet-replay": (_fleet_replay, "warehouse loads", "database initial"),
    "fleet-publish": (_fleet_publish, "warehouse loads as-of", "database initial"),
    "load-database": (_load_database, "csv url table", "quoting"),
    "stream-csv": (_stream_csv, "landing checkpoint lake", "files-per-batch"),
    "stream-silver": (_stream_silver, "landing checkpoint lake", "files-per-batch"),
    "stream-gold": (
        _stream_gold,
        "landing checkpoint warehouse",
        "database files-per-batch",
    ),
    "stream-close": (_stream_close, "landing checkpoint lake", "files-per-batch"),
    "query": (_query, "name data", "output"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripflow").setLevel(logging.INFO)
    try:
        return 0 if args.command(build_session(args.master), args) else 1
    except PipelineError as error:
        log.error("%s", error)
        return 1


class _ListQueriesAction(argparse.Action):
    """List the built-in queries with their descriptions and exit."""

    def __call__(self, parser: argparse.ArgumentParser, *_: object) -> None:
        for name, query in get_all_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        parser.exit()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripflow", description=__doc__)
    parser.add_argument("--master", help="Spark master; omit it under spark-submit")
    parser.add_argument(
        "--list-queries",
        action=_ListQueriesAction,
        nargs=0,
        help=_ListQueriesAction.__doc__,
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in required.split():
            subparser.add_argument(f"--{option}", required=True, **_OPTIONS[option])
        for option in optional.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def _read_source_dfs(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    source = open_trip_source(spark, args.trips)
    months = require_months(source, args.months) if args.months else source.months()
    if not months:
        raise EmptyStageError(f"{args.trips} holds no trips")
    return source.as_delivered(months)


def _read_raw_trips(spark: SparkSession, args: Namespace) -> DataFrame:
    return conform_and_union(spark, _read_source_dfs(spark, args), RAW_TRIP)


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.database)


def _run_trip_stream(spark: SparkSession, args: Namespace, job: landing.Job) -> bool:
    trips_df = landing.read_parquet_stream(
        spark, args.landing, RAW_TRIP, args.files_per_batch
    )
    landing.run_available_now(job(trips_df), args.checkpoint)
    return True


def _show_all(report_df: DataFrame) -> None:
    report_df.orderBy(*report_df.columns).show(report_df.count(), truncate=False)


def _check_no_rejections(rejections_df: DataFrame) -> bool:
    """Return True if nothing was rejected. Logs each rejection, one partition at a time."""
    is_empty = True
    for rejection in rejections_df.toLocalIterator():
        log.warning("refused: %s", rejection.asDict())
        is_empty = False
    return is_empty
