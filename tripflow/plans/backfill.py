"""Backfill multiple months through bronze, null-free silver and lean gold.

Months are processed in batches, with one query plan per layer per batch. A month is recorded in
the ledger only after its gold is verified, and every write overwrites whole months. An interrupted
run is therefore safe to restart: it skips the months in the ledger and reprocesses the rest.
"""

import logging
import re
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, replace
from itertools import accumulate

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.errors import IncompleteBackfillError, VerificationError
from tripflow.functions.trips import is_complete
from tripflow.operators.cleaning import drop_incomplete
from tripflow.operators.months import generate_month_range, normalize_months
from tripflow.operators.rollups import (
    LEAN_MEASURES,
    build_rollup_aggregates,
    daily_revenue,
)
from tripflow.schemas import MONTH
from tripflow.sources.deliveries import TripSource, open_trip_source
from tripflow.sources.frames import create_arrow_dataframe
from tripflow.sources.lake import Lake, read_or_empty

log = logging.getLogger(__name__)

BRONZE = "bronze/trips"
SILVER = "silver/complete_trips"
GOLD = "gold/complete_revenue"
LEDGER = "ledger/backfill"

_RESULT = {
    MONTH: "string",
    "status": "string",
    "raw_rows": "bigint",
    "silver_rows": "bigint",
    "gold_rows": "bigint",
    "total_revenue": "double",
}
_LEDGER = {**_RESULT, "finished_in_run": "bigint"}
_ATTEMPT = {"attempt": "bigint", **_RESULT, "successes": "bigint"}

# Spark error conditions caused by a corrupt file or invalid types or values. Other failures, such
# as a lost executor, are unrelated to the data and must not cause the backfill to skip a month.
_FAULT_OF_A_FILE = re.compile(
    r"\[(FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER|UNABLE_TO_INFER_SCHEMA|PARQUET_|CAST_"
    r"|DATATYPE_MISMATCH\.CAST_|COLUMN_ALREADY_EXISTS|USER_RAISED_EXCEPTION\] \S+ is not a )"
)


@dataclass(frozen=True)
class MonthResult:
    """Backfill result for one month. ``status`` is ok, no_rows, empty_silver or unreadable."""

    source_month: str
    status: str
    raw_rows: int = 0
    silver_rows: int = 0
    gold_rows: int = 0
    total_revenue: float = 0.0

    @property
    def ok(self) -> bool:
        """Whether the month has rows in all three layers."""
        return self.status == "ok"


@dataclass(frozen=True)
class BackfillReport:
    """The months a run attempted, in order, and whether enough of them succeeded."""

    attempts: list[MonthResult]
    succeeded: bool

    def raise_if_short(self) -> None:
        """Raise if the run missed its target. Data already written is not rolled back."""
        if not self.succeeded:
            success_count = sum(result.ok for result in self.attempts)
            raise IncompleteBackfillError(
                f"only {success_count} of {len(self.attempts)} months succeeded"
            )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per attempt, with a running count of successes."""
        success_counts = accumulate(int(result.ok) for result in self.attempts)
        rows = (
            {"attempt": attempt, **asdict(result), "successes": count}
            for attempt, (result, count) in enumerate(
                zip(self.attempts, success_counts), start=1
            )
        )
        return create_arrow_dataframe(spark, rows, _ATTEMPT)


@dataclass(frozen=True)
class Backfill:
    """A resumable job that loads months from ``source`` into ``lake``.

    ``months_per_step`` is the batch size, which limits the work lost to an interruption.
    ``stop_after`` is called with the layer name and the batch's valid months after each layer is
    written. Returning True stops the run.
    """

    source: TripSource
    lake: Lake
    months_per_step: int = 24
    stop_after: Callable[[str, list[str]], bool] | None = None

    def run(
        self, months: Iterable[str] | None = None, wanted: int | None = None
    ) -> BackfillReport:
        """Process ``months`` in order until ``wanted`` of them have succeeded.

        By default, every month in the source is attempted and must succeed.
        """
        months = self.source.months() if months is None else normalize_months(months)
        wanted = len(months) if wanted is None else wanted
        ledger = self.ledger().collect()
        run_no = max((row["finished_in_run"] for row in ledger), default=0) + 1
        completed = {
            row[MONTH]: MonthResult(*(row[name] for name in _RESULT)) for row in ledger
        }

        attempts = self._choose(months, wanted, completed)
        pending = [
            attempts[m] for m in attempts if attempts[m].raw_rows and m not in completed
        ]
        for batch in self._steps(pending):
            if not self._write_layers(batch):
                results = list(attempts.values())
                return BackfillReport(
                    results[: results.index(batch[0])], succeeded=False
                )
            verified = self._verify([result for result in batch if result.ok])
            self._enter_in_ledger(verified.values(), run_no)
            attempts |= verified

        success_count = sum(result.ok for result in attempts.values())
        if success_count < wanted:
            log.error(
                "backfill fell short: %d of %d months succeeded", success_count, wanted
            )
        return BackfillReport(
            list(attempts.values()), succeeded=success_count >= wanted
        )

    def ledger(self) -> DataFrame:
        """Return one row per completed month, with the run that completed it."""
        return read_or_empty(self.lake.spark, self.lake.path(LEDGER), _LEDGER)

    def stored_totals(self, months: Iterable[str] | None = None) -> DataFrame:
        """Return silver and gold row counts, and gold trip and revenue totals, per month."""
        silver, gold = (
            self.lake[layer].read(months).groupBy(MONTH) for layer in (SILVER, GOLD)
        )
        return silver.agg(F.count("*").alias("silver_rows")).join(
            gold.agg(
                F.count("*").alias("gold_rows"), *build_rollup_aggregates(LEAN_MEASURES)
            ),
            MONTH,
        )

    def _choose(
        self, months: list[str], wanted: int, completed: dict[str, MonthResult]
    ) -> dict[str, MonthResult]:
        """Select the months to attempt, inspecting only as many at a time as are still needed."""
        attempts: dict[str, MonthResult] = {}
        while candidates := months[len(attempts) : len(attempts) + wanted]:
            results = completed | self._inspect(
                [m for m in candidates if m not in completed]
            )
            for month in candidates:
                attempts[month] = results[month]
                if results[month].ok:
                    wanted -= 1
                else:
                    log.warning("backfill skips %s: %s", month, results[month].status)
        return attempts

    def _inspect(self, months: list[str]) -> dict[str, MonthResult]:
        """Scan all columns and count rows per month, bisecting to isolate unreadable files."""
        if not months:
            return {}
        try:
            raw_df = self.source.read(months)
            counts = (
                raw_df.groupBy(MONTH)
                .agg(F.count("*"), F.count_if(is_complete()))
                .collect()
            )
        except (PySparkException, Py4JJavaError) as error:
            if not _FAULT_OF_A_FILE.search(str(error)):
                raise
            if len(months) > 1:
                mid = len(months) // 2
                return self._inspect(months[:mid]) | self._inspect(months[mid:])
            log.warning("cannot read %s: %.300s", months[0], error)
            return {months[0]: MonthResult(months[0], "unreadable")}
        results = {month: MonthResult(month, "no_rows") for month in months}
        for month, raw_rows, silver_rows in counts:
            status = "ok" if silver_rows else "empty_silver"
            results[month] = MonthResult(month, status, raw_rows, silver_rows)
        return results

    def _steps(self, pending: list[MonthResult]) -> list[list[MonthResult]]:
        batches: list[list[MonthResult]] = []
        for result in pending:
            if (
                not batches
                or sum(item.ok for item in batches[-1]) == self.months_per_step
            ):
                batches.append([])
            batches[-1].append(result)
        return batches

    def _write_layers(self, batch: list[MonthResult]) -> bool:
        """Write each layer from the previous one. Return False if ``stop_after`` stops the run."""
        months = [result.source_month for result in batch]
        valid_months = [result.source_month for result in batch if result.ok]
        bronze, silver, gold = (self.lake[layer] for layer in (BRONZE, SILVER, GOLD))
        writers = {
            BRONZE: lambda: [
                bronze.write(df) for df in self.source.as_delivered(months)
            ],
            SILVER: lambda: silver.write(
                drop_incomplete(bronze.read(valid_months)), covering=months
            ),
            GOLD: lambda: gold.write(
                daily_revenue(silver.read(valid_months), [MONTH]), covering=months
            ),
        }
        for layer, write in writers.items():
            write()
            if self.stop_after and self.stop_after(layer, valid_months):
                log.warning("backfill stopped after %s of %s", layer, valid_months)
                return False
        return True

    def _verify(self, expected: list[MonthResult]) -> dict[str, MonthResult]:
        """Reconcile row counts across layers and return the results with their gold totals."""
        self.lake[BRONZE].verify(
            {result.source_month: result.raw_rows for result in expected}
        )
        totals = self.stored_totals(
            [result.source_month for result in expected]
        ).collect()
        totals_by_month = {row[MONTH]: row for row in totals}
        verified = {}
        for result in expected:
            row = totals_by_month.get(result.source_month)
            if not (
                row and result.silver_rows == row["silver_rows"] == row["total_trips"]
            ):
                raise VerificationError(
                    f"silver or gold of {result.source_month} is incomplete"
                )
            verified[result.source_month] = replace(
                result, gold_rows=row["gold_rows"], total_revenue=row["total_revenue"]
            )
        return verified

    def _enter_in_ledger(self, months: Iterable[MonthResult], run_no: int) -> None:
        entries = ({**asdict(result), "finished_in_run": run_no} for result in months)
        entries_df = create_arrow_dataframe(self.lake.spark, entries, _LEDGER)
        entries_df.write.mode("append").parquet(self.lake.path(LEDGER))


def backfill_from(
    lake: Lake, data_dir: str, start: str, months: int = 3, max_attempts: int = 12
) -> BackfillReport:
    """Backfill the first ``months`` valid calendar months, beginning at ``start``.

    Missing, empty or unreadable months are skipped but count toward ``max_attempts``.
    """
    backfill = Backfill(open_trip_source(lake.spark, data_dir), lake)
    return backfill.run(generate_month_range(start, max_attempts), months)
