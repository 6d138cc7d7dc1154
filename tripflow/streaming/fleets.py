"""Streaming jobs that upsert fleet loads into the warehouse and alert on revenue anomalies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripflow.operators.casting import conform_to_schema
from tripflow.operators.joins import lookup_join
from tripflow.operators.loads import get_latest_metrics
from tripflow.operators.rollups import deduplicate_fleet_days
from tripflow.schemas import DATE, FLEET, FLEET_DAILY, FLEET_LOAD
from tripflow.scratch import materialize, temporary_stashes
from tripflow.sources.tables import Warehouse
from tripflow.streaming.sinks import BatchTable

# Seed rows are stored under the batch ID preceding the stream's first batch.
_INITIAL_BATCH_ID = -1

_YEAR = "pickup_year"
_BASELINE_SCHEMA = {FLEET: "bigint", "mean": "double", "deviation": "double"}
_REVENUE_SCHEMA = {
    FLEET: "bigint",
    "load_no": "bigint",
    DATE: "date",
    "total_revenue": "double",
}


class LoadUpsert:
    """Maintains one row per fleet and date, taken from the latest load that contains it.

    Each row stores its load number, so a late-arriving older load cannot overwrite it.
    ``fleet_history`` seeds the table if it does not exist yet.
    """

    def __init__(self, warehouse: Warehouse, fleet_history: DataFrame):
        types = {**FLEET_DAILY, "load_no": "bigint"}
        self.table = warehouse.table("fleet_trips_current", types, in_cells=True)
        self.undated = BatchTable(
            warehouse.spark, f"{warehouse.folder}/fleet_undated", FLEET_LOAD
        )
        if not self.table.exists():
            seed_rows = conform_to_schema(fleet_history, FLEET_LOAD)
            self.undated.append(
                seed_rows.filter(F.col(DATE).isNull()), _INITIAL_BATCH_ID
            )
            self.table.replace(get_latest_metrics(seed_rows))

    def __call__(self, loads: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of load rows."""
        return loads.writeStream.foreachBatch(self.process)

    def process(self, loads: DataFrame, batch_id: int) -> None:
        """Upsert one batch, routing rows with a null date to ``undated``."""
        has_date = F.col(DATE).isNotNull()
        self.undated.append(loads.filter(~has_date), batch_id)
        self.table.update(
            loads.filter(has_date),
            lambda old, new: get_latest_metrics(old.unionByName(new)),
        )


class RevenueAlerts:
    """Raises one alert per incoming revenue record that is an outlier for its fleet.

    Baselines are computed from ``fleet_history`` on the first run and are not refreshed.
    """

    def __init__(
        self, warehouse: Warehouse, fleet_history: DataFrame, threshold: float = 2.0
    ):
        self.threshold = threshold
        types = {**_REVENUE_SCHEMA, "revenue_z_score": "double", _YEAR: "int"}
        self._raised = BatchTable(
            warehouse.spark, f"{warehouse.folder}/fleet_alerts", types, (_YEAR,)
        )
        self.baselines = warehouse.table("fleet_baselines", _BASELINE_SCHEMA)
        if not self.baselines.exists():
            self.baselines.replace(
                revenue_baselines(deduplicate_fleet_days(fleet_history))
            )

    def __call__(self, loads: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of load rows."""
        return loads.writeStream.foreachBatch(self.process)

    @temporary_stashes()
    def process(self, loads: DataFrame, batch_id: int) -> None:
        """Append a batch's alerts, skipping those already raised by earlier batches."""
        z_score = F.try_divide(F.col("total_revenue") - F.col("mean"), "deviation")
        metrics = loads.select(*_REVENUE_SCHEMA).dropna()
        outliers = materialize(
            lookup_join(metrics, self.baselines.read(), [FLEET], stored=True)
            .filter(F.abs(z_score) > self.threshold)
            .groupBy(*_REVENUE_SCHEMA)
            .agg(F.max(z_score).alias("revenue_z_score"), F.year(DATE).alias(_YEAR))
        )
        new_alerts = outliers.join(
            self.raised_near(outliers, batch_id), [*_REVENUE_SCHEMA], "left_anti"
        )
        self._raised.append(new_alerts.hint("rebalance", _YEAR), batch_id)

    def raised_near(self, metrics: DataFrame, batch_id: int) -> DataFrame:
        """Return earlier alerts within the years, date range and load range of ``metrics``."""
        bounds = (
            agg_fn(name) for name in (DATE, "load_no") for agg_fn in (F.min, F.max)
        )
        years, *bounds = metrics.agg(F.collect_set(F.year(DATE)), *bounds).first()
        in_range = F.col(DATE).between(*bounds[:2]) & F.col("load_no").between(
            *bounds[2:]
        )
        return (
            self._raised.partitions_before(batch_id, years)
            .filter(in_range)
            .select(*_REVENUE_SCHEMA)
        )

    def alerts(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self._raised.read().drop(_YEAR)


def revenue_baselines(daily_metrics: DataFrame) -> DataFrame:
    """Return revenue mean and sample standard deviation for each fleet whose revenue varies."""
    revenue = F.col("total_revenue")
    statistics = daily_metrics.groupBy(FLEET).agg(
        F.avg(revenue).alias("mean"),
        F.stddev_samp(revenue).alias("deviation"),
        (F.min(revenue) < F.max(revenue)).alias("varies"),
    )
    return statistics.filter("varies").drop("varies")
