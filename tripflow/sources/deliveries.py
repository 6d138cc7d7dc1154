"""Read monthly Parquet trip files with either their source schema or the declared schema."""

import re
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tripflow import files
from tripflow.errors import EmptyStageError, SchemaError
from tripflow.operators.casting import cast_columns
from tripflow.operators.months import (
    FILENAME_MONTH_PATTERN,
    filter_by_months,
    normalize_months,
    get_source_months,
)
from tripflow.schemas import MONTH, RAW_TRIP
from tripflow.sources.frames import conform_and_union

# Avoids fetching every part file name when the folder is a single large table.
_MONTH_GLOB = "*[0-9]-[0-9][0-9]{,[!0-9A-Za-z]*}"


class TripSource(ABC):
    """Base class for sources of raw trip data."""

    spark: SparkSession

    @abstractmethod
    def months(self) -> list[str]:
        """Return the available months in ascending order."""

    @abstractmethod
    def as_delivered(self, months: Iterable[str]) -> list[DataFrame]:
        """Read the given months with their source schemas, plus ``source_month`` and ``row_seq``.

        Returns one DataFrame per distinct schema. A month never spans multiple DataFrames.
        """

    def read(self, months: Iterable[str]) -> DataFrame:
        """Read the given months with the declared schema, uncleaned. Missing months are skipped."""
        return conform_and_union(self.spark, self.as_delivered(months), RAW_TRIP)


class TableTripSource(TripSource):
    """Trip source backed by a single table with a ``source_month`` column."""

    def __init__(self, trips: DataFrame):
        self.spark, self.trips = trips.sparkSession, trips

    def months(self) -> list[str]:
        return get_source_months(self.trips)

    def as_delivered(self, months: Iterable[str]) -> list[DataFrame]:
        return [filter_by_months(self.trips, months)]


class FileTripSource(TripSource):
    """Files like ``trips_2021-01.parquet`` or folders like ``source_month=2021-01``, by month.

    Names, types and order of columns drift between months, and ``mergeSchema`` cannot reconcile
    a bigint with a double. Each path is therefore read with the schema in its own footer; the
    union of these scans still runs as one stage.
    """

    def __init__(self, spark: SparkSession, paths: Mapping[str, Sequence[str]]):
        self.spark, self.paths = spark, paths

    def months(self) -> list[str]:
        return sorted(self.paths)

    def as_delivered(self, months: Iterable[str]) -> list[DataFrame]:
        dfs_by_schema = defaultdict(list)
        for month in sorted(self.paths.keys() & set(months)):
            trips = self._month(month)
            dfs_by_schema[tuple(trips.dtypes)].append(trips)
        return [reduce(DataFrame.union, dfs) for dfs in dfs_by_schema.values()]

    def _month(self, month: str) -> DataFrame:
        dfs = [self.spark.read.parquet(path) for path in self.paths[month]]
        if not all("row_seq" in map(str.lower, df.columns) for df in dfs):
            dfs = _number_rows(dfs, month)
        return _union_by_name(dfs).withColumn(MONTH, F.lit(month))


def open_trip_source(spark: SparkSession, *paths: str) -> TripSource:
    """Create a trip source from monthly files, folders of monthly files, or a single table.

    Raises an error if a path does not exist or its source month cannot be determined.
    """
    paths_by_month = defaultdict(list)
    for path in dict.fromkeys(path.rstrip("/") for path in paths):
        if not files.exists(spark, path):
            raise EmptyStageError(f"nothing was delivered at {path}")
        child_paths = (
            f"{path}/{name}" for name in files.children(spark, path, _MONTH_GLOB)
        )
        month_paths = list(filter(_parse_month_from_path, child_paths))
        if (
            not month_paths
            and len(paths) == 1
            and MONTH in (table := _read_source_table(spark, path)).columns
        ):
            return TableTripSource(table)
        if not month_paths and not _parse_month_from_path(path):
            raise SchemaError(f"the name of {path} tells no month like 2021-01")
        for month_path in month_paths or [path]:
            paths_by_month[_parse_month_from_path(month_path)].append(month_path)
    return FileTripSource(spark, dict(paths_by_month))


def read_months(
    source: TripSource, months: str | Iterable[str], columns: Iterable[str] = RAW_TRIP
) -> DataFrame:
    """Read the selected columns for one or more months, raising if any month is missing."""
    return source.read(require_months(source, months)).select(*columns)


def require_months(source: TripSource, months: str | Iterable[str]) -> list[str]:
    """Validate that all requested months exist in the source and return them as a list."""
    months = normalize_months(months)
    missing = sorted(set(months) - set(source.months()))
    if missing:
        raise EmptyStageError(f"no trips were delivered for {', '.join(missing)}")
    return months


def _parse_month_from_path(path: str) -> str | None:
    name = path.rpartition("/")[2]
    month_match = re.search(FILENAME_MONTH_PATTERN, name)
    return month_match[1] if month_match and not name.startswith(("_", ".")) else None


def _read_source_table(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return df.toDF(*(MONTH if name.lower() == MONTH else name for name in df.columns))


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    """Union a month's DataFrames by column name, widening conflicting column types."""
    types_by_column = defaultdict(set)
    for field in (field for df in dfs for field in df.schema):
        is_numeric = isinstance(field.dataType, NumericType)
        types_by_column[field.name.lower()].add(
            "number" if is_numeric else field.dataType.simpleString()
        )
    common_types = {
        name: "timestamp_ntz" if dtypes == {"timestamp", "timestamp_ntz"} else "string"
        for name, dtypes in types_by_column.items()
        if len(dtypes) > 1
    }
    widened_dfs = (
        cast_columns(
            df,
            {
                c: common_types[c.lower()]
                for c in df.columns
                if c.lower() in common_types
            },
        )
        for df in dfs
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), widened_dfs)


def _number_rows(dfs: list[DataFrame], month: str) -> list[DataFrame]:
    """Add a ``row_seq`` column ordered by month, then file, then row index within the file."""
    year, month_no = map(int, month.split("-"))
    file_offset = (year * 12 + month_no) << 14
    numbered_dfs = []
    for df in dfs:
        file_names = sorted(path.rsplit("/", 1)[-1] for path in df.inputFiles())
        file_no = (
            F.array_position(F.lit(file_names), F.col("_metadata.file_name"))
            + file_offset
        )
        row_seq = F.shiftleft(file_no, 32) + F.col("_metadata.row_index")
        numbered_dfs.append(df.withColumn("row_seq", row_seq))
        file_offset += len(file_names)
    return numbered_dfs
