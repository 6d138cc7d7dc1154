"""Versioned warehouse tables with atomic commits.

Parquet cannot be updated in place, and overwriting a directory deletes the old rows before the
new ones exist. Each change is therefore written to a new version directory, with a manifest of
all directories that make up that version, and is committed by creating a marker file beside it.
An interrupted job leaves orphan files that no manifest references, so they are never read. Each
table supports one writer at a time.
"""

import hashlib
import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import files
from tripflow.errors import EmptyStageError
from tripflow.operators.casting import conform_to_schema
from tripflow.schemas import DATE, FLEET, Types, to_ddl, quoted
from tripflow.session import lasting_defaults
from tripflow.sources.frames import create_arrow_dataframe

# Partition spec for full writes of an ``in_cells`` table. Updates keep the existing spec.
GRID_SETTINGS = {"spark.tripflow.cell.fleetBuckets": 8, "spark.tripflow.cell.months": 6}

# Log directories are compacted into one when their count would exceed this limit.
MAX_LOG_FOLDERS = 16

_MANIFEST = "_manifest.json"
_MARKER = "_COMMITTED"
_HINT = "_latest"
_CELL = "cell"


@dataclass(frozen=True)
class Warehouse:
    """Named tables under one root directory, each also exposed as a SQL view.

    If ``database`` is set, the views are registered in the catalog and visible to other sessions.
    Otherwise they are session-scoped temporary views.
    """

    spark: SparkSession
    folder: str
    database: str | None = None

    def table(
        self, name: str, types: Types | None = None, in_cells: bool = False
    ) -> "Table":
        """Return a handle to a table, which need not exist yet. See :class:`Table` for options."""
        return Table(self, name, types, in_cells)

    def sql_name(self, name: str) -> str:
        """Return the SQL identifier of a table or view in this warehouse."""
        if self.database:
            return f"{self.database}.{name}"
        return f"{name}_{hashlib.sha256(self.folder.encode()).hexdigest()[:12]}"

    def create_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a view that reflects later changes to its source tables."""
        if self.database:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        view_type = "VIEW" if self.database else "TEMPORARY VIEW"
        self.spark.sql(
            f"CREATE OR REPLACE {view_type} {self.sql_name(name)} AS {query}"
        )
        return self.spark.table(self.sql_name(name))


@dataclass(frozen=True)
class _Manifest:
    """Version metadata. ``folders`` are table-relative, and keyed by partition given a ``grid``."""

    number: int = 0
    columns: dict[str, str] = field(default_factory=dict)
    grid: list[int] | None = None
    folders: dict[str, str] = field(default_factory=dict)
    logs: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class Table:
    """A versioned warehouse table.

    If ``types`` is declared, the table reads as empty until its first write. With ``in_cells`` it
    is partitioned by ``fleet_id`` bucket, if it has that column, and by ``pickup_date`` period;
    an update then rewrites only the affected partitions (cells). Readers need neither option.
    """

    warehouse: Warehouse
    name: str
    types: Types | None = None
    in_cells: bool = False

    @property
    def spark(self) -> SparkSession:
        """The warehouse's Spark session."""
        return self.warehouse.spark

    @property
    def path(self) -> str:
        """The table's root directory, containing all versions."""
        return f"{self.warehouse.folder}/{self.name}"

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._current().number > 0

    def read(self) -> DataFrame:
        """Return a snapshot of the current version, unaffected by later commits."""
        current = self._current()
        return self._read([*current.folders.values()], self.types or current.columns)

    def folders(self) -> list[str]:
        """Return the current version's data directories. Rows elsewhere are safe to expire."""
        return [
            f"{self.path}/{folder}"
            for _, folder in sorted(self._current().folders.items())
        ]

    def read_cells_of(self, rows: DataFrame, all_dates: bool = False) -> DataFrame:
        """Read partitions matching ``rows`` by fleet and date, or fleet only if ``all_dates``."""
        current = self._current()
        if not current.grid:
            return self.read()
        partition_key = _partition_key(current.grid, current.columns)
        partitions = {key for (key,) in rows.select(partition_key).distinct().collect()}
        if all_dates:
            buckets = {key.partition("_")[0] for key in partitions}
            partitions = {
                key for key in current.folders if key.partition("_")[0] in buckets
            }
        folders = [
            folder for key, folder in current.folders.items() if key in partitions
        ]
        return self._read(folders, self.types or current.columns)

    def read_log(self, types: Types) -> DataFrame:
        """Return the log rows of all committed changes."""
        return self._read(self._current().logs, types)

    def create(self, rows: DataFrame) -> None:
        """Create the table from ``rows`` unless it exists. Missing declared columns are null."""
        if not self.exists():
            self.replace(conform_to_schema(rows, self.types) if self.types else rows)

    def replace(
        self,
        rows: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
        *,
        notes: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        rows_per_file: int = 0,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as stored.

        ``check`` validates the written rows before the commit and aborts it by raising.
        ``notes`` are auxiliary columns that are stored and returned but not in the table schema.
        """
        grid = self._new_grid() if self.in_cells else None
        manifest = self._write(rows, grid, notes, partition_by, rows_per_file)
        auxiliary_types = {name: dtype for name, dtype in rows.dtypes if name in notes}
        stored = self._read(
            [*manifest.folders.values()], manifest.columns | auxiliary_types
        )
        if check:
            check(stored)
        self._commit(manifest, stored.drop(*notes))
        return stored

    def update(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        log: DataFrame | None = None,
    ) -> DataFrame:
        """Commit ``merge_fn(current rows, changes)`` and return the full table.

        ``merge_fn`` may insert and update rows, but not delete them or change their fleet or date.
        ``changes`` is evaluated more than once, so it should be cheap to compute. ``log`` rows
        become visible in :meth:`read_log` atomically with the change.
        """
        current = self._current()
        grid = current.grid or (self._new_grid() if self.in_cells else None)
        staged = self._write(merge_fn(self.read_cells_of(changes), changes), grid)
        folders = current.folders | staged.folders if current.grid else staged.folders
        logs = current.logs if log is None else self._extend_log(current, log)
        stored = self._read([*folders.values()], staged.columns)
        self._commit(
            _Manifest(staged.number, staged.columns, grid, folders, logs), stored
        )
        return stored

    def upsert(self, changes: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``changes`` on ``keys``, which must be unique in the table."""
        self.update(
            changes,
            lambda old, new: old.join(new, [*keys], "left_anti").unionByName(new),
        )

    def publish(self) -> str:
        """Point the table's SQL view at the current version and return the view name."""
        return self._publish(self._current(), self.read())

    def _write(
        self,
        rows: DataFrame,
        grid: list[int] | None,
        notes: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        rows_per_file: int = 0,
    ) -> _Manifest:
        """Stage the next version's files and return a manifest treating them as the full table."""
        current = self._current()
        folder = _new_version_folder(current, "rows")
        if self.types:
            casts = (
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.types.items()
            )
            rows = rows.selectExpr(*casts, *notes)
        columns = {name: dtype for name, dtype in rows.dtypes if name not in notes}
        if grid:
            rows = rows.withColumn(_CELL, _partition_key(grid, columns)).hint(
                "rebalance", _CELL
            )
        writer = rows.write.partitionBy(*([_CELL] if grid else partition_by))
        with lasting_defaults(rows.sparkSession):
            writer.option("maxRecordsPerFile", rows_per_file).parquet(
                f"{self.path}/{folder}"
            )
        folders = {"": folder}
        if grid:
            partition_dirs = files.children(
                self.spark, f"{self.path}/{folder}", f"{_CELL}=*"
            )
            folders = {
                name.partition("=")[2]: f"{folder}/{name}" for name in partition_dirs
            }
        return _Manifest(current.number + 1, columns, grid, folders, current.logs)

    def _extend_log(self, current: _Manifest, log: DataFrame) -> list[str]:
        logs = current.logs
        folder = _new_version_folder(current, "log")
        if len(logs) >= MAX_LOG_FOLDERS:
            logs, log = [], self._read(logs, dict(log.dtypes)).union(log).hint(
                "rebalance"
            )
        log.write.parquet(f"{self.path}/{folder}")
        return [*logs, folder]

    def _commit(self, manifest: _Manifest, stored: DataFrame) -> None:
        path = f"{self.path}/{_version_name(manifest.number)}"
        files.write_bytes(
            self.spark, f"{path}/{_MANIFEST}", json.dumps(asdict(manifest)).encode()
        )
        files.touch(self.spark, f"{path}/{_MARKER}")
        files.write_bytes(self.spark, f"{self.path}/{_HINT}", b"%d" % manifest.number)
        self._publish(manifest, stored)

    def _current(self) -> _Manifest:
        """Return the latest committed manifest. The version hint is only a starting point."""
        try:
            version = int(files.read_bytes(self.spark, f"{self.path}/{_HINT}"))
        except (Py4JJavaError, ValueError):
            version = 0
        while files.exists(
            self.spark, f"{self.path}/{_version_name(version + 1)}/{_MARKER}"
        ):
            version += 1
        if not version:
            return _Manifest()
        manifest = files.read_bytes(
            self.spark, f"{self.path}/{_version_name(version)}/{_MANIFEST}"
        )
        return _Manifest(**json.loads(manifest))

    def _publish(self, manifest: _Manifest, stored: DataFrame) -> str:
        view_name = self.warehouse.sql_name(self.name)
        if not self.warehouse.database:
            stored.createOrReplaceTempView(view_name)
        elif manifest.folders:
            folders = ",".join(manifest.folders.values())
            glob = f"{files.qualify_path(self.spark, self.path)}/{{{folders}}}"
            columns = ", ".join(map(quoted, manifest.columns))
            self.warehouse.create_view(
                self.name, f"SELECT {columns} FROM parquet.{quoted(glob)}"
            )
        else:
            nulls = ", ".join(
                f"CAST(NULL AS {t}) AS {quoted(c)}" for c, t in stored.dtypes
            )
            self.warehouse.create_view(self.name, f"SELECT {nulls} WHERE false")
        return view_name

    def _read(self, folders: list[str], types: Types) -> DataFrame:
        if not types:
            raise EmptyStageError(f"{self.path} holds no table")
        if not folders:
            return create_arrow_dataframe(self.spark, [], types)
        paths = (f"{self.path}/{folder}" for folder in folders)
        return (
            self.spark.read.schema(to_ddl(types))
            .parquet(*paths)
            .selectExpr(*map(quoted, types))
        )

    def _new_grid(self) -> list[int]:
        return [
            int(self.spark.conf.get(key, str(default)))
            for key, default in GRID_SETTINGS.items()
        ]


def _version_name(version: int) -> str:
    return f"v{version:08d}"


def _new_version_folder(current: _Manifest, prefix: str) -> str:
    """Return a unique path under the next version, avoiding collisions with failed attempts."""
    return f"{_version_name(current.number + 1)}/{prefix}-{uuid.uuid4().hex[:12]}"


def _partition_key(grid: list[int], columns: Types) -> Column:
    """Build the ``bucket_period`` key from a row's fleet and date. Null dates use period 0."""
    num_buckets, months = grid
    bucket = (
        F.pmod(F.xxhash64(F.col(FLEET).cast("bigint")), num_buckets)
        if FLEET in columns
        else F.lit(0)
    )
    period = F.coalesce(
        F.floor((F.year(DATE) * 12 + F.month(DATE) - 1) / months), F.lit(0)
    )
    return F.concat_ws("_", bucket, period)
