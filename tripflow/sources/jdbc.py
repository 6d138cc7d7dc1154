"""Read and write relational database tables over JDBC.

JDBC converts timestamps through the JVM time zone, which shifts or loses wall-clock times
around daylight saving time (DST) transitions. Timestamps are therefore read and written as
strings, and the database converts them to and from its ``TIMESTAMP`` columns.
"""

import logging
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.errors import PipelineError, VerificationError
from tripflow.operators.casting import cast_columns
from tripflow.schemas import Types, to_ddl
from tripflow.scratch import new_folder

log = logging.getLogger(__name__)

URL_SETTING = "spark.tripflow.jdbc.url"

# Maximum number of rows per insert batch.
BATCH_ROWS = 100_000

# Every table gets an indexed column that distributes its rows evenly across this many slices.
SLICE, SLICES = "slice_no", 256

_TIME_TEXT = "VARCHAR(26)"


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``properties`` holds options such as ``user`` and ``password``."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def options(self) -> dict[str, str]:
        """Return the JDBC options shared by all reads and writes."""
        # PostgreSQL only accepts a string as a timestamp parameter if it can infer the type.
        driver_options = (
            {"stringtype": "unspecified"}
            if self.url.startswith("jdbc:postgresql")
            else {}
        )
        return {**driver_options, **self.properties}


def get_session_database(spark: SparkSession) -> Database:
    """Return the session's configured database, falling back to a new embedded one in local mode.

    The embedded database runs inside the Spark process and opens no port. Executors in other
    processes cannot reach it, so clusters must configure an external database.
    """
    url = spark.conf.get(URL_SETTING, None)
    if url:
        return Database(url)
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise PipelineError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    # Derby would otherwise leave a log file in the working directory.
    java_properties = spark._jvm.java.lang.System.getProperties()
    java_properties.putIfAbsent("derby.stream.error.field", "java.lang.System.err")
    folder_uri = urlsplit(new_folder(spark, "database"))
    location = (
        folder_uri.path
        if folder_uri.scheme in ("", "file")
        else f"memory:{folder_uri.path}"
    )
    return Database(f"jdbc:derby:{location};create=true")


def read_query(spark: SparkSession, database: Database, query: str) -> DataFrame:
    """Push a query down to the database and read the result over a single connection."""
    reader = spark.read.format("jdbc").options(**database.options())
    return reader.options(url=database.url, query=query).load()


def count_rows(spark: SparkSession, database: Database, table: str) -> int:
    """Return the table's row count, computed in the database."""
    return read_query(spark, database, f"SELECT COUNT(*) AS n FROM {table}").first()[0]


def create_table(rows: DataFrame, database: Database, table: str) -> None:
    """Create an empty table with the DataFrame's schema, replacing any existing table.

    Embedded Derby converts even stored timestamps through the JVM time zone, so it cannot store
    times that fall in a DST gap. Unless the zone has a fixed offset, Derby tables store timestamps
    as ISO strings.
    """
    empty_df = rows.limit(0)
    options = database.options()
    timestamp_cols = _timestamp_columns(dict(rows.dtypes))
    zone_rules = rows.sparkSession._jvm.java.time.ZoneId.systemDefault().getRules()
    if (
        timestamp_cols
        and database.url.startswith("jdbc:derby")
        and not zone_rules.isFixedOffset()
    ):
        empty_df = cast_columns(empty_df, dict.fromkeys(timestamp_cols, "string"))
        options["createTableColumnTypes"] = to_ddl(
            dict.fromkeys(timestamp_cols, _TIME_TEXT)
        )
    empty_df.write.jdbc(database.url, table, "overwrite", options)


def append_rows(
    rows: DataFrame, database: Database, table: str, batch_rows: int = BATCH_ROWS
) -> int:
    """Insert all rows in batches over parallel connections and return the row count.

    Some databases reject a null string for a timestamp column, so null timestamps are written by
    omitting the column from the insert. ``rows`` is scanned once for each combination of null
    timestamp columns.
    """
    timestamp_cols = _timestamp_columns(dict(rows.dtypes))
    null_cols_expr = F.concat_ws(
        ",", *(F.when(F.col(name).isNull(), name) for name in timestamp_cols)
    )
    options = {
        **database.options(),
        "batchsize": str(batch_rows),
        "numPartitions": str(database.connections),
    }
    group_counts = rows.groupBy(null_cols_expr).count().collect()
    for null_cols, _ in group_counts:
        insert_df = cast_columns(
            rows.filter(null_cols_expr == null_cols),
            dict.fromkeys(timestamp_cols, "string"),
        )
        insert_df.drop(*null_cols.split(",")).write.jdbc(
            database.url, table, "append", options
        )
    return sum(count for _, count in group_counts)


def replace_table(
    rows: DataFrame,
    database: Database,
    table: str,
    batch_rows: int = BATCH_ROWS,
    attempts: int = 3,
) -> int:
    """Overwrite the table with ``rows`` and return the row count verified against the database.

    Each task inserts in one transaction, but a task lost just after committing is retried and
    inserts duplicates. The row count check detects this and restarts the load.
    """
    rows = rows.withColumn(
        SLICE, (F.monotonically_increasing_id() % SLICES).cast("int")
    )
    for _ in range(attempts):
        create_table(rows, database, table)
        expected_count = append_rows(rows, database, table, batch_rows)
        actual_count = count_rows(rows.sparkSession, database, table)
        if actual_count == expected_count:
            _create_slice_index(rows.sparkSession, database, table)
            return actual_count
        log.warning(
            "%s holds %d rows after %d were sent", table, actual_count, expected_count
        )
    raise VerificationError(
        f"{table} did not hold the rows sent in any of {attempts} attempts"
    )


def read_table(
    spark: SparkSession, database: Database, table: str, types: Types
) -> DataFrame:
    """Read a table written by :func:`replace_table` and cast it to the declared types.

    Each connection reads a range of the indexed slice column, so data skew cannot overload it.
    """
    string_casts = {
        name: f'CAST("{name}" AS {_TIME_TEXT})' for name in _timestamp_columns(types)
    }
    select_list = ", ".join(
        f'{string_casts[c]} AS "{c}"' if c in string_casts else f'"{c}"'
        for c in [*types, SLICE]
    )
    stride = -(-SLICES // database.connections)
    predicates = [
        f'"{SLICE}" BETWEEN {start} AND {start + stride - 1}'
        for start in range(0, SLICES, stride)
    ]
    df = spark.read.jdbc(
        database.url,
        f"(SELECT {select_list} FROM {table}) shared",
        predicates=predicates,
        properties={"fetchsize": "10000", **database.options()},
    )
    return df.select(*(F.col(name).cast(dtype) for name, dtype in types.items()))


def _create_slice_index(spark: SparkSession, database: Database, table: str) -> None:
    java = spark._jvm.java
    properties = spark._jvm.java.util.Properties()
    properties.putAll(database.options())
    index_name = f"{table.rpartition('.')[2]}_by_slice"
    with closing(
        java.sql.DriverManager.getConnection(database.url, properties)
    ) as connection:
        connection.createStatement().execute(
            f'CREATE INDEX {index_name} ON {table} ("{SLICE}")'
        )


def _timestamp_columns(types: Types) -> list[str]:
    return [name for name, dtype in types.items() if dtype == "timestamp_ntz"]
