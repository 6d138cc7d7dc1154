"""Read and write directories of plain or compressed CSV files.

The reader accepts ordinary files such as ``trips_2021-01.csv.gz``, as well as the writer's
partitioned layout: ``source_month=<month>/file_name=<name>/from_line=<n>/``. That layout splits
large files into chunks that each repeat the header, so no task has to write or decompress an
entire large file.
"""

import logging
import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow import files
from tripflow.functions.numeric import count_total
from tripflow.operators import csv_lines
from tripflow.operators.joins import (
    lookup_join,
    get_rows_per_task,
    get_shuffle_partitions,
)
from tripflow.operators.months import (
    FILENAME_MONTH_PATTERN,
    filter_by_months,
    get_source_months,
)
from tripflow.schemas import CSV_LINE, MONTH, TRIP, ZONE, Types, to_ddl, quoted
from tripflow.scratch import checkpoint, materialize
from tripflow.session import clone_session
from tripflow.sources.frames import create_arrow_dataframe

log = logging.getLogger(__name__)

# Line limits that keep each chunk between roughly 1 MB and 100 MB of text.
MIN_PIECE_LINES = 10_000
MAX_PIECE_LINES = 1_000_000

# Compressed files smaller than this are not worth repartitioning.
MIN_REPARTITION_BYTES = 2**15

_COMPRESSED = r"\.(gz|deflate|lz4|snappy|zstd?|bz2)$"
_BYTE_ORDER_MARK = "\ufeff"
_ONE_FILE_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": 2**40,
    "spark.sql.files.openCostInBytes": 2**40,
}
_RECORD_SCHEMA = {
    "path": "string",
    "split_start": "bigint",
    "line_text": "string",
    "fields": "array<string>",
}

# Standard CSV quoting that preserves surrounding whitespace and line breaks.
_QUOTED_CSV_OPTIONS = {
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class CsvText:
    """Raw CSV ``lines``, plus the ``path``, header, size and ``path_no`` of each file."""

    lines: DataFrame
    headers: DataFrame


@dataclass(frozen=True)
class ParsedFiles:
    """Parsed data lines and statistics for every file, including header-only files.

    ``files`` holds the ``data_lines`` and ``malformed_lines`` counts, the first malformed line
    number (``first_line_no``), and whether the header matches any schema column
    (``binds_columns``).
    """

    files: DataFrame
    lines: DataFrame


def write_files(
    lines: DataFrame,
    folder: str,
    compression: str = "none",
    lines_per_piece: int | None = None,
    header: str | None = None,
) -> None:
    """Write numbered lines as CSV files, fully overwriting each month present in the input.

    The default chunk size gives each task several chunks. If all files share the same ``header``,
    pass it and number the remaining lines consecutively from 2. The line text is then evaluated
    only once, so it does not need to be materialized first.
    """
    line_count = lines.count()
    if lines_per_piece is None:
        target_lines = line_count // (4 * get_shuffle_partitions(lines))
        lines_per_piece = min(max(target_lines, MIN_PIECE_LINES), MAX_PIECE_LINES)

    def write(df: DataFrame, path: str, partition_cols: list[str], mode: str) -> None:
        chunks = _partition_and_sort_chunks(
            _split_into_chunks(df, lines_per_piece, header), partition_cols, line_count
        )
        _write_chunks(chunks, path, compression, mode)

    existing_dirs = files.children(lines.sparkSession, folder)
    overwrite_months = (
        [
            month
            for month in get_source_months(lines)
            if f"{MONTH}={month}" in existing_dirs
        ]
        if existing_dirs
        else []
    )
    # Dynamic partition overwrite would leave stale files that are no longer part of the month.
    for month in overwrite_months:
        write(
            filter_by_months(lines, [month]),
            f"{folder}/{MONTH}={month}",
            ["file_name"],
            "overwrite",
        )
    write(
        lines.filter(~F.col(MONTH).isin(overwrite_months)),
        folder,
        [MONTH, "file_name"],
        "append",
    )


def open_folder(
    spark: SparkSession, folder: str, months: Iterable[str] | None = None
) -> CsvText:
    """Open the CSV files in a folder. ``months`` requires the :func:`write_files` layout."""
    paths = _partition_paths(folder, months)
    return CsvText(_scan_text(spark, paths), _read_headers(spark, paths))


def open_batch(lines: DataFrame) -> CsvText:
    """Open the files in a text stream micro-batch processed by :func:`with_file_metadata`."""
    paths = [
        _to_glob_escaped_path(uri)
        for (uri,) in lines.select("path").distinct().collect()
    ]
    return CsvText(lines, _read_headers(lines.sparkSession, paths))


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the file path, file size and split offset to a batch or streaming text source."""
    return text_df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_size"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in a folder as numbered lines, including headers and empty lines.

    Only line feeds are stripped. Carriage returns are preserved, as is the byte order mark (BOM)
    of an uncompressed file.
    """
    materialized_df = materialize(_with_read_order(_scan_text(spark, [folder])))
    bom_flags = materialized_df.groupBy("path").agg(
        _has_stripped_bom().alias("had_mark")
    )
    lines = _number_lines(materialized_df, bom_flags, "path")
    bom = F.when(F.col("had_mark") & (F.col("line_no") == 1), _BYTE_ORDER_MARK)
    return lines.withColumn("line_text", F.concat_ws("", bom, "line_text")).select(
        *CSV_LINE
    )


def measure_lines(csv_text: CsvText) -> DataFrame:
    """Compute ``row_count`` and ``text_chars`` per month, consistent with :func:`read_lines`."""
    chunk_stats = csv_text.lines.groupBy("path").agg(
        F.count("*").alias("lines"),
        F.sum(F.length("line_text")).alias("chars"),
        _has_stripped_bom().cast("int").alias("marks"),
    )
    has_repeated_header = _chunk_start_line() > 2
    char_adjustment = F.when(has_repeated_header, -F.length("header")).otherwise(
        F.col("marks")
    )
    return (
        chunk_stats.join(csv_text.headers, "path")
        .groupBy(_month().alias(MONTH))
        .agg(
            F.sum(F.col("lines") - has_repeated_header.cast("int")).alias("row_count"),
            F.sum(F.col("chars") + char_adjustment).alias("text_chars"),
        )
    )


def parse_unnumbered(
    csv_text: CsvText, schema: Types = TRIP, quoting: bool = False
) -> DataFrame:
    """Parse all lines, including headers, in a single scan without materializing them.

    Intended for callers that drop lines with no valid number or timestamp, which also removes the
    headers. With ``quoting``, double-quoted fields may contain commas, doubled quotes and line
    breaks.
    """
    headers = csv_text.headers.withColumn("header", _strip_carriage_return("header"))
    layouts = headers.select(
        "path", "path_no", *csv_lines.header_layout("header", schema, quoting)
    )
    if quoting:
        lines = _scan_quoted(csv_text.lines.sparkSession, layouts)
    else:
        lines = csv_text.lines.withColumn(
            "line_text", _strip_carriage_return("line_text")
        ).drop("file_size")
    lines = _with_read_order(lines)

    # A compressed file is read by a single task. Parsing costs several times more than a shuffle,
    # so repartition first if the input is skewed.
    file_size = F.col("file_size")
    max_compressed_size = F.max(F.when(F.col("path").rlike(_COMPRESSED), file_size))
    is_skewed = max_compressed_size > F.greatest(
        2 * F.sum(file_size) / get_shuffle_partitions(lines),
        F.lit(MIN_REPARTITION_BYTES),
    )
    layout_bytes_expr = count_total(F.octet_length("path") + 8 * (len(schema) + 8))
    needs_repartition, layout_bytes = headers.agg(is_skewed, layout_bytes_expr).first()
    if needs_repartition:
        lines = lines.repartition(get_shuffle_partitions(lines), "read_order")
    joined_df = lookup_join(
        lines, layouts, ["path"], stored=True, measured_bytes=layout_bytes
    )
    joined_df = joined_df.withColumn("binds_columns", F.array_max("positions") >= 0)
    return csv_lines.parse_lines(joined_df, schema, quoting)


def parse_files(
    csv_text: CsvText, schema: Types = TRIP, quoting: bool = False
) -> ParsedFiles:
    """Parse the files once and materialize the result for reuse.

    Only malformed lines retain their ``line_text``. Logs a warning if a header matches no schema
    columns, which happens with quoted headers unless ``quoting`` is enabled.
    """
    is_empty = F.col("line_text").eqNullSafe("")
    parsed_df = parse_unnumbered(csv_text, schema, quoting).withColumn(
        "is_empty", is_empty
    )
    # Paths are often longer than the lines themselves, so materialize path_no instead.
    parsed_df = materialize(csv_lines.slimmed(parsed_df).drop("path"))
    lines = _number_lines(
        parsed_df, csv_text.headers.select("path_no", "path"), "path_no"
    )
    is_data = (F.col("line_no") > 1) & ~F.col("is_empty")
    malformed_line_no = F.when(is_data & F.col("reason").isNotNull(), F.col("line_no"))
    file_stats = checkpoint(
        lines.groupBy("file_name", MONTH).agg(
            F.count_if(is_data).alias("data_lines"),
            F.count(malformed_line_no).alias("malformed_lines"),
            F.min(malformed_line_no).alias("first_line_no"),
            F.every("binds_columns").alias("binds_columns"),
        )
    )
    if (
        unmatched_file := file_stats.filter(~F.col("binds_columns"))
        .orderBy("file_name")
        .first()
    ):
        log.warning(
            "some headers name no declared column, such as that of %s",
            unmatched_file.file_name,
        )
    return ParsedFiles(file_stats, lines.filter(is_data).drop("is_empty"))


def read_csv(
    spark: SparkSession, folder: str, schema: Types = TRIP, quoting: bool = False
) -> DataFrame:
    """Read well-formed CSV lines as typed rows, logging a count of any malformed lines."""
    parsed = parse_files(open_folder(spark, folder), schema, quoting)
    if malformed_count := parsed.files.agg(F.sum("malformed_lines")).first()[0]:
        log.warning("left out %d malformed lines under %s", malformed_count, folder)
    return csv_lines.well_formed(parsed.lines).select(
        "file_name", MONTH, *map(quoted, schema)
    )


def read_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Read all data lines in a folder, inferring the schema from the files."""
    text = _strip_carriage_return("line_text")
    without_bom = F.when(
        F.col("line_no") == 1, F.ltrim(text, F.lit(_BYTE_ORDER_MARK))
    ).otherwise(text)
    return csv_lines.parse_inferred(
        read_lines(spark, folder).withColumn("line_text", without_bom)
    )


def write_zones(zones: DataFrame, folder: str) -> None:
    """Write the zone lookup as CSV with a header, quoted so that strings round-trip unchanged."""
    zones.select(*ZONE).write.mode("overwrite").options(
        **_QUOTED_CSV_OPTIONS, header=True
    ).csv(folder)


def read_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Read a zone lookup CSV. Empty fields become null, or empty strings if quoted."""
    # Spark also converts strings equal to nullValue to null, so use a sentinel that never matches.
    options = {
        **_QUOTED_CSV_OPTIONS,
        "header": True,
        "nullValue": uuid.uuid4().hex,
        "mode": "FAILFAST",
    }
    return spark.read.schema(to_ddl(ZONE)).options(**options).csv(folder)


def _split_into_chunks(
    lines: DataFrame, lines_per_piece: int, header: str | None
) -> DataFrame:
    """Assign lines to chunks keyed by ``from_line``, starting each chunk with the header."""
    chunk_index = F.expr(f"greatest(line_no - 2, 0) DIV {lines_per_piece}")
    chunks = lines.select(
        *CSV_LINE, (chunk_index * lines_per_piece + 2).alias("from_line")
    )
    if header is not None:
        header_prefix = F.when(F.col("line_no") == F.col("from_line"), header)
        return chunks.withColumn(
            "line_text", F.concat_ws("\n", header_prefix, "line_text")
        )
    later_chunks = chunks.filter(F.col("line_no") > lines_per_piece + 1).select(
        "file_name", "from_line"
    )
    headers = lines.filter(F.col("line_no") == 1).select(*CSV_LINE)
    return chunks.unionByName(headers.join(later_chunks.distinct(), "file_name"))


def _partition_and_sort_chunks(
    chunks: DataFrame, partition_cols: list[str], line_count: int
) -> DataFrame:
    """Repartition by chunk and sort by line number, using more partitions for large inputs."""
    partition_cols = [*partition_cols, "from_line"]
    num_partitions = 4 * line_count // get_rows_per_task(chunks)
    is_large = num_partitions > get_shuffle_partitions(chunks)
    partitioned_df = (
        chunks.repartition(num_partitions, *partition_cols)
        if is_large
        else chunks.repartition(*partition_cols)
    )
    return partitioned_df.sortWithinPartitions(*partition_cols, "line_no").select(
        *partition_cols, "line_text"
    )


def _write_chunks(chunks: DataFrame, folder: str, compression: str, mode: str) -> None:
    writer = chunks.write.mode(mode).option("partitionOverwriteMode", "static")
    writer = writer.option("zlib.compress.level", "BEST_SPEED")
    writer.partitionBy(*chunks.columns[:-1]).text(folder, compression, lineSep="\n")


def _with_read_order(lines: DataFrame) -> DataFrame:
    """Add a ``read_order`` column that is consecutive within each file split.

    The values depend on how the scan is partitioned, so materialize the result before reusing it.
    """
    return lines.withColumn("read_order", F.monotonically_increasing_id())


def _partition_paths(folder: str, months: Iterable[str] | None) -> list[str]:
    return (
        [folder]
        if months is None
        else [f"{folder}/{MONTH}={month}" for month in months]
    )


def _to_glob_escaped_path(uri: str) -> str:
    """Decode a file URI and escape glob characters so readers treat it as a literal path."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))


def _scan_text(spark: SparkSession, paths: list[str]) -> DataFrame:
    return with_file_metadata(
        spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    )


def _read_headers(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read each file's header, using one task per file that stops after the first line."""
    session = clone_session(spark, _ONE_FILE_PER_TASK)
    lines = _scan_text(session, paths).select(
        "path", "file_size", F.col("line_text").alias("header")
    )
    # limit() plans a GlobalLimit over a per-partition LocalLimit. Keep only the LocalLimit.
    local_limit_plan = lines.limit(1)._jdf.logicalPlan().child()
    headers_jdf = spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
        session._jsparkSession, local_limit_plan
    )
    headers = DataFrame(headers_jdf, session).withColumn(
        "path_no", F.monotonically_increasing_id()
    )
    return checkpoint(headers.hint("rebalance"))


def _scan_quoted(spark: SparkSession, layouts: DataFrame) -> DataFrame:
    """Read quoted CSV records. Those with the wrong field count retain only their raw text.

    Spark's CSV reader needs the field count up front, so each distinct count gets its own scan.
    """
    scans = []
    for field_count, uris in (
        layouts.groupBy("field_count").agg(F.collect_list("path")).collect()
    ):
        fields = [f"field_{i}" for i in range(field_count)]
        reader = spark.read.schema(
            to_ddl(dict.fromkeys([*fields, "line_text"], "string"))
        )
        reader = reader.options(
            **_QUOTED_CSV_OPTIONS, columnNameOfCorruptRecord="line_text"
        )
        values = F.when(F.col("line_text").isNull(), F.array(*fields)).otherwise(
            F.array()
        )
        metadata_cols = ("_metadata.file_path", "_metadata.file_block_start")
        scans.append(
            reader.csv([*map(_to_glob_escaped_path, uris)]).select(
                *metadata_cols, "line_text", values
            )
        )
    return reduce(
        DataFrame.union, scans, create_arrow_dataframe(spark, [], _RECORD_SCHEMA)
    )


def _strip_carriage_return(col_name: str) -> Column:
    text = F.col(col_name)
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _has_stripped_bom() -> Column:
    """Detect whether Spark's text reader silently stripped the BOM from an uncompressed file.

    If so, the lines total three bytes less than the file size, ignoring any trailing line feed.
    """
    missing_bytes = F.max("file_size") - F.sum(F.octet_length("line_text") + 1)
    return missing_bytes.isin(2, 3) & ~F.col("path").rlike(_COMPRESSED)


def _compute_split_offsets(
    stored: DataFrame, paths_df: DataFrame, join_key: str
) -> DataFrame:
    """Compute each split's file name, month and offset from ``read_order`` to line number."""
    split_stats = stored.groupBy(join_key, "split_start").agg(
        F.count("*").alias("lines"), F.min("read_order").alias("first_order")
    )
    file_window = Window.partitionBy("path").orderBy("split_start")
    preceding_lines = F.sum("lines").over(file_window) - F.col("lines")
    has_repeated_header = (_chunk_start_line() > 2) & (F.col("split_start") == 0)
    return split_stats.join(paths_df, join_key).select(
        join_key,
        *paths_df.drop(join_key, "path").columns,
        "split_start",
        _file_name().alias("file_name"),
        _month().alias(MONTH),
        (_chunk_start_line() - 1 + preceding_lines - F.col("first_order")).alias(
            "line_offset"
        ),
        F.when(has_repeated_header, F.col("first_order")).alias("copied_header"),
    )


def _chunk_start_line() -> Column:
    return F.coalesce(_partition_value("from_line").cast("bigint"), F.lit(2))


def _file_name() -> Column:
    return F.coalesce(
        _partition_value("file_name"),
        _percent_decode(F.substring_index("path", "/", -1)),
    )


def _month() -> Column:
    filename_month = F.regexp_substr(_file_name(), F.lit(FILENAME_MONTH_PATTERN))
    missing_month_error = F.raise_error(
        F.concat(F.lit("no YYYY-MM in the name of "), F.col("path"))
    )
    return F.coalesce(_partition_value(MONTH), filename_month, missing_month_error)


def _number_lines(stored: DataFrame, paths_df: DataFrame, join_key: str) -> DataFrame:
    """Add each line's file name, month and line number, and drop repeated chunk headers.

    ``join_key`` is the column that matches lines to their row in ``paths_df``.
    """
    return (
        lookup_join(
            stored,
            _compute_split_offsets(stored, paths_df, join_key),
            [join_key, "split_start"],
        )
        .filter(~F.col("read_order").eqNullSafe(F.col("copied_header")))
        .withColumn("line_no", F.col("read_order") + F.col("line_offset"))
        .drop(join_key, "split_start", "read_order", "line_offset", "copied_header")
    )


def _partition_value(name: str) -> Column:
    """Extract a ``name=value`` partition value from the path, undoing URI and partition escaping."""
    value = F.regexp_extract("path", f"/{name}=([^/]+)/", 1)
    return F.when(value != "", _percent_decode(_percent_decode(value)))


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
