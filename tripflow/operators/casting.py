"""Conform column names and types to a declared schema."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.errors import SchemaError
from tripflow.schemas import Types, quoted


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise ``SchemaError`` if any of the given columns is missing."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaError(f"{description} lacks {', '.join(missing)}")


def conform_to_schema(
    df: DataFrame, types: Types, strict_times: bool = True
) -> DataFrame:
    """Select and cast exactly the declared columns, matching names case-insensitively.

    Missing columns become null and extra columns are dropped. A value that cannot be cast fails
    the job, except that unparseable timestamps become null when ``strict_times`` is false.
    """
    source_fields = {name.lower(): (name, dtype) for name, dtype in reversed(df.dtypes)}
    select_exprs, columns_to_parse = [], []
    for name, target_type in types.items():
        if name not in source_fields:
            expr = f"CAST(NULL AS {target_type})"
        elif (source_fields[name][1], target_type) == ("string", "timestamp_ntz"):
            expr = quoted(source_fields[name][0])
            columns_to_parse.append(name)
        else:
            expr = _build_cast_sql(*source_fields[name], target_type)
        select_exprs.append(f"{expr} AS {quoted(name)}")
    conformed = df.selectExpr(*select_exprs)
    return (
        parse_timestamps(conformed, columns_to_parse, strict_times)
        if columns_to_parse
        else conformed
    )


def cast_columns(df: DataFrame, types: Types) -> DataFrame:
    """Cast the given columns, preserving column order."""
    require_columns(df, types, "the table to retype")
    casts = (
        f"{_build_cast_sql(c, dtype, types.get(c, dtype))} AS {quoted(c)}"
        for c, dtype in df.dtypes
    )
    return df.selectExpr(*casts)


def without_nan(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.selectExpr(
        *(
            (
                f"nanvl({quoted(name)}, NULL) AS {quoted(name)}"
                if dtype in ("float", "double")
                else quoted(name)
            )
            for name, dtype in df.dtypes
        )
    )


def parse_timestamps(
    df: DataFrame, columns: Iterable[str], strict: bool = True
) -> DataFrame:
    """Parse strings as ``timestamp_ntz``. Invalid values fail if ``strict``, else become null."""
    parsed = {}
    for name in columns:
        text = F.col(name)
        timestamp = text.try_cast("timestamp_ntz")
        if strict:
            error = F.raise_error(F.concat(F.lit(f"{name} is not a time: "), text))
            timestamp = F.when(
                timestamp.isNull() & (F.length(text) > 0), error
            ).otherwise(timestamp)
        parsed[name] = timestamp
    return df.withColumns(parsed)


def _build_cast_sql(name: str, source_type: str, target_type: str) -> str:
    expr = quoted(name)
    if source_type == target_type:
        return expr
    if (source_type, target_type) == ("timestamp", "timestamp_ntz"):
        # Writers with no timezone-naive type store wall-clock time as UTC; a cast would shift it.
        return f"timestampadd(MICROSECOND, unix_micros({expr}), TIMESTAMP_NTZ '1970-01-01')"
    if source_type in ("float", "double") and target_type != "double":
        expr = f"nanvl({expr}, NULL)"
    if source_type.startswith(("float", "double", "decimal")) and target_type.endswith(
        "int"
    ):
        safe_name = re.sub(r"\W", "_", name)
        error = f"raise_error(concat('{safe_name} is not a whole number: ', {expr}))"
        expr = f"if({expr} % 1 != 0, {error}, {expr})"
    return f"CAST({expr} AS {target_type})"
