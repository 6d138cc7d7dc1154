"""Load gold into the daily warehouse table, and migrate the column types of stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tripflow.errors import VerificationError
from tripflow.operators import merge
from tripflow.operators.casting import require_columns, cast_columns
from tripflow.schemas import DAILY, DATE, Types
from tripflow.scratch import temporary_stashes
from tripflow.sources.tables import Table, Warehouse


def get_daily_table(warehouse: Warehouse) -> Table:
    """Return the target table, which holds the five measures by pickup date."""
    return warehouse.table("daily_trips", DAILY)


def load_staging(warehouse: Warehouse, gold: DataFrame) -> DataFrame:
    """Overwrite the staging table with ``gold``. Raise if a required column is missing."""
    require_columns(gold, DAILY, "gold for the warehouse")
    return warehouse.table("daily_trips_staging", DAILY).replace(gold)


def sync_daily(warehouse: Warehouse, gold: DataFrame) -> DataFrame:
    """Merge ``gold`` into the target table, and delete the dates that are not in ``gold``.

    Syncing a single month therefore deletes all others; use :func:`upsert_daily` to keep them.
    """
    return _apply_table_change(
        warehouse,
        gold,
        lambda target_df, staging_df: merge.sync(target_df, staging_df, DATE),
    )


def upsert_daily(warehouse: Warehouse, gold: DataFrame) -> DataFrame:
    """Upsert ``gold`` into the target table without deleting rows, so history accumulates."""
    return _apply_table_change(
        warehouse,
        gold,
        lambda target_df, staging_df: merge.upsert(target_df, staging_df, [DATE]),
    )


def change_column_types(table: Table, column_types: Types) -> DataFrame:
    """Rewrite a table under the same name with new column types. No-op if they already match.

    Readers see the old table until the new one is complete and verified.
    """
    current_df = table.read()
    cast_df = cast_columns(current_df, column_types)
    if cast_df.dtypes == current_df.dtypes:
        return current_df

    def verify(stored_df: DataFrame) -> None:
        if (
            stored_df.dtypes != cast_df.dtypes
            or stored_df.count() != current_df.count()
        ):
            raise VerificationError(
                f"the retyped {table.name} lost rows or has other types"
            )

    return table.replace(cast_df, check=verify)


@temporary_stashes()
def _apply_table_change(
    warehouse: Warehouse,
    gold: DataFrame,
    change: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Update the target table atomically, and return its rows with their merge ``action``."""
    table = get_daily_table(warehouse)
    return table.replace(
        change(table.read(), load_staging(warehouse, gold)), notes=["action"]
    )
