"""Erase the personal data of deleted or deactivated users while keeping their rows for usage metrics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, isnull, lit, when

from querytrail.operators.lookup import join_lookup
from querytrail.scratch import staged
from querytrail.tables import HistoryTable

log = logging.getLogger(__name__)

# Maps each user ID column to the personal data columns that are erased with it.
PERSONAL_COLUMNS = {
    "user_id": ("user_name", "query_text", "error_message", "spark_ui_url"),
    "executed_as_user_id": ("executed_as_user_name",),
}


def erase_departed(table: HistoryTable, users_df: DataFrame) -> list[str]:
    """Null out the personal columns of every user who is missing from ``users_df`` or has ``is_active`` false.

    Only periods containing these users are rewritten. Superseded files are deleted immediately if this run wrote them.
    Files from earlier runs are never deleted here: their folders are returned, and the erasure is not complete until
    the storage administrator removes them. Quarantine and archive tables must be erased separately.
    """
    user_ids_df = (
        table.read()
        .select(explode(array(*PERSONAL_COLUMNS)).alias("user_id"))
        .dropna()
        .distinct()
    )
    active_users_df = users_df.filter(~col("is_active").eqNullSafe(False))
    with staged(
        user_ids_df.join(active_users_df, "user_id", "left_anti")
    ) as departed_df:
        flag_columns = {
            id_column: f"_{id_column}_departed" for id_column in PERSONAL_COLUMNS
        }

        def add_departed_flags(df: DataFrame) -> DataFrame:
            for id_column, flag_column in flag_columns.items():
                df = join_lookup(
                    df,
                    departed_df.toDF(id_column).withColumn(flag_column, lit(True)),
                    [id_column],
                )
            return df

        if periods := table.periods_of(
            add_departed_flags(table.read()).filter(coalesce(*flag_columns.values()))
        ):
            masked_columns = {
                name: when(isnull(flag_columns[id_column]), col(name))
                for id_column, related_columns in PERSONAL_COLUMNS.items()
                for name in (id_column, *related_columns)
            }
            erased_df = add_departed_flags(table.read_periods(periods)).withColumns(
                masked_columns
            )
            table.overwrite_periods(erased_df.drop(*flag_columns.values()), periods)

    table.delete_own_superseded_files()
    if stale_folders := table.superseded_folders():
        log.warning(
            "%d folders of earlier runs may still hold erased values of %s",
            len(stale_folders),
            table.target,
        )
    return stale_folders
