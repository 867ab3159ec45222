"""A many-to-one lookup join that stays parallel when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` using null-safe equality. ``lookup_df`` must have at most one row per key.

    Adaptive query execution broadcasts ``lookup_df`` if it is small, and otherwise splits the skewed partitions of
    ``df``. Skew handling only applies when both sides come directly from a shuffle and nothing downstream relies on
    the join's partitioning. A plain join next to an aggregation on the same key fails both conditions. The null-safe
    comparison gives the join its own partitioning, so it always qualifies.
    """
    key_aliases = {key: f"_fact_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())
