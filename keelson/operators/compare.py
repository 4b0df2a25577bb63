"""Column-by-column comparison of two tables with the same key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def side_by_side(old: DataFrame, new: DataFrame, key: str, columns: list[str], how: str) -> DataFrame:
    """Join on the key: ``key``, structs ``old`` and ``new`` (null where a side has no row) of the columns."""
    a = old.select(F.col(key).alias("_old_key"), F.struct(*columns).alias("old"))
    b = new.select(F.col(key).alias("_new_key"), F.struct(*columns).alias("new"))
    return a.join(b, F.col("_old_key") == F.col("_new_key"), how).select(
        F.coalesce("_new_key", "_old_key").alias(key), "old", "new")


def changed_columns(columns: list[str]) -> Column:
    """Names of the columns that differ between ``old`` and ``new``, sorted; null equals null."""
    differs = [F.when(~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")), F.lit(name)) for name in sorted(columns)]
    return F.array_compact(F.array(*differs))
