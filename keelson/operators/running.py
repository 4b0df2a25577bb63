"""Running values per key in two levels, so that a frequent key spreads over many tasks.

A window over a whole key would put the key's rows in one task. Here each key is cut
into slots of its order, such as days. A window runs inside each slot, and
what earlier slots add comes from a second window over one row per slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def total_before(rows: DataFrame, key: str, slot: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the key's earlier rows by (``slot``, ``order``)."""
    earlier = Window.partitionBy(key).orderBy(slot).rowsBetween(Window.unboundedPreceding, -1)
    slots = rows.groupBy(key, slot).agg(F.sum(value).alias("_sum")).select(
        key, slot, F.sum("_sum").over(earlier).alias("_offset"))
    inside = Window.partitionBy(key, slot).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0)
    return rows.join(slots, [key, slot]).withColumn(
        name, F.coalesce("_offset", none) + F.coalesce(F.sum(value).over(inside), none)).drop("_offset")


def last_so_far(rows: DataFrame, key: str, slot: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the last value that isn't null, up to and including the row, by (``slot``, ``order``).

    ``value`` must grow in this order, as a struct that starts with the ordered columns does.
    """
    earlier = Window.partitionBy(key).orderBy(slot).rowsBetween(Window.unboundedPreceding, -1)
    slots = rows.groupBy(key, slot).agg(F.max(value).alias("_newest")).select(
        key, slot, F.last("_newest", ignorenulls=True).over(earlier).alias("_carried"))
    inside = Window.partitionBy(key, slot).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    valued = rows.withColumn("_last", F.last(value, ignorenulls=True).over(inside))
    return valued.join(slots, [key, slot]).withColumn(name, F.coalesce("_last", "_carried")).drop("_last", "_carried")
