"""Delivery (picking) write-back: mark confirmed deliveries done."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions import as_text, field

DONE_NOTE = "PLC_DONE"


def latest_pickings(pickings: DataFrame, v: str = "v") -> DataFrame:
    """Per picking id, the highest-seq record's ``note`` as text ('' when falsy)."""
    r = F.col(v)
    rows = pickings.select(F.try_variant_get(r, "$.id", "long").alias("picking_id"),
                           as_text(field(r, "note")).alias("note"), "seq")
    return rows.where(F.col("picking_id").isNotNull()).groupBy("picking_id").agg(
        F.max_by("note", "seq").alias("note"))


def mark_pickings_done(pickings: DataFrame, done_ids: DataFrame) -> DataFrame:
    """Set ``note`` to PLC_DONE on each done picking; no other field is written.

    ``pickings`` holds one row per picking id; ``done_ids`` may repeat ids.
    Setting the note twice gives the same result.
    """
    done = done_ids.select("picking_id").distinct().withColumn("_done", F.lit(True))
    joined = pickings.join(done, "picking_id", "left")
    changed = F.coalesce(F.col("_done"), F.lit(False))
    return joined.select(
        "picking_id",
        F.when(changed, F.lit(DONE_NOTE)).otherwise(F.col("note")).alias("note"),
        changed.alias("changed"),
    )
