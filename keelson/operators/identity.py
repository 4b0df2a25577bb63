"""Dense identities for new keys, computed in parallel.

A global ``row_number`` would run in one task and ``monotonically_increasing_id``
is neither dense nor repeatable. Instead keys are split into buckets of
``2**bits`` consecutive values: each bucket's count comes from a partial
aggregate, a running sum over the small table of bucket counts gives each
bucket's offset, and a ``row_number`` inside each bucket finishes the id.
A bucket holds at most ``2**bits`` distinct keys, and keys checked to lie in
the 32-bit range give at most ``2**(32-bits)`` buckets, so both the per-bucket
window and the broadcast offset table have a proven size bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BITS = 16


def assign_identity(
    keys: DataFrame,
    key: str,
    start_after: int | Column = 0,
    id_col: str = "id",
    bits: int = DEFAULT_BITS,
    broadcast_buckets: bool = True,
) -> DataFrame:
    """Number rows ``start_after + 1, + 2, ...`` in ascending ``key`` order.

    ``keys`` must hold each key once. The ids do not depend on partitioning.
    ``broadcast_buckets`` is safe when keys are bounded (such as 32-bit ids);
    for unbounded keys pass False and let adaptive execution choose.
    """
    bucket = F.shiftright(F.col(key), bits)
    tagged = keys.withColumn("_bucket", bucket)
    counts = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_bucket", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset")
    )
    if broadcast_buckets:
        offsets = F.broadcast(offsets)
    within = Window.partitionBy("_bucket").orderBy(key)
    start = start_after if isinstance(start_after, Column) else F.lit(start_after)
    numbered = tagged.join(offsets, "_bucket").withColumn(
        id_col, (start + F.col("_offset") + F.row_number().over(within)).cast("long")
    )
    return numbered.drop("_bucket", "_offset")


def ordered_positions(df: DataFrame, order: list[str], id_col: str = "position") -> DataFrame:
    """Dense positions from 1 in ``order`` (the order must be unique), in parallel.

    Rows are range-partitioned on the full order, so even a key holding a
    third of all rows spreads over many partitions, and the partitioned rows
    are checkpointed so partition ids stay fixed. Each partition's offset is
    a running sum over the per-partition counts (one row per partition, a
    proven bound); the position is that offset plus the row number within
    its partition.
    """
    from keelson.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    tagged = ranged.checkpoint()
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part").orderBy(*order)
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        id_col, (F.col("_offset") + F.row_number().over(within)).cast("long"))
    return numbered.drop("_part", "_offset")
