"""Last-landed-wins selection of one record per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str = "src_id", order: str = "seq") -> DataFrame:
    """Per key, the row with the highest ``order`` value; write dates play no part.

    An aggregate rather than a ranking window: the map side keeps only its
    local winner per key before the shuffle, so a key with a third of all
    rows costs one row per map task, not one task holding the whole group.
    """
    rest = [c for c in df.columns if c != key]
    winner = F.max_by(F.struct(*rest), F.col(order)).alias("_w")
    return df.groupBy(key).agg(winner).select(key, *[F.col(f"_w.{c}").alias(c) for c in rest])


def latest_with_versions(df: DataFrame, key: str = "src_id", order: str = "seq") -> DataFrame:
    """As :func:`latest_per_key`, plus ``versions``, the rows seen per key.

    Input rows are one per record (copies collapsed), so this counts the
    distinct ``order`` values without a distinct aggregate.
    """
    rest = [c for c in df.columns if c != key]
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*rest), F.col(order)).alias("_w"),
             F.count(F.lit(1)).alias("versions"))
        .select(key, *[F.col(f"_w.{c}").alias(c) for c in rest], "versions")
    )
