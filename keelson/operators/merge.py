"""Keyed upsert of a source into a current-state table, without MERGE.

Parquet tables have no MERGE, so an upsert is an outer join of the stored
table with the source's winners per key: matched keys take the source
values, new keys are inserted, keys only in the table are kept unchanged.
Nothing is deleted. Both sides hold each key once, so the join has no hot
key whatever the source's skew.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.operators.identity import assign_identity
from keelson.operators.latest import latest_per_key

INSERTED, UPDATED, RETAINED = "inserted", "updated", "retained"


def run_time_literal(run_ts: datetime) -> Column:
    """A run time as a timestamp literal, independent of the session zone."""
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=timezone.utc)
    micros = int(run_ts.timestamp()) * 1_000_000 + run_ts.microsecond
    return F.timestamp_micros(F.lit(micros))


def now_utc() -> datetime:
    return datetime.now(timezone.utc)


def merge_match(target_keys: DataFrame, source_keys: DataFrame, key: str = "src_id") -> DataFrame:
    """Classify every key as inserted, updated or retained: ``(key, action)``."""
    t = target_keys.select(key).distinct().withColumn("_in_t", F.lit(True))
    s = source_keys.select(key).distinct().withColumn("_in_s", F.lit(True))
    joined = t.join(s, key, "full_outer")
    action = (F.when(F.col("_in_t").isNull(), F.lit(INSERTED))
              .when(F.col("_in_s").isNull(), F.lit(RETAINED))
              .otherwise(F.lit(UPDATED)))
    return joined.select(key, action.alias("action"))


def upsert(
    target: DataFrame | None,
    source: DataFrame,
    key: str,
    data_columns: list[str],
    run_ts: datetime,
    identity: str | None = None,
    audit: str = "synced_at",
    start_after: int | None = None,
) -> DataFrame:
    """Merge ``source`` into ``target`` by ``key``; returns the new table.

    Per key the source row with the highest ``seq`` wins, whatever its write
    date. Matched and inserted rows get ``audit = run_ts``; retained rows keep
    theirs. With ``identity``, stored keys keep their id and new keys get
    dense ids in ascending key order, after ``start_after`` or, when that is None,
    after the stored maximum.
    """
    stamp = run_time_literal(run_ts)
    winners = latest_per_key(source.select(key, "seq", *data_columns), key).drop("seq")
    out_columns = ([identity] if identity else []) + [key, *data_columns, audit]

    if target is None:
        rows = winners.withColumn(audit, stamp)
        if identity:
            rows = assign_identity(rows, key, start_after or 0, identity)
        return rows.select(*out_columns)

    s = winners.select(*[F.col(c).alias(f"_s_{c}") for c in winners.columns])
    t = target.select(*[F.col(c).alias(f"_t_{c}") for c in target.columns])
    # With identities, new keys are found and numbered apart, so that the join runs once.
    joined = t.join(s, F.col(f"_t_{key}") == F.col(f"_s_{key}"), "left" if identity else "full_outer")
    in_source = F.col(f"_s_{key}").isNotNull()
    merged = joined.select(
        *([F.col(f"_t_{identity}").alias(identity)] if identity else []),
        F.coalesce(F.col(f"_s_{key}"), F.col(f"_t_{key}")).alias(key),
        *[F.when(in_source, F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}")).alias(c)
          for c in data_columns],
        F.when(in_source, stamp).otherwise(F.col(f"_t_{audit}")).alias(audit),
    )
    if not identity:
        return merged
    if start_after is None:
        start_after = target.agg(F.max(identity)).first()[0] or 0
    new = winners.join(target.select(key), key, "left_anti").withColumn(audit, stamp)
    return merged.unionByName(assign_identity(new, key, start_after, identity).select(*out_columns))
