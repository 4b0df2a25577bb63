"""Trucks in the yard: which completion log finished which arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.operators.events import name_key
from keelson.operators.running import last_so_far


def truck_turnaround(arrivals: DataFrame, completions: DataFrame) -> DataFrame:
    """``(seq, log_seq, feed, minutes)`` per arrival.

    ``arrivals (seq, order_name, at)`` and ``completions (seq, order_name, at, feed)``. A
    completion belongs to the newest arrival of its order up to its own time; each
    arrival takes its earliest one. Both feeds are put in one order and each row
    looks back to the last arrival, so no arrival is paired with all completions of its order.
    """
    key = name_key(F.col("order_name")).alias("name")
    events = arrivals.select(key, "at", F.lit(0).alias("kind"), "seq", F.lit(None).cast("string").alias("feed")).union(
        completions.select(key, "at", F.lit(1), "seq", "feed")).where(F.col("name").isNotNull())
    events = events.withColumn("hour", F.date_trunc("hour", "at"))
    owned = last_so_far(events, "name", "hour", ["at", "kind", "seq"],
                        F.when(F.col("kind") == 0, F.struct("at", "seq")), "arrival")
    done = F.min(F.when(F.col("kind") == 1, F.struct("at", "seq", "feed")))
    matched = owned.where(F.col("arrival").isNotNull()).groupBy("arrival").agg(done.alias("done"))
    return matched.select(
        F.col("arrival.seq").alias("seq"), F.col("done.seq").alias("log_seq"), F.col("done.feed").alias("feed"),
        ((F.unix_micros("done.at") - F.unix_micros("arrival.at")) / F.lit(60e6)).alias("minutes"))
