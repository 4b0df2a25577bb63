"""Hourly alerts on failed requests and log rows, counted as the feeds stream in.

Each micro-batch adds its own counts by event hour, stored under its number, so a replay
replaces nothing and adds nothing, and a row that lands late still counts in its hour:
no watermark drops it. The totals are the sums of all batches' counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.events import OK
from keelson.sinks.batchlog import BatchLog
from keelson.sinks.outbox import Sender, send_once
from keelson.streaming.jobs import OutcomeHook

COUNTS = "source string, hour timestamp, status string, failures long"


class FailureAlerts:
    """Counts failures per source, hour and status, and hands each batch's counts to a sender.

    A sender that fails is noted with its error in the source's deliveries and stops nothing.
    """

    def __init__(self, spark: SparkSession, root: str, sender: Sender):
        self.spark = spark
        self.root = root.rstrip("/")
        self.sender = sender
        self._counts: dict[str, BatchLog] = {}

    def deliveries(self, source: str) -> BatchLog:
        return BatchLog(self.spark, f"{self.root}/{source}/deliveries")

    def watch(self, source: str, time_col: str) -> OutcomeHook:
        """A hook for a job whose outcomes have ``status`` and the event time ``time_col``."""
        counts = self._counts[source] = BatchLog(self.spark, f"{self.root}/{source}/counts")
        deliveries = self.deliveries(source)

        def count(outcomes: DataFrame, batch_id: int) -> None:
            if not counts.is_committed(batch_id):
                failed = outcomes.where(F.col("status") != OK).groupBy(
                    F.window(time_col, "1 hour").alias("span"), "status").agg(F.count(F.lit(1)).alias("failures"))
                counts.write(batch_id, failed.select(F.lit(source).alias("source"), F.col("span.start").alias("hour"),
                                                     "status", "failures"))
            alerts = counts.read(only=batch_id).select(
                F.lit(None).cast("long").alias("seq"), F.lit(None).cast("long").alias("picking_id"),
                F.to_json(F.struct("source", "hour", "status", "failures")).alias("payload"),
                F.concat_ws(":", "source", F.unix_seconds("hour"), "status", F.lit(batch_id)).alias("message_key"))
            send_once(alerts, self.sender, deliveries, batch_id)

        return count

    def totals(self) -> DataFrame:
        """``(source, hour, status, failures)`` over all batches of all watched sources."""
        parts = [counts.read() for counts in self._counts.values()]
        found = [part for part in parts if part is not None]
        if not found:
            return self.spark.createDataFrame([], COUNTS)
        return reduce(DataFrame.unionByName, found).groupBy("source", "hour", "status").agg(
            F.sum("failures").alias("failures"))
