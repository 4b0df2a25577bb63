"""Completion logs that failed because their order wasn't exported yet, tried again after each sync."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import events as ev
from keelson.operators.merge import run_time_literal
from keelson.plans.incremental import run_times, sync_order_runs
from keelson.session import configure, new_work_dir
from keelson.sinks.batchlog import BatchLog
from keelson.sinks.outbox import Sender, dry_run_sender, send_once
from keelson.sinks.versioned import VersionedTable
from keelson.sinks.warehouse import Warehouse
from keelson.sources.landing import Landing
from keelson.streaming.jobs import synced_orders


class RetryJob:
    """Tries completion logs against each run's order table: new ones, and those still unresolved.

    Every run's tries are stored under its number. The next run starts from the unresolved
    ones, so a resolved log is never tried, queued or sent again.
    """

    def __init__(self, warehouse: Warehouse, orders: VersionedTable, sender: Sender):
        self.orders, self.sender = orders, sender
        self.tries, self.deliveries = warehouse.log("completion_tries"), warehouse.log("completion_retry_deliveries")

    def process(self, logs: DataFrame, step: int, run: int | None, since: datetime | None,
                until: datetime | None) -> None:
        """Try the logs written from ``since`` to before ``until`` at their own time, older ones at ``since``."""
        if not self.tries.is_committed(step):
            fresh = ev.union_completion_feeds(logs)
            if since:
                fresh = fresh.where(F.col("logged_at") >= run_time_literal(since))
            if until:
                fresh = fresh.where(F.col("logged_at") < run_time_literal(until))
            asked = fresh.select("seq", "trigger_name", "order_id", "logged_at", F.lit(None).cast("string").alias("first"),
                                 F.col("logged_at").alias("at"))
            if step:
                waiting = self.tries.read(only=step - 1).where(F.col("status") != ev.OK)
                asked = asked.union(waiting.select("seq", "trigger_name", "order_id", "logged_at", "first_status",
                                                   run_time_literal(since)))
            table = None if run is None else self.orders.read(run, ["src_id", "name", "picking_id"])
            by_name = ev.orders_by_name(table if table is not None else synced_orders(logs.sparkSession, self.orders).limit(0))
            found = ev.resolve_names(asked, "order_id", by_name)
            status = ev.resolution_status(F.col("src_id"), F.col("picking_id"))
            ok = status == ev.OK
            self.tries.write(step, found.select(
                "seq", "trigger_name", "order_id", "logged_at", F.coalesce("first", status).alias("first_status"),
                status.alias("status"), F.when(ok, F.col("at")).alias("resolved_at"),
                F.when(ok, F.col("picking_id")).alias("picking_id")))
        resolved = self.tries.read(only=step).where(F.col("status") == ev.OK)
        send_once(resolved.select("seq", "picking_id", ev.notify_payload(F.col("picking_id")).alias("payload"),
                                  F.concat_ws(":", "trigger_name", "seq").alias("message_key")),
                  self.sender, self.deliveries, step)

    def outcomes(self, last_step: int) -> DataFrame:
        """Every log's final outcome: resolved in some step, or unresolved in the last one."""
        unresolved = self.tries.read(only=last_step).where(F.col("status") != ev.OK)
        return self.tries.read().where(F.col("status") == ev.OK).union(unresolved)


def retry_runs(land: Landing, warehouse: Warehouse, sender: Sender = dry_run_sender) -> tuple[RetryJob, int]:
    """Sync the order runs and try the completion logs before the first and after each; also the last step."""
    job = RetryJob(warehouse, sync_order_runs(land, warehouse), sender)
    runs = [(None, None), *run_times(land, "order_records")]
    logs = land.table("station_logs")
    for step, (run, time) in enumerate(runs):
        job.process(logs, step, run, time, runs[step + 1][1] if step + 1 < len(runs) else None)
    return job, len(runs) - 1


def retry_failed_completions(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last status of every completion log, tried again after each order run until it is resolved."""
    configure(spark)
    job, last = retry_runs(Landing(spark, base_dir), Warehouse(spark, new_work_dir(spark, "retries")))
    return job.outcomes(last).select("seq", "first_status", "status", "resolved_at", "picking_id")
