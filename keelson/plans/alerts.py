"""The alert stream over the three event feeds."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from keelson.plans.sync import ORDERS, REPORT_RUN_TIME, sync_table
from keelson.session import configure, new_work_dir
from keelson.sinks.outbox import Sender, dry_run_sender
from keelson.sinks.warehouse import Warehouse
from keelson.sources.landing import Landing
from keelson.streaming.alerts import FailureAlerts
from keelson.streaming.jobs import ArrivalJob, CompletionLogJob, NotifyJob


def check_alert(payload: str, key: str) -> None:
    """A sender that sends nothing and refuses an alert without failures."""
    if json.loads(payload)["failures"] < 1:
        raise ValueError(f"alert {key} has no failures")


def run_alert_streams(land: Landing, warehouse: Warehouse, sender: Sender = check_alert,
                      max_files: int | None = None) -> FailureAlerts:
    """Run the three feeds side by side until they are used up; a second call goes on where this one ended."""
    spark, root = land.spark, warehouse.root
    alerts = FailureAlerts(spark, f"{root}/alerts", sender)
    orders = warehouse.table("sale_order")
    jobs = {
        "arrival_events": ArrivalJob(spark, f"{root}/arrivals", on_outcomes=alerts.watch("arrival", "received_at")),
        "notify_requests": NotifyJob(spark, f"{root}/notify", orders, on_outcomes=alerts.watch("notify", "received_at")),
        "station_logs": CompletionLogJob(spark, f"{root}/completion", orders, dry_run_sender,
                                         on_outcomes=alerts.watch("log", "logged_at")),
    }
    for stream in [job.start(land.path(feed), max_files) for feed, job in jobs.items()]:
        stream.awaitTermination()
    return alerts


def stream_failure_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed arrivals, completion requests and completion logs per hour and status."""
    configure(spark)
    land = Landing(spark, base_dir)
    warehouse = Warehouse(spark, new_work_dir(spark, "alerts"))
    sync_table(land, warehouse, ORDERS, REPORT_RUN_TIME, "quarantine")
    return run_alert_streams(land, warehouse).totals()
