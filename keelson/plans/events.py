"""Event jobs and reports: arrivals, completion requests and completion logs.

Batch reports and streams share the operators in ``keelson.operators.events``.
The stream functions run their job over a landed feed until it is used up
(``availableNow``) and return the stored outcomes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import events as ev
from keelson.operators.identity import assign_identity
from keelson.operators.merge import upsert
from keelson.operators.pickings import DONE_NOTE, latest_pickings, mark_pickings_done as mark_done
from keelson.plans.sync import ORDERS, REPORT_RUN_TIME, accepted, checked_rows, sync_table
from keelson.schemas import ORDER_DATA
from keelson.session import configure, new_work_dir
from keelson.sinks.outbox import dry_run_sender
from keelson.sinks.warehouse import Warehouse
from keelson.sources.landing import Landing
from keelson.streaming.jobs import (
    ARRIVAL_OUTCOME,
    DB_TRUCK_COLUMNS,
    ArrivalJob,
    CompletionLogJob,
    NotifyJob,
    arrival_log_rows,
)


def current_sale_orders(land: Landing) -> DataFrame:
    """sale_order content a quarantining sync writes, computed without writing."""
    source = accepted(checked_rows(land, ORDERS))
    return upsert(None, source, "src_id", ORDER_DATA, REPORT_RUN_TIME)


# -- arrivals ---------------------------------------------------------------------

def parse_json_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrival bodies parsed once: validity, sorted keys and the order_id JSON."""
    configure(spark)
    return ev.parse_json_events(Landing(spark, base_dir).events("arrival_events"))


def stringify_event_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrival fields of object bodies as text (strings unchanged, numbers in decimal)."""
    configure(spark)
    return ev.stringify_event_fields(Landing(spark, base_dir).events("arrival_events"))


def validate_required_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """One status per arrival and completion request: ok, invalid_json or missing_fields."""
    configure(spark)
    land = Landing(spark, base_dir)
    arrivals = land.events("arrival_events")
    arrival = arrivals.select(
        F.lit("arrival").alias("kind"), "seq",
        ev.validation_status(ev.request_object(F.col("body")), ev.ARRIVAL_FIELDS).alias("status"))
    notify = ev.validate_notify(land.events("notify_requests")).select(
        F.lit("notify").alias("kind"), "seq", "status")
    return arrival.unionByName(notify)


def run_arrival_stream(spark: SparkSession, base_dir: str) -> ArrivalJob:
    job = ArrivalJob(spark, new_work_dir(spark, "arrivals"))
    job.start(Landing(spark, base_dir).path("arrival_events")).awaitTermination()
    return job


def stream_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrival requests through the checkpointed stream; one stored outcome per request."""
    configure(spark)
    return run_arrival_stream(spark, base_dir).outcome_table().select(*ARRIVAL_OUTCOME)


def append_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """db_truck after appending every accepted arrival to an empty log (ids by seq)."""
    configure(spark)
    outcomes = ev.validate_arrivals(Landing(spark, base_dir).events("arrival_events"))
    return arrival_log_rows(outcomes, 0).select(*DB_TRUCK_COLUMNS)


# -- completion requests -------------------------------------------------------------

def notify_outcomes(land: Landing, sale_order: DataFrame) -> DataFrame:
    """Batch form of the notify job: ``(seq, order_name, status, picking_id, src_id)``."""
    validated = ev.validate_notify(land.events("notify_requests"))
    return ev.resolve_notify(validated, ev.orders_by_name(sale_order))


def relay_webhook_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relayed webhook envelopes reduced to the plain ``{"order_id": ...}`` request."""
    configure(spark)
    return ev.relay_webhook_events(Landing(spark, base_dir).events("notify_requests"))


def lookup_picking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid completion request's order (lowest src_id by name) and its delivery."""
    configure(spark)
    land = Landing(spark, base_dir)
    outcomes = notify_outcomes(land, current_sale_orders(land))
    valid = outcomes.where(~F.col("status").isin(ev.INVALID_JSON, ev.MISSING_FIELDS))
    return valid.select("seq", "src_id", "picking_id")


def stream_notify_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completion requests through the checkpointed stream, against a synced sale_order."""
    configure(spark)
    land = Landing(spark, base_dir)
    warehouse = Warehouse(spark, new_work_dir(spark, "notify"))
    sync_table(land, warehouse, ORDERS, REPORT_RUN_TIME, "quarantine")
    job = NotifyJob(spark, f"{warehouse.root}/notify", warehouse.table("sale_order"),
                    land.records("picking_records", dedupe=False))
    job.start(land.path("notify_requests")).awaitTermination()
    return job.outcomes.read().select("seq", "order_name", "status", "picking_id")


def mark_pickings_done(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery notes with PLC_DONE on every delivery an ok completion request confirmed."""
    configure(spark)
    land = Landing(spark, base_dir)
    done = notify_outcomes(land, current_sale_orders(land)).where(F.col("status") == ev.OK)
    pickings = latest_pickings(land.records("picking_records", dedupe=False))
    return mark_done(pickings, done.select("picking_id"))


def order_delivery_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every synced order with its delivery, whether it is marked done, and its ok requests."""
    configure(spark)
    land = Landing(spark, base_dir)
    orders = current_sale_orders(land)
    outcomes = notify_outcomes(land, orders).where(F.col("status") == ev.OK)
    pickings = latest_pickings(land.records("picking_records", dedupe=False))
    done_ids = mark_done(pickings, outcomes.select("picking_id")).where(F.col("note") == DONE_NOTE).select(
        "picking_id", F.lit(True).alias("_done"))
    requests = outcomes.groupBy("src_id").agg(F.count(F.lit(1)).alias("requests"))
    joined = (orders.select("src_id", "name", "picking_id")
              .join(done_ids, "picking_id", "left")
              .join(requests, "src_id", "left"))
    marked = (F.col("picking_id") != 0) & F.coalesce(F.col("_done"), F.lit(False))
    return joined.select("src_id", "name", "picking_id", marked.alias("marked_done"),
                         F.coalesce(F.col("requests"), F.lit(0)).alias("requests"))


# -- name lookups ----------------------------------------------------------------------

def first_match_per_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order-name key, the order a lookup picks (lowest src_id) and how many share it."""
    configure(spark)
    by_name = ev.orders_by_name(current_sale_orders(Landing(spark, base_dir)))
    return by_name.select("name_key", "src_id", "picking_id", "n_orders")


def duplicate_order_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-name keys shared by several orders, with their src_ids and the one chosen."""
    configure(spark)
    orders = current_sale_orders(Landing(spark, base_dir)).where(F.col("name") != "")
    keyed = orders.select(ev.name_key(F.col("name")).alias("name_key"), "src_id")
    grouped = keyed.groupBy("name_key").agg(F.count(F.lit(1)).alias("_n"))
    shared = keyed.join(grouped.where(F.col("_n") > 1).select("name_key"), "name_key", "left_semi")
    return shared.groupBy("name_key").agg(
        F.array_sort(F.collect_list("src_id")).alias("src_ids"),
        F.min("src_id").alias("chosen"))


def build_notify_payload(spark: SparkSession, base_dir: str) -> DataFrame:
    """The delivery-done message body of every synced order that has a delivery."""
    configure(spark)
    orders = current_sale_orders(Landing(spark, base_dir)).where(F.col("picking_id") != 0)
    return orders.select("src_id", ev.notify_payload(F.col("picking_id")).alias("payload"))


# -- completion logs --------------------------------------------------------------------

def union_completion_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inserts of both completion log feeds, tagged by trigger name, duplicates kept."""
    configure(spark)
    logs = Landing(spark, base_dir).table("station_logs")
    return ev.union_completion_feeds(logs).select("seq", "trigger_name", "log_id", "order_id")


def resolve_completion_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inserted completion log rows routed to the outbox or the error log."""
    configure(spark)
    land = Landing(spark, base_dir)
    resolved = ev.resolve_completion_logs(land.table("station_logs"),
                                          ev.orders_by_name(current_sale_orders(land)))
    return resolved.select("seq", "src_id", "picking_id", "route")


def append_error_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed completion resolutions appended to an empty error log (ids by seq)."""
    configure(spark)
    land = Landing(spark, base_dir)
    resolved = ev.resolve_completion_logs(land.table("station_logs"),
                                          ev.orders_by_name(current_sale_orders(land)))
    rows = assign_identity(ev.error_log_rows(resolved), "seq", 0, "id", bits=20,
                           broadcast_buckets=False)
    return rows.select("id", "trigger_name", "picking_id", "error_msg", "failed_at")


def run_completion_stream(spark: SparkSession, base_dir: str, sender=dry_run_sender):
    land = Landing(spark, base_dir)
    warehouse = Warehouse(spark, new_work_dir(spark, "completion"))
    sync_table(land, warehouse, ORDERS, REPORT_RUN_TIME, "quarantine")
    job = CompletionLogJob(spark, f"{warehouse.root}/completion", warehouse.table("sale_order"),
                           sender)
    job.start(land.path("station_logs")).awaitTermination()
    return job


def stream_completion_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completion log inserts through the checkpointed stream: one outcome per row."""
    configure(spark)
    job = run_completion_stream(spark, base_dir)
    return job.outcomes.read().select("seq", "feed", "log_id", "trigger_name", "status",
                                      "picking_id", "payload")


def deliver_notifications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery status of every queued completion payload, sent by a checking sender."""
    configure(spark)
    job = run_completion_stream(spark, base_dir)
    return job.deliveries.read()


# -- record streams ------------------------------------------------------------------------

def stream_order_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """sale_order built by merging order records micro-batch by micro-batch."""
    from keelson.sinks.versioned import VersionedTable
    from keelson.streaming.jobs import OrderUpsertJob

    configure(spark)
    root = new_work_dir(spark, "order-stream")
    table = VersionedTable(spark, f"{root}/sale_order")
    job = OrderUpsertJob(spark, table)
    job.start(Landing(spark, base_dir).path("order_records"), f"{root}/_checkpoint") \
        .awaitTermination()
    return table.read()


def stream_stock_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """inventory_stock built by merging quant records micro-batch by micro-batch."""
    from keelson.sinks.versioned import VersionedTable
    from keelson.streaming.jobs import StockUpsertJob

    configure(spark)
    land = Landing(spark, base_dir)
    root = new_work_dir(spark, "stock-stream")
    table = VersionedTable(spark, f"{root}/inventory_stock")
    job = StockUpsertJob(spark, table, land.records("location_records", dedupe=False))
    job.start(land.path("quant_records"), f"{root}/_checkpoint").awaitTermination()
    return table.read()
