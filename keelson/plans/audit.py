"""Audits of the synced tables: what no longer agrees with the source, what each run changed,
which order a name reaches, and which deliveries stayed unmarked."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions import parse_record
from keelson.operators import events as ev
from keelson.operators.compare import changed_columns, side_by_side
from keelson.operators.constraints import with_rejections
from keelson.operators.costs import build_cost_map, enrich_line_cost
from keelson.operators.filters import internal_location_ids, latest_text
from keelson.operators.latest import latest_per_key
from keelson.operators.normalize import lines_checked, orders_checked, quants_checked
from keelson.operators.yard import truck_turnaround as match_completions
from keelson.plans.events import current_sale_orders, notify_outcomes
from keelson.plans.incremental import run_times, sync_line_runs, sync_order_runs, sync_stock_runs
from keelson.plans.scans import order_scan_checked
from keelson.plans.sync import SPECS, current_rows
from keelson.session import configure, new_work_dir
from keelson.sinks.batchlog import BatchLog
from keelson.sinks.versioned import WRITTEN_BY
from keelson.sinks.warehouse import Warehouse
from keelson.sources.landing import Landing

WITHDRAWN, REJECTED, MISSING, OUTDATED = "withdrawn", "rejected", "missing", "outdated"

# The record table and the run-by-run sync of each stored table.
RUN_SYNCS = {
    "sale_order": ("order_records", sync_order_runs),
    "sale_order_line": ("order_line_records", sync_line_runs),
    "inventory_stock": ("quant_records", sync_stock_runs),
}


# -- stored tables against the source --------------------------------------------------

def typed_records(land: Landing, warehouse: Warehouse) -> dict[str, DataFrame]:
    """The typed records of each stored table, parsed once and staged."""
    readers = {"sale_order": orders_checked, "sale_order_line": lines_checked, "inventory_stock": quants_checked}
    return {table: warehouse.stage(read(land.records(RUN_SYNCS[table][0], dedupe=False)), f"{table}_typed")
            for table, read in readers.items()}


def latest_from_source(land: Landing, typed: dict[str, DataFrame], table: str) -> DataFrame:
    """Each id's last-landed record, with ``passes``: whether the default filter keeps it."""
    rows = latest_per_key(typed[table], "src_id")
    if table == "sale_order":
        return rows.withColumn("passes", F.col("state") != "cancel")
    if table == "sale_order_line":
        orders = latest_per_key(typed["sale_order"].select("src_id", "seq", "state"), "src_id")
        cancelled = orders.where(F.col("state") == "cancel").select(
            F.col("src_id").alias("order_id"), F.lit(True).alias("_gone"))
        costs = build_cost_map(land.records("product_records", dedupe=False))
        return enrich_line_cost(rows.join(cancelled, "order_id", "left"), costs).withColumn(
            "passes", F.col("_gone").isNull())
    internal = internal_location_ids(land.records("location_records", dedupe=False)).select(
        "location_id", F.lit(True).alias("_inside"))
    return rows.join(internal, "location_id", "left").withColumn("passes", F.col("_inside").isNotNull())


def reconcile(stored: DataFrame, source: DataFrame, table: str) -> DataFrame:
    """``(table_name, src_id, issue, columns)`` of every key on which a table and its source disagree."""
    data = SPECS[table].data
    checked = with_rejections(source.where(F.col("src_id").isNotNull()), table).withColumn(
        "valid", F.size("rejected_columns") == 0)
    known = stored.withColumn("passes", F.lit(None).cast("boolean")).withColumn("valid", F.lit(None).cast("boolean"))
    both = side_by_side(known, checked, "src_id", [*data, "passes", "valid"], "full_outer")
    is_stored, passes = F.col("old").isNotNull(), F.coalesce("new.passes", F.lit(False))
    both = both.withColumn("changed", changed_columns(data))
    issue = (F.when(~passes, F.when(is_stored, WITHDRAWN))
             .when(~F.col("new.valid"), REJECTED)
             .when(~is_stored, MISSING)
             .when(F.size("changed") > 0, OUTDATED))
    found = both.withColumn("issue", issue).where(F.col("issue").isNotNull())
    return found.select(F.lit(table).alias("table_name"), "src_id", "issue", F.when(
        F.col("issue") == OUTDATED, F.col("changed")).otherwise(F.array().cast("array<string>")).alias("columns"))


def reconcile_synced_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys of the three run-by-run synced tables that no longer agree with the latest records."""
    configure(spark)
    land, warehouse = Landing(spark, base_dir), Warehouse(spark, new_work_dir(spark, "reconcile"))
    typed = typed_records(land, warehouse)
    return reduce(DataFrame.unionByName, [
        reconcile(sync(land, warehouse, typed[table]).read(), latest_from_source(land, typed, table), table)
        for table, (_, sync) in RUN_SYNCS.items()])


# -- what each run changed ------------------------------------------------------------------

def sync_changes(land: Landing, warehouse: Warehouse, table: str) -> BatchLog:
    """Append what each run changed in a synced table to ``<table>_changes``, new values included.

    Each row that a run wrote is compared with the key's row before it, for all runs at once. Finished runs are skipped.
    """
    records, sync = RUN_SYNCS[table]
    stored, log = sync(land, warehouse), warehouse.log(f"{table}_changes")
    data = SPECS[table].data
    runs = [run for run, _ in run_times(land, records) if not log.is_committed(run)]
    if not runs:
        return log
    written = stored.history().select("src_id", F.col(WRITTEN_BY).alias("run_id"), F.struct(*data).alias("new"))
    both = written.withColumn("old", F.lag("new").over(Window.partitionBy("src_id").orderBy("run_id"))).withColumn(
        "changed", changed_columns([name for name in data if name != "src_write_date"]))
    new = F.col("old").isNull()
    changes = warehouse.stage(both.where(F.col("run_id").isin(runs) & (new | (F.size("changed") > 0))).select(
        F.lit(table).alias("table_name"), "run_id", "src_id", F.when(new, "insert").otherwise("update").alias("change"),
        F.when(new, F.array().cast("array<string>")).otherwise(F.col("changed")).alias("columns"), "new.*"),
        f"{table}_changes", "run_id")
    for run in runs:
        log.write(run, changes.where(F.col("run_id") == run))
    return log


def sync_change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys that each export run inserted or really changed in the three synced tables."""
    configure(spark)
    land, warehouse = Landing(spark, base_dir), Warehouse(spark, new_work_dir(spark, "changes"))
    feeds = [sync_changes(land, warehouse, table).read() for table in RUN_SYNCS]
    return reduce(DataFrame.unionByName, [feed.select("table_name", "run_id", "src_id", "change", "columns")
                                          for feed in feeds if feed is not None])


# -- order names --------------------------------------------------------------------------

def names_in_use(land: Landing) -> DataFrame:
    """``(feed, order_name)`` of every valid request and inserted completion log that has a name."""
    arrivals = ev.validate_arrivals(land.events("arrival_events")).where(F.col("status") == ev.OK)
    requests = ev.validate_notify(land.events("notify_requests"))
    logs = land.table("station_logs").where(F.col("op") == "insert")
    return (arrivals.select(F.lit("arrival").alias("feed"), F.col("order_id").alias("order_name"))
            .union(requests.select(F.lit("notify"), "order_name"))
            .union(logs.select(F.lit("log"), "order_id"))
            .where(F.col("order_name").isNotNull()))


def match_both_ways(names: DataFrame, orders: DataFrame) -> DataFrame:
    """For each feed and name its uses, and the orders it reaches with exact and with default matching.

    Orders are reduced to one row per exact name; a name meets those of its default key in one join.
    """
    used = names.groupBy("feed", "order_name").agg(F.count(F.lit(1)).alias("uses")).withColumn(
        "key", ev.name_key(F.col("order_name")))
    spelt = ev.orders_by_name(orders, exact=True).select(
        ev.name_key(F.col("name_key")).alias("key"), F.col("name_key").alias("spelling"), "src_id")
    same = F.when(F.col("spelling") == F.col("order_name"), F.col("src_id"))
    return used.join(spelt, "key", "left").groupBy("feed", "order_name").agg(
        F.first("uses").alias("uses"), F.min(same).alias("exact_id"), F.min("src_id").alias("default_id"))


def audit_order_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which order each name in the feeds reaches, exactly as written and by default."""
    configure(spark)
    land = Landing(spark, base_dir)
    return match_both_ways(names_in_use(land), current_sale_orders(land))


# -- deliveries ----------------------------------------------------------------------------

def truck_turnaround(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each accepted arrival, the completion log that finished it and the minutes in the yard."""
    configure(spark)
    land = Landing(spark, base_dir)
    arrivals = ev.validate_arrivals(land.events("arrival_events")).where(F.col("status") == ev.OK)
    logs = land.table("station_logs").where(F.col("op") == "insert")
    return match_completions(
        arrivals.select("seq", F.col("order_id").alias("order_name"), F.col("received_at").alias("at")),
        logs.select("seq", F.col("order_id").alias("order_name"), F.col("logged_at").alias("at"), "feed"))


def missed_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliveries of orders reported complete that no request or log marked, with the reason."""
    configure(spark)
    land = Landing(spark, base_dir)
    orders = current_rows(order_scan_checked(land), "sale_order").select("seq", "src_id", "name", "picking_id")
    by_name = ev.orders_by_name(orders)
    requests = notify_outcomes(land, orders)
    logs = ev.resolve_completion_logs(land.table("station_logs"), by_name)
    reported = requests.select("order_name").union(logs.select("order_id")).select(
        ev.name_key(F.col("order_name")).alias("name_key")).distinct()
    marked = requests.where(F.col("status") == ev.OK).select("picking_id").union(
        logs.where(F.col("status") == ev.OK).select("picking_id")).distinct()

    chosen = by_name.join(reported, "name_key", "left_semi").select("name_key", F.col("src_id").alias("chosen"))
    matched = orders.where(F.col("name") != "").withColumn("name_key", ev.name_key(F.col("name"))).join(chosen, "name_key")
    deliveries = F.try_variant_get(parse_record("rec"), "$.picking_ids", "array<bigint>")
    listed = land.table("order_records").select("seq", "rec").join(
        matched.select("seq", "src_id", "chosen"), "seq").select(
        "src_id", "chosen", F.explode(deliveries).alias("picking_id")).where(F.col("picking_id") != 0).distinct()
    states = latest_text(land.records("picking_records", dedupe=False), "state").select(
        F.col("id").alias("picking_id"), F.col("state").alias("delivery_state"))
    reason = F.when(F.col("chosen") < F.col("src_id"), "shared_name").otherwise("later_delivery")
    return listed.join(marked, "picking_id", "left_anti").join(states, "picking_id", "left").select(
        "src_id", "picking_id", reason.alias("reason"), "delivery_state")
