"""Unit costs as of each export run, and margins at the price known when a line first landed."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import parse_record
from keelson.operators.costs import standard_prices
from keelson.operators.latest import latest_per_key
from keelson.operators.normalize import one_per_record
from keelson.plans.scans import active_lines_checked, order_scan_checked
from keelson.plans.sync import current_rows
from keelson.session import configure, new_work_dir
from keelson.sinks.batchlog import BatchLog
from keelson.sinks.warehouse import Warehouse
from keelson.sources.landing import Landing

# The export runs of a landing folder, in time order.
EXPORT_RUNS = range(1, 9)


def sync_cost_runs(land: Landing, warehouse: Warehouse, runs: Iterable[int] = EXPORT_RUNS) -> BatchLog:
    """Append every product's cost as of each run to ``product_cost_history``; returns that log.

    A run starts from the rows of the run before it, so a product that it doesn't export keeps
    its cost, and rows of earlier runs never change. Finished runs are skipped. Records
    whose id or price can't be read are listed in ``product_cost_rejects``.
    """
    history, rejects = warehouse.log("product_cost_history"), warehouse.log("product_cost_rejects")
    runs = sorted(runs)
    todo = [run for run in runs if not history.is_committed(run)]
    if not todo:
        return history
    records = land.records("product_records", dedupe=False).where(F.col("run_id").isin(todo))
    prices = warehouse.stage(one_per_record(standard_prices(records, keep=["run_id"])), "product_costs", "run_id")
    usable = F.col("id").isNotNull() & F.col("standard_price").isNotNull()
    for run in todo:
        landed = prices.where(F.col("run_id") == run)
        rejects.write(run, landed.where(~usable).select("seq", F.col("id").alias("src_id"), F.array_compact(F.array(
            *[F.when(F.col(name).isNull(), F.lit(name)) for name in ("id", "standard_price")])).alias("columns")))
        known = landed.where(usable).select(F.col("id").alias("product_id"), F.col("standard_price").alias("cost"),
                                            F.lit(run).alias("priced_run"), F.col("seq").alias("priced_seq"))
        before = [earlier for earlier in runs if earlier < run]
        if before:
            known = known.union(history.read(only=before[-1]).select(*known.columns))
        history.write(run, latest_per_key(known, "product_id", "priced_seq").withColumn("run_id", F.lit(run)))
    return history


def first_runs(land: Landing) -> DataFrame:
    """The first run that exported each order line: ``(src_id, first_run)``."""
    line_id = F.try_variant_get(parse_record("rec"), "$.id", "long")
    return land.table("order_line_records").select(line_id.alias("src_id"), "run_id").groupBy("src_id").agg(
        F.min("run_id").alias("first_run"))


def cost_when_landed(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``unit_cost`` to lines with ``product_id`` and ``first_run``.

    That is the product's cost at the line's first run, or at the first later run that
    has one; 0.0 if there is none. The history has a row for every run from a product's first
    priced one on, so this is an equality join.
    """
    priced = history.groupBy("product_id").agg(F.min("run_id").alias("priced_from"))
    at = lines.join(priced, "product_id", "left").withColumn("run_id", F.greatest("first_run", "priced_from"))
    costs = history.select("product_id", "run_id", F.col("cost").alias("_cost"))
    return at.join(costs, ["product_id", "run_id"], "left").withColumn(
        "unit_cost", F.coalesce("_cost", F.lit(0.0))).drop("priced_from", "run_id", "_cost")


def lines_of_orders(land: Landing, states: list[str]) -> DataFrame:
    """Current lines of current orders in the given states, with ``date_order``."""
    orders = current_rows(order_scan_checked(land), "sale_order").where(F.col("state").isin(states))
    lines = current_rows(active_lines_checked(land), "sale_order_line")
    return lines.join(orders.select(F.col("src_id").alias("order_id"), "date_order"), "order_id")


def margins(lines: DataFrame) -> DataFrame:
    """Revenue, cost and margin per product and order month of lines with ``unit_cost``."""
    revenue, cost = F.sum("price_subtotal"), F.sum(F.col("qty") * F.col("unit_cost"))
    return lines.groupBy("product_id", F.date_format("date_order", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), revenue.alias("revenue"), cost.alias("cost"),
        (revenue - cost).alias("margin"), F.count(F.when(F.col("unit_cost") == 0, 1)).alias("uncosted"))


def _cost_history(land: Landing) -> DataFrame:
    return sync_cost_runs(land, Warehouse(land.spark, new_work_dir(land.spark, "costs"))).read()


def sync_line_cost_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cost of every product as of each export run, and the run that set it."""
    configure(spark)
    return _cost_history(Landing(spark, base_dir)).select("run_id", "product_id", "cost", "priced_run")


def product_margin_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Margins per product and month, at costs that later price changes leave alone."""
    configure(spark)
    land = Landing(spark, base_dir)
    lines = lines_of_orders(land, ["sale", "done"]).join(first_runs(land), "src_id")
    return margins(cost_when_landed(lines, _cost_history(land)))
