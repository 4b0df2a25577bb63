"""Run-by-run syncs: apply each export run to the keyed table in order.

Records are parsed once and staged partitioned by ``run_id``, so each run
reads only its own partition. Run r is merged at its own time (the latest
``exported_at`` of the run) into table version r; a committed version marks
the run finished, so a restarted job reads only the records of unfinished runs. Runs are few (one per export), so the run list and run times
are the only values brought to the driver.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.operators.constraints import with_rejections
from keelson.operators.costs import standard_prices
from keelson.operators.filters import internal_location_ids, text_field
from keelson.operators.normalize import lines_checked, orders_checked, quants_checked
from keelson.schemas import LINE_DATA, ORDER_DATA, STOCK_DATA
from keelson.session import configure, new_work_dir
from keelson.sinks.versioned import VersionedTable
from keelson.sinks.warehouse import Warehouse
from keelson.sources.landing import Landing


def run_times(land: Landing, table: str) -> list[tuple[int, object]]:
    """``(run_id, latest exported_at)`` of every run of a record table, in run order."""
    rows = land.table(table).groupBy("run_id").agg(
        F.unix_micros(F.max("exported_at")).alias("t"))
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    return sorted((r["run_id"], epoch + timedelta(microseconds=r["t"])) for r in rows.collect())


class RunSync:
    """Applies the export runs of one record table to a keyed table, unfinished runs only."""

    def __init__(self, land: Landing, warehouse: Warehouse, records: str, table: str):
        self.warehouse, self.name = warehouse, table
        self.table = warehouse.table(table)
        self.rejects = warehouse.log(f"{table}_run_rejects")
        done = set(self.table.versions())
        self.runs = [(run, time) for run, time in run_times(land, records) if run not in done]

    def pending(self, records: DataFrame) -> DataFrame:
        """The records of runs that aren't finished."""
        return records.where(F.col("run_id").isin([run for run, _ in self.runs]))

    def apply(self, checked: DataFrame, data: list[str], identity: str | None = None) -> VersionedTable:
        """Merge the checked rows run by run; records that the table can't take are logged.

        A run's version holds only the rows that the run writes, so runs don't rewrite the whole table.
        """
        if self.runs:
            staged = self.warehouse.stage(with_rejections(checked, self.name).drop("errors", "exported_at"),
                                          f"{self.name}_runs", "run_id")
        for run, time in self.runs:
            rows = staged.where(F.col("run_id") == run)
            if self.name == "sale_order":
                # Applied to the staged rows: before, Spark would parse each record once more for it.
                rows = rows.where(F.col("state") != "cancel")
            failing = rows.where(F.size("rejected_columns") > 0).dropDuplicates(["seq"])
            self.rejects.write(run, failing.select("seq", "src_id", F.col("rejected_columns").alias("columns")))
            self.table.merge_as_changes(rows.where(F.size("rejected_columns") == 0), "src_id", data, time, identity, version=run)
        return self.table


def sync_order_runs(land: Landing, warehouse: Warehouse, typed: DataFrame | None = None) -> VersionedTable:
    """Apply the order runs in order to ``sale_order`` (restartable).

    ``typed`` may pass the records as ``orders_checked`` gives them, for a job that needs them twice.
    """
    job = RunSync(land, warehouse, "order_records", "sale_order")
    orders = orders_checked(land.records("order_records", dedupe=False)) if typed is None else typed
    return job.apply(job.pending(orders), ORDER_DATA, "id")


def known_by_run(records: DataFrame, key: str, value: str) -> DataFrame:
    """``(key, since, until, value)``: the value of each key's highest-seq record, from run ``since`` to before ``until``.

    Records are reduced to one per key and run first, so a key has at most one row for each run.
    """
    newest = records.where(F.col(key).isNotNull()).groupBy(key, "run_id").agg(
        F.max("seq").alias("seq"), F.max_by(value, "seq").alias(value))
    runs = Window.partitionBy(key).orderBy("run_id")
    return newest.select(key, F.col("run_id").alias("since"), F.lead("run_id").over(runs).alias("until"),
                         F.max(F.struct("seq", value)).over(runs)[value].alias(value))


def sync_line_runs(land: Landing, warehouse: Warehouse, typed: DataFrame | None = None) -> VersionedTable:
    """Apply the line runs in order, with order state and product cost as of each run; ``typed`` as for orders."""
    job = RunSync(land, warehouse, "order_line_records", "sale_order_line")
    if not job.runs:
        return job.table
    states = land.records("order_records", dedupe=False).select(
        F.try_variant_get(F.col("v"), "$.id", "long").alias("gone"), "seq", "run_id",
        text_field(F.col("v"), "state").alias("state"))
    cancelled = warehouse.stage_small(known_by_run(states, "gone", "state").where(F.col("state") == "cancel").drop("state"),
                                      "cancelled_orders")
    prices = standard_prices(land.records("product_records", dedupe=False), keep=["run_id"])
    costs = warehouse.stage_small(known_by_run(prices, "id", "standard_price").groupBy(F.col("id").alias("priced")).agg(
        F.collect_list(F.struct("since", "until", "standard_price")).alias("prices")), "product_costs")

    lines = job.pending(lines_checked(land.records("order_line_records", dedupe=False)) if typed is None else typed)
    run = F.col("run_id")
    kept = lines.join(cancelled, (F.col("order_id") == F.col("gone")) & (run >= F.col("since"))
                      & (F.col("until").isNull() | (run < F.col("until"))), "left_anti")
    costed = kept.join(costs, F.col("product_id") == F.col("priced"), "left")
    then = F.filter("prices", lambda price: (price["since"] <= run) & (price["until"].isNull() | (run < price["until"])))
    return job.apply(costed.withColumn("cost", F.coalesce(F.get(then, F.lit(0))["standard_price"], F.lit(0.0))).drop(
        "priced", "prices"), LINE_DATA)


def sync_stock_runs(land: Landing, warehouse: Warehouse, typed: DataFrame | None = None) -> VersionedTable:
    """Apply the stock runs in order to ``inventory_stock``, replacing quantities; ``typed`` as for orders."""
    job = RunSync(land, warehouse, "quant_records", "inventory_stock")
    if not job.runs:
        return job.table
    internal = warehouse.stage_small(internal_location_ids(land.records("location_records", dedupe=False)).select(
        F.col("location_id").alias("inside")), "internal_locations")
    quants = job.pending(quants_checked(land.records("quant_records", dedupe=False)) if typed is None else typed)
    return job.apply(quants.join(internal, F.col("location_id") == F.col("inside"), "left_semi"), STOCK_DATA)


def _run(spark: SparkSession, base_dir: str, job, name: str) -> DataFrame:
    configure(spark)
    warehouse = Warehouse(spark, new_work_dir(spark, name))
    return job(Landing(spark, base_dir), warehouse).read()


def incremental_order_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """sale_order after applying export runs 1..n in order, identities kept."""
    return _run(spark, base_dir, sync_order_runs, "order-runs")


def incremental_line_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """sale_order_line after applying export runs in order, state and cost as of each run."""
    return _run(spark, base_dir, sync_line_runs, "line-runs")


def incremental_stock_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """inventory_stock after applying export runs in order."""
    return _run(spark, base_dir, sync_stock_runs, "stock-runs")
