"""Sync jobs: merge normalised records into the keyed tables.

A sync filters, normalises and checks one model's records, stages them once
(the JSON is parsed a single time), writes the rejected records beside the
tables, and merges the accepted ones into a new version of the target table.
``on_error="fail"`` writes nothing to a table when any record is rejected;
``"quarantine"`` leaves the rejected records out and lists them.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.constraints import check_constraints as constraint_rows
from keelson.operators.constraints import with_rejections
from keelson.operators.latest import latest_per_key
from keelson.operators.merge import merge_match as classify_keys
from keelson.operators.merge import now_utc, upsert
from keelson.plans.scans import (
    LINE_SCAN,
    ORDER_SCAN,
    QUANT_SCAN,
    active_lines_checked,
    first_rows,
    line_scan_checked,
    order_scan_checked,
    quant_scan_checked,
)
from keelson.schemas import INVENTORY_STOCK, LINE_DATA, ORDER_DATA, SALE_ORDER, SALE_ORDER_LINE
from keelson.schemas import STOCK_DATA
from keelson.session import configure, new_work_dir
from keelson.sinks.warehouse import Warehouse
from keelson.sources.landing import Landing

# Fixed run time of the registered reports, so their output is repeatable.
REPORT_RUN_TIME = datetime(2025, 1, 1, tzinfo=timezone.utc)

# Runs up to this one form the first sync of the two-sync reports.
FIRST_SYNC_LAST_RUN = 4


@dataclass(frozen=True)
class TableSpec:
    table: str
    scan: object
    columns: list[str]
    data: list[str]
    schema: object
    identity: str | None


ORDERS = TableSpec("sale_order", order_scan_checked, ORDER_SCAN, ORDER_DATA, SALE_ORDER, "id")
LINES = TableSpec("sale_order_line", line_scan_checked, LINE_SCAN, LINE_DATA, SALE_ORDER_LINE, None)
STOCK = TableSpec("inventory_stock", quant_scan_checked, QUANT_SCAN, STOCK_DATA,
                  INVENTORY_STOCK, None)
SPECS = {s.table: s for s in (ORDERS, LINES, STOCK)}


def checked_rows(land: Landing, spec: TableSpec, domain: list | None = None, limit: int = 0) -> DataFrame:
    """Scan rows with ``rejected_columns`` (parse errors and constraint violations).

    A caller's ``domain`` replaces the model's default filter (``[]`` takes every
    record); ``limit`` keeps the first rows by id, 0 keeps all.
    """
    checked = first_rows(spec.scan(land, domain), limit)
    keep = [c for c in spec.columns + ["run_id", "exported_at", "errors"] if c in checked.columns]
    return with_rejections(checked.select(*keep), spec.table).drop("errors")


def accepted(rows: DataFrame) -> DataFrame:
    return rows.where(F.size("rejected_columns") == 0)


def rejected(rows: DataFrame) -> DataFrame:
    return rows.where(F.size("rejected_columns") > 0)


def current_rows(checked: DataFrame, table: str) -> DataFrame:
    """One row per ``src_id``, with its ``seq``: what a quarantining sync of the checked rows stores."""
    kept = accepted(with_rejections(checked, table)).drop("errors", "rejected_columns", "run_id", "exported_at")
    return latest_per_key(kept, "src_id")


class RejectedRecords(RuntimeError):
    """Raised by a sync with ``on_error="fail"`` when any record is rejected."""


def sync_table(
    land: Landing,
    warehouse: Warehouse,
    spec: TableSpec,
    run_ts: datetime | None = None,
    on_error: str = "fail",
    domain: list | None = None,
    limit: int = 0,
) -> DataFrame:
    """Sync one table; returns its ``(table, fetched, upserted, rejected)`` row.

    ``domain`` and ``limit`` choose the records, as in :func:`checked_rows`. The default
    filter passes over orders cancelled since the last sync; an empty domain updates them.
    """
    run_ts = run_ts or now_utc()
    target = warehouse.table(spec.table)
    target.ensure(spec.schema)
    staged = warehouse.stage(checked_rows(land, spec, domain, limit), spec.table)
    bad = rejected(staged)
    if on_error == "fail" and not bad.isEmpty():
        raise RejectedRecords(f"{spec.table}: records fail parsing or constraints")
    warehouse.table(f"{spec.table}_rejects").write(
        bad.select("seq", "src_id", F.col("rejected_columns").alias("columns")))
    source = accepted(staged)
    if not source.isEmpty():
        target.merge(source, "src_id", spec.data, run_ts, spec.identity)
    return staged.agg(
        F.count(F.lit(1)).alias("fetched"),
        F.count(F.when(F.size("rejected_columns") == 0, 1)).alias("upserted"),
        F.count(F.when(F.size("rejected_columns") > 0, 1)).alias("rejected"),
    ).select(F.lit(spec.table).alias("table"), "fetched", "upserted", "rejected")


def run_sync_orders(land: Landing, warehouse: Warehouse, run_ts=None, on_error="fail",
                    order_domain: list | None = None, line_domain: list | None = None,
                    limit: int = 0) -> DataFrame:
    """Orders, then lines; each table commits on its own (no atomicity across them)."""
    orders = sync_table(land, warehouse, ORDERS, run_ts, on_error, order_domain, limit)
    lines = sync_table(land, warehouse, LINES, run_ts, on_error, line_domain, limit)
    return orders.unionByName(lines)


def run_sync_inventory(land: Landing, warehouse: Warehouse, run_ts=None,
                       on_error="fail", domain: list | None = None, limit: int = 0) -> DataFrame:
    return sync_table(land, warehouse, STOCK, run_ts, on_error, domain, limit)


def _warehouse(spark: SparkSession, name: str) -> Warehouse:
    return Warehouse(spark, new_work_dir(spark, name))


def sync_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full order sync of a landed export (quarantining bad records); counts per table."""
    configure(spark)
    land = Landing(spark, base_dir)
    return run_sync_orders(land, _warehouse(spark, "sync-orders"), REPORT_RUN_TIME, "quarantine")


def sync_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full stock sync of a landed export (quarantining bad records); counts."""
    configure(spark)
    land = Landing(spark, base_dir)
    return run_sync_inventory(land, _warehouse(spark, "sync-inventory"), REPORT_RUN_TIME,
                              "quarantine")


def synced_table(spark: SparkSession, base_dir: str, spec: TableSpec,
                 run_ts: datetime = REPORT_RUN_TIME) -> DataFrame:
    """The table a quarantining sync writes into an empty warehouse, read back."""
    configure(spark)
    warehouse = _warehouse(spark, spec.table)
    sync_table(Landing(spark, base_dir), warehouse, spec, run_ts, "quarantine")
    return warehouse.table(spec.table).read()


def upsert_sale_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """sale_order after merging every qualifying order record into an empty table."""
    return synced_table(spark, base_dir, ORDERS)


def upsert_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """sale_order_line after merging every qualifying, costed line record."""
    return synced_table(spark, base_dir, LINES)


def upsert_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """inventory_stock after merging every qualifying internal quant record."""
    return synced_table(spark, base_dir, STOCK)


def ensure_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns and row counts of all stored tables, of which only sale_order existed before."""
    configure(spark)
    warehouse = _warehouse(spark, "ensure-tables")
    sync_table(Landing(spark, base_dir), warehouse, ORDERS, REPORT_RUN_TIME, "quarantine")
    warehouse.ensure_tables()
    warehouse.ensure_tables()
    return warehouse.describe()


def resync_cancelled_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """sale_order after a default sync and a second one that takes cancelled orders too."""
    configure(spark)
    land, warehouse = Landing(spark, base_dir), _warehouse(spark, "resync")
    sync_table(land, warehouse, ORDERS, REPORT_RUN_TIME, "quarantine")
    sync_table(land, warehouse, ORDERS, REPORT_RUN_TIME + timedelta(days=1), "quarantine", domain=[])
    return warehouse.read("sale_order")


# -- checks and two-sync reports ---------------------------------------------

def check_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every width and 32-bit range violation of the three synced tables."""
    configure(spark)
    land = Landing(spark, base_dir)
    parts = []
    for spec in SPECS.values():
        # No rule looks at a line's cost.
        scanned = active_lines_checked(land) if spec is LINES else spec.scan(land)
        rows = scanned.where(F.size("errors") == 0)
        parts.append(constraint_rows(rows, spec.table))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def quarantine_invalid_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-cancelled order records a sync must reject, with the failing columns."""
    configure(spark)
    rows = checked_rows(Landing(spark, base_dir), ORDERS)
    return rejected(rows).select("seq", "src_id", F.col("rejected_columns").alias("columns"))


def _qualifying(spark: SparkSession, base_dir: str, spec: TableSpec) -> DataFrame:
    configure(spark)
    return accepted(checked_rows(Landing(spark, base_dir), spec))


def _first(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("run_id") <= FIRST_SYNC_LAST_RUN)


def _second(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("run_id") > FIRST_SYNC_LAST_RUN)


def merge_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys of a second order sync (runs 5-8) against a table holding runs 1-4."""
    rows = _qualifying(spark, base_dir, ORDERS)
    return classify_keys(_first(rows), _second(rows), "src_id")


def sync_run_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per table, keys inserted, updated and retained by a second sync, and records upserted."""
    parts = []
    for spec in SPECS.values():
        rows = _qualifying(spark, base_dir, spec)
        actions = classify_keys(_first(rows), _second(rows), "src_id")
        counts = actions.agg(
            *[F.count(F.when(F.col("action") == a, 1)).alias(a)
              for a in ("inserted", "updated", "retained")])
        upserted = _second(rows).agg(F.count(F.lit(1)).alias("upserted"))
        parts.append(counts.selectExpr(
            f"'{spec.table}' AS table_name",
            "stack(3, 'inserted', inserted, 'updated', updated, 'retained', retained) AS (action, n)",
        ))
        parts.append(upserted.select(F.lit(spec.table).alias("table_name"),
                                     F.lit("upserted").alias("action"),
                                     F.col("upserted").alias("n")))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def assign_identity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order ids: keys of runs 1-4 numbered first, keys new in runs 5-8 after them."""
    from keelson.operators.identity import assign_identity as number

    rows = _qualifying(spark, base_dir, ORDERS)
    existing = _first(rows).select("src_id").distinct()
    new = _second(rows).select("src_id").distinct().join(existing, "src_id", "left_anti")
    old_ids = number(existing, "src_id", 0).withColumn("is_new", F.lit(False))
    start = existing.count()
    new_ids = number(new, "src_id", start).withColumn("is_new", F.lit(True))
    return old_ids.unionByName(new_ids).select("src_id", "id", "is_new")


def stamp_audit_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """synced_at after two stock merges: runs 1-4 at mid-2024, runs 5-8 at the new year."""
    rows = _qualifying(spark, base_dir, STOCK)
    first_ts = datetime(2024, 7, 1, tzinfo=timezone.utc)
    table = upsert(None, _first(rows), "src_id", STOCK.data, first_ts)
    table = upsert(table, _second(rows), "src_id", STOCK.data, REPORT_RUN_TIME)
    return table.select("src_id", "synced_at")


def stale_winners(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose last-landed record carries an older write date than another version."""
    rows = _qualifying(spark, base_dir, ORDERS)
    per_key = rows.groupBy("src_id").agg(
        F.max_by("src_write_date", "seq").alias("winner_write_date"),
        F.max("src_write_date").alias("newest_write_date"),
    )
    return per_key.where(F.col("winner_write_date") < F.col("newest_write_date"))
