"""Model scans with their default filters, and the current order lines.

A scan returns one row per record version that passes the model's default
filter, normalised to typed columns. The ``*_checked`` forms also keep
records that fail to parse, with their ``errors``, for syncs that quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.costs import build_cost_map, enrich_line_cost
from keelson.operators.domain import apply_domain
from keelson.operators.filters import (
    cancelled_order_ids,
    filter_active_lines,
    filter_active_orders,
    internal_location_ids,
)
from keelson.operators.latest import latest_per_key
from keelson.operators.normalize import (
    fail_on_errors,
    lines_checked,
    one_per_record,
    orders_checked,
    parsed_only,
    quants_checked,
)
from keelson.session import configure
from keelson.sources.landing import Landing

ORDER_SCAN = ["seq", "src_id", "name", "partner_id", "partner_name", "state", "date_order",
              "picking_id", "amount_untaxed", "amount_tax", "amount_total", "src_write_date"]
LINE_SCAN = ["seq", "src_id", "order_id", "order_name", "product_id", "product_name",
             "product_code", "qty", "price_unit", "price_subtotal", "src_write_date", "cost"]
QUANT_SCAN = ["seq", "src_id", "product_id", "product_name", "product_code", "location_id",
              "location_name", "quantity", "reserved_quantity", "src_write_date"]


def order_scan_checked(land: Landing, domain: list | None = None,
                       related: dict[str, DataFrame] | None = None) -> DataFrame:
    """Non-cancelled order records (or those of a caller's domain), normalised, with parse errors."""
    if domain is not None:
        kept = apply_domain(land.records("order_records"), domain, filter_active_orders, related)
        return orders_checked(kept)
    orders = one_per_record(orders_checked(land.records("order_records", dedupe=False)))
    return orders.where(F.col("state") != "cancel")


def active_lines_checked(land: Landing) -> DataFrame:
    """Line records of non-cancelled orders, normalised, without their cost, with parse errors."""
    lines = one_per_record(lines_checked(land.records("order_line_records", dedupe=False)))
    cancelled = cancelled_order_ids(land.records("order_records", dedupe=False)).withColumnRenamed("order_id", "gone")
    return lines.join(cancelled, lines["order_id"] == cancelled["gone"], "left_anti")


def line_scan_checked(land: Landing, domain: list | None = None) -> DataFrame:
    """Line records of non-cancelled orders (or those of a caller's domain), normalised and costed, with parse errors."""
    costs = build_cost_map(land.records("product_records", dedupe=False))
    if domain is not None:
        related = {"order_id": land.records("order_records", dedupe=False),
                   "product_id": land.records("product_records", dedupe=False)}
        kept = apply_domain(land.records("order_line_records"), domain, related=related)
        return enrich_line_cost(lines_checked(kept), costs)
    return enrich_line_cost(active_lines_checked(land), costs)


def quant_scan_checked(land: Landing, domain: list | None = None) -> DataFrame:
    """Quant records in internal locations (or those of a caller's domain), normalised, with parse errors."""
    if domain is not None:
        related = {"location_id": land.records("location_records", dedupe=False),
                   "product_id": land.records("product_records", dedupe=False)}
        return quants_checked(apply_domain(land.records("quant_records"), domain, related=related))
    quants = one_per_record(quants_checked(land.records("quant_records", dedupe=False)))
    internal = internal_location_ids(land.records("location_records", dedupe=False)).withColumnRenamed(
        "location_id", "inside")
    return quants.join(internal, quants["location_id"] == internal["inside"], "left_semi")


def first_rows(rows: DataFrame, limit: int) -> DataFrame:
    """The first ``limit`` rows by id; all rows when it is 0."""
    return rows.orderBy("src_id", "seq").limit(limit) if limit else rows


def scan_sale_orders(spark: SparkSession, base_dir: str, domain: list | None = None,
                     limit: int = 0) -> DataFrame:
    """Order records that are not cancelled, as typed order rows (one per version).

    A caller's ``domain`` replaces that filter; ``limit`` keeps the first rows by id.
    """
    configure(spark)
    return first_rows(parsed_only(order_scan_checked(Landing(spark, base_dir), domain)).select(*ORDER_SCAN), limit)


def scan_order_lines(spark: SparkSession, base_dir: str, domain: list | None = None,
                     limit: int = 0) -> DataFrame:
    """Line records of non-cancelled orders, typed and with the product's unit cost.

    A caller's ``domain`` replaces that filter; ``limit`` keeps the first rows by id.
    """
    configure(spark)
    return first_rows(parsed_only(line_scan_checked(Landing(spark, base_dir), domain)).select(*LINE_SCAN), limit)


def scan_stock_quants(spark: SparkSession, base_dir: str, domain: list | None = None,
                      limit: int = 0) -> DataFrame:
    """Quant records in internal locations, as typed stock rows (one per version).

    A caller's ``domain`` replaces that filter; ``limit`` keeps the first rows by id.
    """
    configure(spark)
    return first_rows(parsed_only(quant_scan_checked(Landing(spark, base_dir), domain)).select(*QUANT_SCAN), limit)


def current_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current lines of all non-cancelled orders, with product code and unit cost.

    Lines of cancelled orders are dropped, the last-landed record of each line
    wins, and the product's current unit cost is attached. A winning record
    with a value that will not parse fails the query rather than vanish.
    Copies of one landing collapse in the per-line aggregate, so no separate
    de-duplication shuffle is needed.
    """
    configure(spark)
    land = Landing(spark, base_dir)
    lines = filter_active_lines(land.records("order_line_records", dedupe=False),
                                land.records("order_records", dedupe=False))
    winners = latest_per_key(lines_checked(lines).drop("run_id", "exported_at"), "src_id")
    typed = fail_on_errors(winners, "order line")
    costs = build_cost_map(land.records("product_records", dedupe=False))
    return enrich_line_cost(typed, costs).select(
        "src_id", "order_id", "order_name", "product_id", "product_name", "product_code",
        "qty", "price_unit", "cost", "price_subtotal", "src_write_date",
    )
