"""Record-level reports: normalised views, field reads, filters, costs and profiles.

Each function takes a session and a landed export folder and returns a
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions import (
    as_text,
    date_value,
    field,
    first_related_id as first_id,
    is_falsy,
    number_error,
    number_value,
    related_count,
    relation_id,
    relation_label,
    split_display,
)
from keelson.operators import costs
from keelson.operators import filters as flt
from keelson.operators import profile as prof
from keelson.operators.domain import apply_domain
from keelson.operators.identity import ordered_positions
from keelson.operators.latest import latest_per_key, latest_with_versions
from keelson.operators.normalize import (
    normalize_order_lines as norm_lines,
    normalize_orders as norm_orders,
    normalize_stock_quants as norm_quants,
)
from keelson.plans.scans import ORDER_SCAN, QUANT_SCAN, scan_sale_orders, scan_stock_quants
from keelson.session import configure
from keelson.sources.landing import MODELS, Landing


def _land(spark: SparkSession, base_dir: str) -> Landing:
    configure(spark)
    return Landing(spark, base_dir)


# -- normalised views ---------------------------------------------------------------

def normalize_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order record as a typed row (records that do not parse are left out)."""
    return norm_orders(_land(spark, base_dir).records("order_records", dedupe=False)).select(*ORDER_SCAN)


def normalize_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line record as a typed row, product label split into code and name."""
    rows = norm_lines(_land(spark, base_dir).records("order_line_records", dedupe=False))
    return rows.drop("run_id", "exported_at")


def normalize_stock_quants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every quant record as a typed row; only the product label is split."""
    return norm_quants(_land(spark, base_dir).records("quant_records", dedupe=False)).select(*QUANT_SCAN)


# -- field reads ------------------------------------------------------------------------

def unpack_many2one(spark: SparkSession, base_dir: str) -> DataFrame:
    """partner_id of every order record split into id and label ((0, '') when empty)."""
    rec = _land(spark, base_dir).records("order_records")
    partner = field(F.col("v"), "partner_id")
    return rec.select("seq", relation_id(partner).alias("partner_id"),
                      relation_label(partner).alias("partner_name"))


def first_related_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """First delivery id of every order record (list order), and the list length."""
    rec = _land(spark, base_dir).records("order_records")
    pickings = field(F.col("v"), "picking_ids")
    return rec.select("seq", first_id(pickings).alias("picking_id"),
                      related_count(pickings).alias("n_related"))


def coalesce_falsy(spark: SparkSession, base_dir: str) -> DataFrame:
    """amount_tax of every order record read as a number; junk flagged, never 0."""
    rec = _land(spark, base_dir).records("order_records")
    tax = field(F.col("v"), "amount_tax")
    return rec.select("seq", number_value(tax).alias("amount_tax"),
                      number_error(tax).alias("error"))


def split_product_display(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct product label of lines and quants split into code and name."""
    land = _land(spark, base_dir)
    labels = None
    for name in ("order_line_records", "quant_records"):
        rec = land.records(name, dedupe=False)
        part = rec.select(relation_label(field(F.col("v"), "product_id")).alias("label"))
        labels = part if labels is None else labels.unionByName(part)
    labels = labels.distinct()
    code, name = split_display(F.col("label"))
    return labels.select("label", code.alias("code"), name.alias("name"))


def parse_order_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """date_order of every order record parsed, with a validity flag."""
    rec = _land(spark, base_dir).records("order_records")
    parsed = date_value(field(F.col("v"), "date_order"))
    return rec.select("seq", parsed.alias("date_order"), parsed.isNotNull().alias("valid"))


# -- filters ----------------------------------------------------------------------------

def _id(v: str = "v"):
    return F.try_variant_get(F.col(v), "$.id", "long")


def filter_active_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order records not cancelled (each version on its own)."""
    rec = _land(spark, base_dir).records("order_records")
    return flt.filter_active_orders(rec).select("seq", _id().alias("src_id"))


def filter_active_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line records whose order's latest state is not 'cancel'."""
    land = _land(spark, base_dir)
    kept = flt.filter_active_lines(land.records("order_line_records"),
                                   land.records("order_records", dedupe=False))
    return kept.select("seq", _id().alias("src_id"),
                       relation_id(field(F.col("v"), "order_id")).alias("order_id"))


def filter_internal_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quant records in a location whose latest usage is 'internal'."""
    land = _land(spark, base_dir)
    kept = flt.filter_internal_stock(land.records("quant_records"),
                                     land.records("location_records", dedupe=False))
    return kept.select("seq", _id().alias("src_id"),
                       relation_id(field(F.col("v"), "location_id")).alias("location_id"))


def filter_by_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quants with negative quantity outside internal locations, by a caller's domain."""
    land = _land(spark, base_dir)
    locations = land.records("location_records", dedupe=False)
    domain = [("quantity", "<", 0), ("location_id.usage", "!=", "internal")]
    kept = apply_domain(land.records("quant_records"), domain,
                        lambda df: flt.filter_internal_stock(df, locations),
                        {"location_id": locations})
    return kept.select("seq", _id().alias("src_id"))


def scan_records(records: DataFrame, fields: list[str], default, domain=None, limit: int = 0,
                 related: dict[str, DataFrame] | None = None) -> DataFrame:
    """Read a model: domain filter, field list and limit (0 means none), by id order.

    ``default`` is the model's default filter, used when ``domain`` is None;
    ``related`` holds the records that dotted fields refer to.
    """
    kept = apply_domain(records, domain, default, related)
    if limit:
        kept = kept.orderBy(_id(), "seq").limit(limit)
    cols = []
    for name in fields:
        if name == "id":
            cols.append(_id().alias("id"))
        else:
            x = field(F.col("v"), name)
            cols.append(F.when(F.startswith(F.to_json(x), F.lit('"')),
                               F.try_variant_get(x, "$", "string")).alias(name))
    return kept.select("seq", *cols)


def scan_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confirmed orders ('sale') read with fields id, name and state, no limit."""
    rec = _land(spark, base_dir).records("order_records")
    return scan_records(rec, ["id", "name", "state"], flt.filter_active_orders,
                        [("state", "=", "sale")])


def limit_records(spark: SparkSession, base_dir: str, limit: int = 100) -> DataFrame:
    """The first ``limit`` internal stock rows in source id order, with their rank.

    A top-k (each task keeps its best ``limit`` rows) and a rank over at most
    ``limit`` rows; ``limit = 0`` ranks every row with the parallel ranking.
    """
    rows = scan_stock_quants(spark, base_dir).select("seq", "src_id")
    if limit == 0:
        return ordered_positions(rows, ["src_id", "seq"], "rank")
    top = rows.orderBy("src_id", "seq").limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy("src_id", "seq")).cast("long"))


def sort_by_source_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position of every scanned order record in (src_id, seq) order, dense from 1."""
    rows = scan_sale_orders(spark, base_dir).select("seq", "src_id")
    return ordered_positions(rows, ["src_id", "seq"], "position")


# -- versions, costs and products ---------------------------------------------------------

def last_write_wins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per line id, the last-landed record's seq and write date, and its version count."""
    rec = _land(spark, base_dir).records("order_line_records")
    rows = rec.select(_id().alias("src_id"), "seq",
                      as_text(field(F.col("v"), "write_date")).alias("write_date"))
    return latest_with_versions(rows, "src_id").select("src_id", "seq", "write_date", "versions")


def build_cost_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """One unit cost per product from its latest product record."""
    return costs.build_cost_map(_land(spark, base_dir).records("product_records", dedupe=False))


def enrich_line_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every normalised line record with its product's unit cost (0.0 when unknown)."""
    land = _land(spark, base_dir)
    lines = norm_lines(land.records("order_line_records", dedupe=False)).select("seq", "product_id")
    cost_map = costs.build_cost_map(land.records("product_records", dedupe=False))
    return costs.enrich_line_cost(lines, cost_map).select("seq", "product_id", "cost")


def _active_product_ids(land: Landing) -> DataFrame:
    lines = flt.filter_active_lines(land.records("order_line_records", dedupe=False),
                                    land.records("order_records", dedupe=False))
    return costs.distinct_product_ids(lines)


def distinct_product_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct products referenced by lines of non-cancelled orders."""
    return _active_product_ids(_land(spark, base_dir))


def read_by_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """All product records (id, standard price) of the products active lines refer to."""
    land = _land(spark, base_dir)
    return costs.read_by_ids(land.records("product_records"), _active_product_ids(land))


# -- orphans ----------------------------------------------------------------------------------

def orphan_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current lines whose order id has no order record at all."""
    land = _land(spark, base_dir)
    rec = land.records("order_line_records", dedupe=False)
    order = field(F.col("v"), "order_id")
    lines = latest_per_key(rec.select(_id().alias("src_id"), "seq",
                                      relation_id(order).alias("order_id"),
                                      relation_label(order).alias("order_name")), "src_id")
    known = land.records("order_records", dedupe=False).select(_id().alias("order_id")).distinct()
    return lines.join(known, "order_id", "left_anti").select("src_id", "order_id", "order_name")


def orphan_stock_quants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current quants with no location, or a location id that has no location record."""
    land = _land(spark, base_dir)
    rec = land.records("quant_records", dedupe=False)
    location = field(F.col("v"), "location_id")
    quants = latest_per_key(rec.select(_id().alias("src_id"), "seq",
                                       relation_id(location).alias("location_id"),
                                       relation_label(location).alias("location_name"),
                                       ), "src_id")
    known = land.records("location_records", dedupe=False).select(
        _id().alias("location_id")).distinct()
    unknown = quants.join(known, "location_id", "left_anti")
    return unknown.select("src_id", "location_id", "location_name")


# -- profiles and samples --------------------------------------------------------------------

def _all_fields(land: Landing, with_text: bool) -> DataFrame:
    out = None
    for table in MODELS:
        part = prof.record_fields(land.records(table), table, with_text)
        out = part if out is None else out.unionByName(part)
    return out


def profile_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model and field: records carrying the field and the JSON kinds of its values."""
    return prof.profile(_all_fields(_land(spark, base_dir), False))


def profile_models_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model and field: exact record count and an approximate distinct-value count."""
    return prof.profile_approx(_all_fields(_land(spark, base_dir), True))


def sample_per_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two landed records of every model (lowest id, then seq), as JSON text."""
    land = _land(spark, base_dir)
    out = None
    for table in MODELS:
        part = prof.sample_records(land.records(table), table)
        out = part if out is None else out.unionByName(part)
    return out
