"""Normalisation of raw ERP records into typed rows.

Each ``*_checked`` function returns every record with its typed columns and
``errors``, the names of the columns whose truthy value would not parse.
The plain functions keep only records that parsed; a sync that quarantines
uses the checked form. All work is one projection of built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.values import (
    as_text,
    date_value,
    fields_of,
    first_related_id,
    number_value,
    relation_id,
    relation_label,
    split_display,
    with_fields,
)

ORDER_COLUMNS = [
    "src_id", "name", "partner_id", "partner_name", "state", "date_order",
    "picking_id", "amount_untaxed", "amount_tax", "amount_total", "src_write_date",
]
LINE_COLUMNS = [
    "src_id", "order_id", "order_name", "product_id", "product_name",
    "product_code", "qty", "price_unit", "price_subtotal", "src_write_date",
]
QUANT_COLUMNS = [
    "src_id", "product_id", "product_name", "product_code", "location_id",
    "location_name", "quantity", "reserved_quantity", "src_write_date",
]

# Landing columns carried along when present, for run-by-run processing.
PASSTHROUGH = ["run_id", "exported_at"]


def _with_errors(typed: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``errors``: those of the columns that are null.

    The readers give null only for a truthy value that doesn't parse, or an order date that is missing
    or malformed. The finished columns are tested, so that no value is read a second time for this.
    """
    return typed.withColumn("errors", F.array_compact(F.array(*[F.when(F.col(name).isNull(), F.lit(name)) for name in columns])))


def _passthrough(df: DataFrame) -> list[Column]:
    return [F.col(c) for c in PASSTHROUGH if c in df.columns]


def _id_column(v: Column) -> Column:
    return F.try_variant_get(v, "$.id", "long")


def _prepare(records: DataFrame, names: list[str], labels: dict[str, str], v: str) -> DataFrame:
    """Fields (and relation labels to split) projected once, before the typed select."""
    staged = with_fields(records, names, v)
    if not labels:
        return staged
    return staged.select("*", *[relation_label(*fields_of(src)).alias(alias)
                                for alias, src in labels.items()])


def _drop_staging(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(("_x_", "_j_", "_label_"))])


def orders_checked(records: DataFrame, v: str = "v") -> DataFrame:
    """Typed ``sale.order`` rows with parse errors listed per record."""
    amount_names = ["amount_untaxed", "amount_tax", "amount_total"]
    names = ["name", "partner_id", "state", "date_order", "picking_ids", "write_date",
             *amount_names]
    staged = _prepare(records, names, {}, v)
    r = F.col(v)
    partner = fields_of("partner_id")
    pickings = fields_of("picking_ids")
    date = fields_of("date_order")
    typed = staged.select(
        "seq",
        *_passthrough(records),
        _id_column(r).alias("src_id"),
        as_text(*fields_of("name")).alias("name"),
        relation_id(*partner).alias("partner_id"),
        relation_label(*partner).alias("partner_name"),
        as_text(*fields_of("state")).alias("state"),
        date_value(*date).alias("date_order"),
        first_related_id(*pickings).alias("picking_id"),
        *[number_value(*fields_of(c)).alias(c) for c in amount_names],
        as_text(*fields_of("write_date")).alias("src_write_date"),
    )
    return _with_errors(typed, ["src_id", "partner_id", "picking_id", "date_order", *amount_names])


def lines_checked(records: DataFrame, v: str = "v") -> DataFrame:
    """Typed ``sale.order.line`` rows with parse errors listed per record."""
    numbers = {"qty": "product_uom_qty", "price_unit": "price_unit",
               "price_subtotal": "price_subtotal"}
    names = ["order_id", "product_id", "write_date", *numbers.values()]
    staged = _prepare(records, names, {"_label_product": "product_id"}, v)
    r = F.col(v)
    order = fields_of("order_id")
    product = fields_of("product_id")
    code, name = split_display(F.col("_label_product"))
    typed = staged.select(
        "seq",
        *_passthrough(records),
        _id_column(r).alias("src_id"),
        relation_id(*order).alias("order_id"),
        relation_label(*order).alias("order_name"),
        relation_id(*product).alias("product_id"),
        name.alias("product_name"),
        code.alias("product_code"),
        *[number_value(*fields_of(src)).alias(c) for c, src in numbers.items()],
        as_text(*fields_of("write_date")).alias("src_write_date"),
    )
    return _with_errors(typed, ["src_id", "order_id", "product_id", *numbers])


def quants_checked(records: DataFrame, v: str = "v") -> DataFrame:
    """Typed ``stock.quant`` rows with parse errors listed per record."""
    number_names = ["quantity", "reserved_quantity"]
    names = ["product_id", "location_id", "write_date", *number_names]
    staged = _prepare(records, names, {"_label_product": "product_id"}, v)
    r = F.col(v)
    product = fields_of("product_id")
    location = fields_of("location_id")
    code, name = split_display(F.col("_label_product"))
    typed = staged.select(
        "seq",
        *_passthrough(records),
        _id_column(r).alias("src_id"),
        relation_id(*product).alias("product_id"),
        name.alias("product_name"),
        code.alias("product_code"),
        relation_id(*location).alias("location_id"),
        relation_label(*location).alias("location_name"),
        *[number_value(*fields_of(c)).alias(c) for c in number_names],
        as_text(*fields_of("write_date")).alias("src_write_date"),
    )
    return _with_errors(typed, ["src_id", "product_id", "location_id", *number_names])


def one_per_record(checked: DataFrame) -> DataFrame:
    """One typed row per landed record; copies share their ``seq``.

    Only typed columns are shuffled, never the record text. Filters on typed
    columns belong after this step: they can't be pushed below it, where each
    would repeat the parsing.
    """
    return checked.dropDuplicates(["seq"])


def parsed_only(checked: DataFrame) -> DataFrame:
    """Keep the records whose every field parsed."""
    return checked.where(F.size("errors") == 0).drop("errors")


def normalize_orders(records: DataFrame) -> DataFrame:
    """Raw order records to typed rows; unparsable records are left out."""
    return parsed_only(one_per_record(orders_checked(records)))


def normalize_order_lines(records: DataFrame) -> DataFrame:
    """Raw line records to typed rows; unparsable records are left out."""
    return parsed_only(one_per_record(lines_checked(records)))


def normalize_stock_quants(records: DataFrame) -> DataFrame:
    """Raw quant records to typed rows; unparsable records are left out."""
    return parsed_only(one_per_record(quants_checked(records)))


def fail_on_errors(checked: DataFrame, what: str) -> DataFrame:
    """Fail the query at run time when a record does not parse."""
    message = F.concat(F.lit(f"{what}: record seq="), F.col("seq").cast("string"),
                       F.lit(" has unparsable "), F.array_join("errors", ","))
    guard = F.when(F.size("errors") > 0, F.raise_error(message))
    return checked.where(guard.isNull()).drop("errors")
