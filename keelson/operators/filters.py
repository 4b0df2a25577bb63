"""Default filters of the three synced models, and caller domains.

Order lines and quants are filtered by a field of a related record (the
order's state, the location's usage). The related record is its latest
version (highest ``seq``), found with a partial aggregate, and the filter is
a semi or anti join, so no record is ever collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions import field, relation_id


def text_field(v: Column, name: str) -> Column:
    """A field's value as text when it is a JSON string, else null."""
    x = field(v, name)
    return F.when(F.startswith(F.to_json(x), F.lit('"')), F.try_variant_get(x, "$", "string"))


def is_cancelled(v: Column) -> Column:
    """True only when ``state`` is exactly the string 'cancel'."""
    return F.coalesce(text_field(v, "state") == F.lit("cancel"), F.lit(False))


def filter_active_orders(orders: DataFrame, v: str = "v") -> DataFrame:
    """Order records that are not cancelled; an unset state passes."""
    return orders.where(~is_cancelled(F.col(v)))


def latest_text(records: DataFrame, name: str, v: str = "v") -> DataFrame:
    """Per record id, a text field of its highest-seq record: ``(id, <name>)``."""
    r = F.col(v)
    return (
        records.select(F.try_variant_get(r, "$.id", "long").alias("id"),
                       text_field(r, name).alias(name), "seq")
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max_by(name, "seq").alias(name))
    )


def cancelled_order_ids(orders: DataFrame, v: str = "v") -> DataFrame:
    """Ids of orders whose latest record has state 'cancel'."""
    latest = latest_text(orders, "state", v)
    return latest.where(F.col("state") == "cancel").select(F.col("id").alias("order_id"))


def with_order_id(lines: DataFrame, v: str = "v") -> DataFrame:
    return lines.withColumn("_order_id", relation_id(field(F.col(v), "order_id")))


def filter_active_lines(lines: DataFrame, orders: DataFrame, v: str = "v") -> DataFrame:
    """Line records whose order's latest state is not 'cancel'.

    Lines of unknown orders (and of order 0) are kept: an anti join keeps
    everything that does not match a cancelled order.
    """
    cancelled = cancelled_order_ids(orders, v)
    tagged = with_order_id(lines, v)
    kept = tagged.join(cancelled, tagged["_order_id"] == cancelled["order_id"], "left_anti")
    return kept.drop("_order_id")


def internal_location_ids(locations: DataFrame, v: str = "v") -> DataFrame:
    """Ids of locations whose latest record has usage 'internal'."""
    latest = latest_text(locations, "usage", v)
    return latest.where(F.col("usage") == "internal").select(F.col("id").alias("location_id"))


def filter_internal_stock(quants: DataFrame, locations: DataFrame, v: str = "v") -> DataFrame:
    """Quant records in an internal location; missing or unknown locations drop.

    The location id is a hot key (one location may hold a third of the
    quants); the semi join is against one row per location, which adaptive
    execution broadcasts when measured small and splits when skewed.
    """
    internal = internal_location_ids(locations, v)
    tagged = quants.withColumn("_location_id", relation_id(field(F.col(v), "location_id")))
    kept = tagged.join(internal, tagged["_location_id"] == internal["location_id"], "left_semi")
    return kept.drop("_location_id")
