"""Stock against the open demand of confirmed orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.running import total_before
from keelson.plans.history import lines_of_orders
from keelson.plans.scans import quant_scan_checked
from keelson.plans.sync import current_rows
from keelson.session import configure
from keelson.sources.landing import Landing

# Quantities are promised in thousandths, summed exactly.
QUANTITY = "decimal(28,3)"
CONFIRMED = ["sale"]


def coverage(stock: DataFrame, lines: DataFrame) -> DataFrame:
    """On hand, reserved, demanded and short quantities per product; product 0 means none and is left out."""
    on_hand = stock.groupBy("product_id").agg(F.sum("quantity").alias("on_hand"),
                                              F.sum("reserved_quantity").alias("reserved"))
    demand = lines.groupBy("product_id").agg(F.sum("qty").alias("demand"))
    both = on_hand.join(demand, "product_id", "full_outer").where(F.col("product_id") != 0).na.fill(0.0)
    return both.select("product_id", "on_hand", "reserved", "demand",
                       F.greatest(F.col("demand") - F.col("on_hand"), F.lit(0.0)).alias("shortage"))


def allocate(stock: DataFrame, lines: DataFrame) -> DataFrame:
    """Promise each product's stock to its lines, oldest order first: what a line gets, and whether that is all."""
    on_hand = stock.groupBy("product_id").agg(F.sum(F.col("quantity").cast(QUANTITY)).alias("on_hand"))
    wanted = lines.where(F.col("product_id") != 0).select(
        "src_id", "order_id", "product_id", "date_order", F.to_date("date_order").alias("day"),
        F.col("qty").cast(QUANTITY).alias("qty")).where(F.col("qty") > 0)
    queued = total_before(wanted, "product_id", "day", ["date_order", "order_id", "src_id"], "qty", "before")
    left = F.coalesce("on_hand", F.lit(0)) - F.col("before")
    served = queued.join(on_hand, "product_id", "left").withColumn(
        "allocated", F.greatest(F.lit(0), F.least(F.col("qty"), left)))
    status = F.when(F.col("allocated") == F.col("qty"), "full").when(F.col("allocated") == 0, "none").otherwise("part")
    return served.select("src_id", "order_id", "product_id", F.col("qty").cast("double").alias("qty"),
                         F.col("allocated").cast("double").alias("allocated"), status.alias("status"))


def _stock(land: Landing) -> DataFrame:
    return current_rows(quant_scan_checked(land), "inventory_stock")


def stock_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product, internal stock against the lines of confirmed orders, and what will run short."""
    configure(spark)
    land = Landing(spark, base_dir)
    return coverage(_stock(land), lines_of_orders(land, CONFIRMED))


def allocate_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which lines of confirmed orders can ship in full, in part or not at all."""
    configure(spark)
    land = Landing(spark, base_dir)
    return allocate(_stock(land), lines_of_orders(land, CONFIRMED))
