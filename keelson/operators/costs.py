"""Product costs: the cost map, the products lines refer to, and enrichment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions import field, is_falsy, number_value, relation_id


def standard_prices(products: DataFrame, v: str = "v", keep: Sequence[str] = ()) -> DataFrame:
    """Every product record: ``(seq, kept columns, id, standard_price)``.

    A falsy price is 0.0; one that can't be read as a number is null.
    """
    r = F.col(v)
    return products.select(
        "seq", *keep,
        F.try_variant_get(r, "$.id", "long").alias("id"),
        number_value(field(r, "standard_price")).alias("standard_price"),
    )


def build_cost_map(products: DataFrame, v: str = "v") -> DataFrame:
    """One unit cost per product id, from its highest-seq record.

    ``max_by`` aggregates partially on the map side, so a product with very
    many versions never lands whole in one task.
    """
    prices = standard_prices(products, v).where(F.col("id").isNotNull())
    return prices.groupBy(F.col("id").alias("product_id")).agg(
        F.max_by("standard_price", "seq").alias("cost")
    )


def distinct_product_ids(lines: DataFrame, v: str = "v") -> DataFrame:
    """Distinct ids of truthy ``product_id`` relations on the given line records."""
    product = field(F.col(v), "product_id")
    ids = lines.select(relation_id(product).alias("product_id"), is_falsy(product).alias("_f"))
    return ids.where(~F.col("_f") & F.col("product_id").isNotNull()).select("product_id").distinct()


def read_by_ids(products: DataFrame, ids: DataFrame, v: str = "v") -> DataFrame:
    """Product records of exactly the given product ids (all versions)."""
    prices = standard_prices(products, v)
    return prices.join(ids, prices["id"] == ids["product_id"], "left_semi")


def enrich_line_cost(lines: DataFrame, cost_map: DataFrame) -> DataFrame:
    """Attach each line's product unit cost; a missing product or price gives 0.0.

    The cost map holds one row per product, so the left join never multiplies
    lines. Product 1-style hot keys sit on the line side only; adaptive
    execution broadcasts the map when it is measured small and otherwise
    splits the skewed partition.
    """
    joined = lines.join(cost_map.withColumnRenamed("cost", "_cost"), "product_id", "left")
    return joined.withColumn("cost", F.coalesce(F.col("_cost"), F.lit(0.0))).drop("_cost")
