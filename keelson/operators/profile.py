"""Profiles and samples of landed record tables, for inspecting an export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation asked of the distinct-count sketch (HyperLogLog++).
APPROX_RSD = 0.01


def value_kind(value: Column) -> Column:
    """JSON kind of a variant value: array, boolean, null, number, object or string."""
    schema = F.schema_of_variant(value)
    return (F.when(F.startswith(schema, F.lit("ARRAY")), F.lit("array"))
            .when(F.startswith(schema, F.lit("OBJECT")), F.lit("object"))
            .when(schema == "BOOLEAN", F.lit("boolean"))
            .when(schema == "VOID", F.lit("null"))
            .when(schema == "STRING", F.lit("string"))
            .otherwise(F.lit("number")))


def record_fields(records: DataFrame, model: str, with_text: bool = False) -> DataFrame:
    """One row per record and top-level key: ``(model, seq, field, kind[, text])``.

    ``text`` is the value's compact JSON; numbers keep their landed spelling,
    so 1 and 1.0 stay different.
    """
    maps = records.select("seq", F.from_json("rec", "map<string,variant>").alias("_m"),
                          *([F.from_json("rec", "map<string,string>").alias("_raw")]
                            if with_text else []))
    pairs = maps.select("seq", *(["_raw"] if with_text else []),
                        F.explode("_m").alias("field", "value"))
    out = pairs.select(F.lit(model).alias("model"), "seq", "field",
                       value_kind(F.col("value")).alias("kind"), "value",
                       *(["_raw"] if with_text else []))
    if not with_text:
        return out.drop("value")
    raw = F.element_at(F.col("_raw"), F.col("field"))
    text = F.when(F.col("kind") == "number", raw).otherwise(F.to_json("value"))
    return out.select("model", "seq", "field", "kind", text.alias("text"))


def profile(fields: DataFrame) -> DataFrame:
    """Per model and field: records carrying it and the sorted kinds of its values."""
    return fields.groupBy("model", "field").agg(
        F.count(F.lit(1)).alias("records"),
        F.array_sort(F.collect_set("kind")).alias("kinds"))


def profile_approx(fields: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Per model and field: exact record count and an estimate of distinct values."""
    return fields.groupBy("model", "field").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("text", rsd).cast("double").alias("distinct_values"))


def sample_records(records: DataFrame, model: str, per_model: int = 2) -> DataFrame:
    """The ``per_model`` records with the lowest ``(id, seq)``, as landed JSON.

    Each pick is a min aggregate with a map-side partial step, never a
    window over a whole model; the picks are joined back by seq.
    """
    keyed = records.select("seq", F.try_variant_get(F.col("v"), "$.id", "long").alias("id"))
    picked = None
    for _ in range(per_model):
        rest = keyed if picked is None else keyed.join(picked, "seq", "left_anti")
        first = rest.agg(F.min(F.struct("id", "seq")).alias("_m")).select("_m.seq")
        first = first.where(F.col("seq").isNotNull())
        picked = first if picked is None else picked.unionByName(first)
    return records.join(F.broadcast(picked), "seq", "left_semi").select(
        F.lit(model).alias("model"), "seq", "rec")
