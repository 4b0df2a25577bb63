"""Stored-table constraints: string widths and the 32-bit integer range.

The target tables declare NVARCHAR widths (counted in UTF-16 code units) and
INT columns. Instead of letting a write fail, every violation is listed per
record and column, and a sync quarantines the records that have any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions import in_int32, utf16_length

# Declared widths of the stored string columns, in UTF-16 code units.
WIDTHS = {
    "sale_order": {"name": 100, "partner_name": 255, "state": 50, "src_write_date": 50},
    "sale_order_line": {"order_name": 100, "product_name": 255, "product_code": 100,
                        "src_write_date": 50},
    "inventory_stock": {"product_name": 255, "product_code": 100, "location_name": 255,
                        "src_write_date": 50},
}

# Stored INT columns, which must lie in -2147483648..2147483647.
RANGES = {
    "sale_order": ["src_id", "partner_id", "picking_id"],
    "sale_order_line": ["src_id", "order_id", "product_id"],
    "inventory_stock": ["src_id", "product_id", "location_id"],
}


def violations(table: str):
    """Array column of ``struct(column_name, rule)`` for one row of ``table``."""
    checks = []
    for column, width in WIDTHS[table].items():
        bad = utf16_length(F.col(column)) > width
        checks.append(F.when(bad, F.struct(F.lit(column).alias("column_name"),
                                           F.lit("width").alias("rule"))))
    for column in RANGES[table]:
        bad = ~in_int32(F.col(column))
        checks.append(F.when(bad, F.struct(F.lit(column).alias("column_name"),
                                           F.lit("range").alias("rule"))))
    return F.array_compact(F.array(*checks))


def check_constraints(rows: DataFrame, table: str) -> DataFrame:
    """One row per (seq, column) that breaks its rule: ``(table_name, seq, column_name, rule)``."""
    return rows.select(
        F.lit(table).alias("table_name"), "seq", F.explode(violations(table)).alias("_v")
    ).select("table_name", "seq", "_v.column_name", "_v.rule")


def with_rejections(checked: DataFrame, table: str) -> DataFrame:
    """Add ``rejected_columns``: parse errors and violations, sorted, no repeats.

    ``checked`` carries ``errors`` from normalisation; a column that did not
    parse is null and is not range-checked again.
    """
    failing = F.transform(violations(table), lambda s: s["column_name"])
    both = F.array_sort(F.array_distinct(F.concat(F.col("errors"), failing)))
    return checked.withColumn("rejected_columns", both)


def split_rejected(checked: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Split checked rows into (accepted rows, rejected ``(seq, src_id, columns)``)."""
    tagged = with_rejections(checked, table)
    accepted = tagged.where(F.size("rejected_columns") == 0).drop("errors", "rejected_columns")
    rejected = tagged.where(F.size("rejected_columns") > 0).select(
        "seq", "src_id", F.col("rejected_columns").alias("columns")
    )
    return accepted, rejected
