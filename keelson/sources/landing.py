"""Readers for a landed ERP export folder.

A landing folder holds one Parquet table per name: record tables
``(seq, run_id, exported_at, rec)`` with one JSON record per row, and the
event feeds. A table may be a single file ``<name>.parquet`` or a folder of
that name; both read the same way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import parse_record

# ERP model name of each record table.
MODELS = {
    "order_records": "sale.order",
    "order_line_records": "sale.order.line",
    "product_records": "product.product",
    "location_records": "stock.location",
    "quant_records": "stock.quant",
    "picking_records": "stock.picking",
}

RECORD_TABLES = list(MODELS)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def dedupe_records(df: DataFrame) -> DataFrame:
    """One row per record: rows with an equal ``seq`` are copies of one landing.

    An aggregate on ``seq`` with a map-side partial step, so copies that land
    in one file collapse before the shuffle.
    """
    return df.dropDuplicates(["seq"])


def with_variant(df: DataFrame, text: str = "rec", name: str = "v") -> DataFrame:
    """Add the parsed record as a variant column (parsed once, read many times)."""
    return df.withColumn(name, parse_record(text))


@dataclass(frozen=True)
class Landing:
    """A landed export folder, read with Spark."""

    spark: SparkSession
    base_dir: str

    def path(self, name: str) -> str:
        return table_path(self.base_dir, name)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def records(self, name: str, dedupe: bool = True) -> DataFrame:
        """Record table with the parsed variant ``v``.

        With ``dedupe`` there is one row per record. A caller that only takes
        the latest record per id passes False: the per-id aggregate already
        collapses copies, which saves a shuffle of the whole table.
        """
        df = self.table(name).select("seq", "run_id", "exported_at", "rec")
        return with_variant(dedupe_records(df) if dedupe else df)

    def events(self, name: str) -> DataFrame:
        """Event feed, one row per event (copies with equal ``seq`` collapse)."""
        return dedupe_records(self.table(name))


def stream_reader(spark: SparkSession, path: str, schema, max_files: int | None = None):
    """A file stream over a table path that may be one file or a folder."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if path.rstrip("/").endswith(".parquet") and _is_file(spark, path):
        parent, _, leaf = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", leaf).parquet(parent)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def record_id(df: DataFrame, v: str = "v") -> DataFrame:
    """Add ``src_id``, the record's id (null when not an integer)."""
    return df.withColumn("src_id", F.try_variant_get(F.col(v), "$.id", "long"))
