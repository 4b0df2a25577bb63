"""A warehouse folder: versioned keyed tables, append logs and staging."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.schemas import LOGS, TABLES
from keelson.sinks.batchlog import BatchLog
from keelson.sinks.versioned import VersionedTable

# Most rows of a staged join side that is broadcast; they are a few dozen bytes each.
BROADCAST_ROWS = 1_000_000


class Warehouse:
    """Tables under one root folder (shared storage on a cluster)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{name}")

    def log(self, name: str) -> BatchLog:
        """An append-only log; a stored one reads as an empty table before its first batch."""
        return BatchLog(self.spark, f"{self.root}/{name}", TABLES.get(name))

    def ensure_tables(self) -> list[str]:
        """Create each stored table that isn't there yet, without rows; returns their names."""
        return [name for name, schema in TABLES.items()
                if (self.log(name).ensure() if name in LOGS else self.table(name).ensure(schema))]

    def read(self, name: str) -> DataFrame:
        """A stored table with its declared columns in stored order."""
        rows = self.log(name).read() if name in LOGS else self.table(name).read()
        return rows.select(*TABLES[name].names)

    def describe(self) -> DataFrame:
        """One row per column of each stored table, as read back, with the table's row count."""
        parts = []
        for name in TABLES:
            rows = self.read(name)
            columns = F.array(*[F.struct(F.lit(at).alias("position"), F.lit(column).alias("column_name"),
                                         F.lit(kind).alias("column_type"))
                                for at, (column, kind) in enumerate(rows.dtypes, 1)])
            counted = rows.agg(F.count(F.lit(1)).alias("table_rows"))
            parts.append(counted.select(F.lit(name).alias("table_name"), F.explode(columns).alias("c"), "table_rows")
                         .select("table_name", "c.*", "table_rows"))
        found = parts[0]
        for part in parts[1:]:
            found = found.unionByName(part)
        return found

    def stage(self, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
        """Write ``df`` once and read it back, cutting its lineage.

        Parsing JSON is the costly step of a sync; staging the parsed rows
        lets the rejects, the merge and the counts read them without parsing
        again, and lets a lost executor's work restart from the staged files.
        """
        path = f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def stage_small(self, df: DataFrame, name: str) -> DataFrame:
        """Stage the lesser side of a join; it is broadcast if it turns out to have few rows.

        Adaptive execution finds that out only after it has shuffled the larger side.
        """
        staged = self.stage(df, name)
        return F.broadcast(staged) if staged.count() <= BROADCAST_ROWS else staged
