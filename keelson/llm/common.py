"""Helpers that the text operators share: staging, Arrow rows and word hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from keelson.session import new_work_dir, ship_package

# Words are runs of anything but space, tab, newline, vertical tab, form feed
# and carriage return. ``bytes.split()`` splits on exactly these six bytes.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark deletes a query's shuffle files when the query ends, not at some later time.

    For jobs that stage every step, so that nothing reads those files again.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage: later stages, and executors that replace lost ones, start
    from the written files.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_staged(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run wrote under the checkpoint folder and no longer reads."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


class Steps:
    """Staged results of which each is read by the next one only, and deleted once that is written."""

    def __init__(self, spark: SparkSession):
        self.spark, self.path = spark, None

    def staged(self, df: DataFrame, name: str) -> DataFrame:
        """As :func:`staged`; then deletes the step before."""
        path, before = new_work_dir(self.spark, name), self.path
        df.write.parquet(path)
        self.path = path
        if before:
            remove_staged(self.spark, before)
        return self.spark.read.schema(df.schema).parquet(path)


def as_bytes(column: str | Column) -> Column:
    """The text as UTF-8 bytes; null counts as empty."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("string"), F.lit("")).cast("binary")


def map_rows(df: DataFrame, rows: Callable[..., Iterator[tuple]], schema: str,
             out_rows: int = 4096) -> DataFrame:
    """Run ``rows(iterator of input tuples) -> output tuples`` on every partition.

    Rows travel in Arrow batches both ways; the function sees one row at a
    time and may hold state for its partition.
    """
    ship_package(df.sparkSession)
    spark_schema = T.StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_batches(rows(from_batches(batches)), arrow_schema, out_rows)

    return df.mapInArrow(run, spark_schema)


def map_arrays(df: DataFrame, arrays: Callable[..., tuple], schema: str) -> DataFrame:
    """Run ``arrays(one NumPy array per column) -> arrays`` on every Arrow batch of numbers."""
    ship_package(df.sparkSession)
    spark_schema = T.StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = arrays(*(column.to_numpy(zero_copy_only=False) for column in batch.columns))
            columns = [pa.array(x, type=field.type) for x, field in zip(made, arrow_schema, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    return df.mapInArrow(run, spark_schema)


def from_batches(batches: Iterator[pa.RecordBatch], step: int = 256) -> Iterator[tuple]:
    """The rows of Arrow batches, a few hundred at a time as Python values."""
    for batch in batches:
        for at in range(0, batch.num_rows, step):
            part = batch.slice(at, step)
            yield from zip(*(column.to_pylist() for column in part.columns), strict=True)


def to_batches(rows: Iterator[tuple], schema: pa.Schema, size: int,
               most_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of at most ``size`` rows and about ``most_bytes`` of payload."""
    held, weight = [], 0
    for row in rows:
        held.append(row)
        weight += sum(len(x) for x in row if isinstance(x, (bytes, str)))
        if len(held) >= size or weight >= most_bytes:
            yield _batch(held, schema)
            held, weight = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(values, type=field.type)
               for values, field in zip(zip(*rows, strict=True), schema, strict=True)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def tables_of(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One landed table of ``base_dir``."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def map_batches(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]], schema: str) -> DataFrame:
    """Run ``work(iterator of Arrow batches) -> tuples with one array per column`` on every partition."""
    ship_package(df.sparkSession)
    spark_schema = T.StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for made in work(batches):
            columns = [x if isinstance(x, pa.Array) else pa.array(x, type=field.type)
                       for x, field in zip(made, arrow_schema, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    return df.mapInArrow(run, spark_schema)
