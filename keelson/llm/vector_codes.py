"""Compression of vectors to short codes by product quantisation over whole numbers.

A vector is cut into equal parts, and each part is replaced by the index of the nearest
entry in a codebook for its place. Components become whole numbers first, so sums and
distances are exact and every run gives equal codes.

Distances are looked up, not computed. A component takes few different whole numbers.
For each dimension, the differing values of a batch form a dictionary, and one table
holds the squared difference of every dictionary value to the same component of all
entries. The distances of a part are then gathered by dictionary code and added.

Each training round sums up the parts of every entry within a task, adds these sums up
in Spark, and brings one row per place and entry to the driver.

Vectors that are null or hold null or non-finite components are left out, and so are
those whose length isn't the most frequent one. That length must be a multiple of the
number of parts. Whole numbers beyond 2^27 count as
2^27, which keeps distances within 64 bits. With fewer vectors than entries, codebooks
are as small as the table. Repeated rows are coded alike, and an empty table gives no
rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.common import map_batches, staged, tables_of

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Whole numbers for a difference of 1, and the largest one.
SCALE = 256
MOST = 1 << 27


def usable(vector: str | Column) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True))


def usual_length(rows: DataFrame, vector: str) -> tuple[int, int]:
    """The most frequent length of the vectors, and how many have it; zeros for an empty table."""
    found = rows.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), "length").first()
    return (0, 0) if found is None else (found["length"], found["count"])


def whole_numbers(column: pa.Array) -> np.ndarray:
    """One row of whole numbers for each vector of an Arrow column of equal-length lists."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(values * SCALE), -MOST, MOST).astype(np.int64).reshape(len(column), -1)


@dataclass(frozen=True)
class Codebooks:
    """Entries by part, entry and place within the part."""

    entries: np.ndarray

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(codes, squared distances)`` of whole-number vectors, by vector and part."""
        parts, _, width = self.entries.shape
        codes = np.empty((len(vectors), parts), np.int64)
        errors = np.empty((len(vectors), parts), np.int64)
        for part in range(parts):
            total = 0
            for place in range(width):
                words, coded = np.unique(vectors[:, part * width + place], return_inverse=True)
                table = (words[:, None] - self.entries[part, :, place]) ** 2
                total = total + table[coded]
            codes[:, part] = total.argmin(axis=1)
            errors[:, part] = np.take_along_axis(total, codes[:, part, None], axis=1)[:, 0]
        return codes, errors

    def digest(self) -> str:
        """SHA-256 of all components as comma-joined decimal numbers."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def first_codebooks(vectors: DataFrame, parts: int, entries: int) -> Codebooks:
    """Codebooks of the parts of the smallest ids' vectors."""
    first = vectors.orderBy("id", "vector").limit(entries).collect()
    whole = whole_numbers(pa.array([row["vector"] for row in first]))
    return Codebooks(whole.reshape(len(whole), parts, -1).transpose(1, 0, 2).copy())


def improved(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Codebooks with every entry at the rounded-down mean of the parts assigned to it."""
    parts, size, width = books.entries.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        total, count = np.zeros((parts, size, width), np.int64), np.zeros((parts, size), np.int64)
        for batch in batches:
            whole = whole_numbers(batch.column(0))
            codes, _ = books.assign(whole)
            for part in range(parts):
                count[part] += np.bincount(codes[:, part], minlength=size)
                np.add.at(total[part], codes[:, part], whole[:, part * width:(part + 1) * width])
        part, entry = np.nonzero(count)
        if len(part):
            yield part, entry, count[part, entry], list(total[part, entry])

    found = map_batches(vectors.select("vector"), sums, "part int, entry int, n long, total array<long>")
    # A few thousand rows at most, whatever the size of the table.
    summed = found.select("part", "entry", "n", F.posexplode("total").alias("place", "total")).groupBy(
        "part", "entry", "place").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    entries = books.entries.copy()
    for row in summed:
        entries[row["part"], row["entry"], row["place"]] = int(row["total"]) // row["n"]
    return Codebooks(entries)


def compress(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
             id_col: str = "vec_id", vector_col: str = "embedding",
             keep: tuple[str, ...] = ()) -> tuple[DataFrame, Codebooks | None]:
    """``(id, kept columns, codes, error)`` of every usable vector, and the codebooks to decode them.

    ``codes`` holds a byte for each part, ``error`` the squared distance between the
    vector and its code, in whole numbers. ``keep`` names further columns to return.
    """
    if entries > 256:
        raise ValueError("a code of one byte tells at most 256 entries apart")
    good = rows.where(usable(vector_col))
    length, _ = usual_length(good, vector_col)
    if length % parts:
        raise ValueError(f"vectors of length {length} can't be cut into {parts} equal parts")
    vectors = good.where(F.size(vector_col) == length).select(
        F.col(vector_col).alias("vector"), F.col(id_col).alias("id"), *[F.col(name).alias(f"kept_{name}") for name in keep])
    schema = ", ".join([f"`{name}` {rows.schema[name].dataType.simpleString()}" for name in (id_col, *keep)]
                       + ["codes binary", "error long"])
    if not length:
        return rows.sparkSession.createDataFrame([], schema), None
    books = first_codebooks(vectors, parts, entries)
    for _ in range(rounds):
        books = improved(vectors, books)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            codes, errors = books.assign(whole_numbers(batch.column(0)))
            yield *batch.columns[1:], [row.tobytes() for row in codes.astype(np.uint8)], errors.sum(axis=1)

    return map_batches(vectors, coded, schema), books


def vector_code_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code and error of every embedding, with the error summed up by label."""
    rows = tables_of(spark, base_dir, "embeddings")
    codes, books = compress(rows, keep=("label",))
    coded = staged(codes.select("vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, coded["label"].eqNullSafe(by_label["of_label"])).select(
        "vec_id", "code", "error", "label_error",
        F.lit("" if books is None else books.digest()).alias("codebooks_sha256"))
