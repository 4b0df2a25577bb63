"""Approximate nearest neighbours by learned partitions.

Vectors that are near each other should lie in one partition. A sample of vectors is
joined to a graph of near neighbours, the graph is cut into equal parts with few edges
between them, and a small classifier learns to tell a vector's part. The classifier then
places every vector of the table in a partition, and sends every query to the partitions
that are most probable for it, where it is compared with all vectors.

How many partitions a query visits is measured, not set: as many as held-out queries of
the sample need to find the share ``recall`` of their true neighbours. Clustered vectors
need a few; vectors without any structure need most of them.

Partitions are cut into blocks of bounded size. A task holds one block at a time, and
the queries stream past it. Of vectors that occur very often, only as many copies are
searched as a result can hold, and equal queries are searched once.

Vectors that are null, zero, or hold null or non-finite components take no part, nor do
those whose length isn't the most frequent one. Repeated rows count once. An empty table
gives no rows, and with fewer candidates than asked for, all of them are returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.llm.common import map_batches, staged, tables_of
from keelson.llm.vector_codes import usable, usual_length

NEAREST = 20
RECALL = 0.95
#: Vectors that the graph and the classifier are fitted on, and those held out.
SAMPLE, HELD_OUT = 8192, 1024
#: Partitions, the same number at every size of the table, and vectors for each block of one.
PARTS, BLOCK_ROWS = 64, 65536
#: Vectors of the sample that a partition needs; a small table has fewer partitions.
PART_SAMPLE = 128
GRAPH_EDGES = 10
HIDDEN, EPOCHS, BATCH, STEP = 128, 30, 256, 0.003
SEED = 11


def nearest_rows(queries: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the ``k`` rows of ``vectors`` with the largest inner product, in no order."""
    k = min(k, len(vectors))
    return np.concatenate([np.argpartition(-(queries[at:at + 512] @ vectors.T), k - 1, axis=1)[:, :k]
                           for at in range(0, len(queries), 512)])


def _halved(vectors: np.ndarray, rows: np.ndarray, parts: int, found: np.ndarray, first: int) -> None:
    """Cut ``rows`` into equal parts, each time across the direction of largest spread."""
    if parts == 1:
        found[rows] = first
        return
    centred = vectors[rows] - vectors[rows].mean(axis=0)
    direction = np.linalg.eigh(centred.T @ centred)[1][:, -1]
    ordered = rows[np.argsort(centred @ direction, kind="stable")]
    left = parts // 2
    cut = len(rows) * left // parts
    _halved(vectors, ordered[:cut], left, found, first)
    _halved(vectors, ordered[cut:], parts - left, found, first + left)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 10) -> np.ndarray:
    """The part of every vector: equal parts that cut few edges of the neighbour graph.

    Starts from cuts through space. Then vectors move to the part that holds most of
    their neighbours, those that gain most first, as long as it has room.
    """
    n = len(vectors)
    part = np.zeros(n, np.int64)
    _halved(vectors, np.arange(n), parts, part, 0)
    source = np.repeat(np.arange(n), graph.shape[1])
    room = -(-n * 21 // (parts * 20))
    size = np.bincount(part, minlength=parts)
    for _ in range(rounds):
        ties = np.zeros((n, parts), np.int32)
        np.add.at(ties, (source, part[graph.ravel()]), 1)
        np.add.at(ties, (graph.ravel(), part[source]), 1)
        best = ties.argmax(axis=1)
        gain = ties[np.arange(n), best] - ties[np.arange(n), part]
        moved = 0
        for row in np.argsort(-gain, kind="stable")[:np.count_nonzero(gain > 0)]:
            if size[best[row]] < room:
                size[part[row]] -= 1
                size[best[row]] += 1
                part[row] = best[row]
                moved += 1
        if not moved:
            break
    return part


@dataclass
class Router:
    """A classifier with one hidden layer, and the number of partitions that a query visits."""

    scale: float
    weights: list[np.ndarray]
    visits: int = 1

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """A score for each vector and partition; the larger, the more probable."""
        a, b, c, d = self.weights
        return np.maximum(vectors * self.scale @ a + b, 0) @ c + d

    def place(self, vectors: np.ndarray) -> np.ndarray:
        return self.scores(vectors).argmax(axis=1)


def train_router(vectors: np.ndarray, wanted: np.ndarray, seed: int = SEED) -> Router:
    """Fit the classifier to the share of each vector's neighbours in every part, by Adam."""
    rng = np.random.default_rng(seed)
    length, parts = vectors.shape[1], wanted.shape[1]
    router = Router(1 / max(float(vectors.std()), 1e-30), [
        rng.normal(0, np.sqrt(2 / length), (length, HIDDEN)), np.zeros(HIDDEN),
        rng.normal(0, np.sqrt(1 / HIDDEN), (HIDDEN, parts)), np.zeros(parts)])
    first, second = ([np.zeros_like(w) for w in router.weights] for _ in range(2))
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(vectors))
        for at in range(0, len(order), BATCH):
            rows = order[at:at + BATCH]
            x = vectors[rows] * router.scale
            hidden = np.maximum(x @ router.weights[0] + router.weights[1], 0)
            out = hidden @ router.weights[2] + router.weights[3]
            share = np.exp(out - out.max(axis=1, keepdims=True))
            off = (share / share.sum(axis=1, keepdims=True) - wanted[rows]) / len(rows)
            back = off @ router.weights[2].T * (hidden > 0)
            step += 1
            for i, slope in enumerate((x.T @ back, back.sum(axis=0), hidden.T @ off, off.sum(axis=0))):
                first[i] += 0.1 * (slope - first[i])
                second[i] += 0.001 * (slope**2 - second[i])
                router.weights[i] -= STEP * (first[i] / (1 - 0.9**step)) / (
                    np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return router


def fit_router(sample: np.ndarray, parts: int, nearest: int, recall: float) -> Router:
    """Cut the sample's neighbour graph, learn its parts and measure how many a query must visit."""
    held = sample[:len(sample) // 9]
    vectors = sample[len(held):]
    edges = min(GRAPH_EDGES, len(vectors) - 1)
    graph = nearest_rows(vectors, vectors, edges + 1)
    part = balanced_parts(vectors, graph, parts)
    wanted = np.zeros((len(vectors), parts))
    np.add.at(wanted, (np.repeat(np.arange(len(vectors)), graph.shape[1]), part[graph.ravel()]), 1 / graph.shape[1])
    router = train_router(vectors, wanted)
    # Place of the partition of every true neighbour in the query's order of partitions.
    order = np.argsort(np.argsort(-router.scores(held), axis=1, kind="stable"), axis=1)
    places = np.take_along_axis(order, router.place(vectors)[nearest_rows(held, vectors, nearest)], axis=1)
    found = np.cumsum(np.bincount(places.ravel(), minlength=parts)) / places.size
    router.visits = int(np.argmax(found >= recall)) + 1
    return router


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _best(block: tuple[np.ndarray, np.ndarray], queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(ids, scores)`` of the ``k`` best of a block for each query; ties go to smaller ids."""
    ids, vectors = block
    for at in range(0, len(queries), 64):
        part = queries[at:at + 64]
        rough = part @ vectors.T
        last = min(k, len(ids)) - 1
        # A matrix product rounds by place. Near ties are kept here and told apart below.
        least = -np.partition(-rough, last, axis=1)[:, last]
        for query, scores, bound in zip(part, rough, least, strict=True):
            near = np.flatnonzero(scores >= bound - 1e-9 * abs(bound) - 1e-300)
            exact = (vectors[near] * query).sum(axis=1)
            order = np.lexsort((ids[near], -exact))[:k]
            yield ids[near][order], exact[order]


def _search(rows: DataFrame, k: int) -> DataFrame:
    """``(query, vec, score)`` from rows sorted so that each block's vectors come before its queries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        now, held, block = None, [], None
        for batch in batches:
            part, cell, asks, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            vectors = _matrix(batch.column(4))
            change = (np.diff(part) != 0) | (np.diff(cell) != 0) | (np.diff(asks.astype(np.int8)) != 0)
            edges = [0, *(np.flatnonzero(change) + 1), len(ids)]
            for a, b in zip(edges, edges[1:]):
                if (part[a], cell[a]) != now:
                    now, held, block = (part[a], cell[a]), [], None
                if not asks[a]:
                    held.append((ids[a:b], vectors[a:b]))
                    continue
                if held:
                    block, held = tuple(np.concatenate(x) for x in zip(*held, strict=True)), []
                if block is None:
                    continue
                found = list(_best(block, vectors[a:b], k))
                yield (np.repeat(ids[a:b], [len(x) for x, _ in found]), np.concatenate([x for x, _ in found]),
                       np.concatenate([x for _, x in found]))

    return map_batches(rows, run, "query long, vec long, score double")


def nearest_neighbours(rows: DataFrame, queries: Column, nearest: int = NEAREST, recall: float = RECALL,
                       parts: int = PARTS, block_rows: int = BLOCK_ROWS, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)`` of the rows for which ``queries`` holds.

    ``score`` is the inner product in double precision. Candidates are all rows but the
    query's own; ties go to the smaller id. Ids are whole numbers.
    """
    spark = rows.sparkSession
    good = rows.where(usable(vector_col) & F.exists(vector_col, lambda x: x != 0) & F.col(id_col).isNotNull())
    length, count = usual_length(good, vector_col)
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    good = good.where(F.size(vector_col) == length)
    vectors = good.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
        F.coalesce(queries, F.lit(False)).alias("asks")).distinct()
    # No result holds more than these copies of a vector: the query itself and its neighbours.
    copies = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    candidates = vectors.select("id", "vector", copies.alias("copy")).where(F.col("copy") <= nearest + 1).drop("copy")
    asked = vectors.where("asks").groupBy("vector").agg(F.min("id").alias("first"))

    share = (SAMPLE + HELD_OUT) / count
    picked = good.where(
        F.pmod(F.xxhash64(F.lit(SEED), id_col), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    sample = np.array([row[0] for row in picked.orderBy(id_col).select(vector_col).limit(
        2 * (SAMPLE + HELD_OUT)).collect()], np.float64)
    sample = np.random.default_rng(SEED).permutation(np.unique(sample, axis=0))
    parts = max(1, min(parts, len(sample) // PART_SAMPLE))
    router = fit_router(sample, parts, nearest, recall) if parts > 1 else Router(
        1.0, [np.zeros((length, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)])

    kind = vectors.schema["vector"].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield router.place(_matrix(batch.column(1))), batch.column(0), batch.column(1)

    placed = staged(map_batches(candidates, place, f"part int, id long, vector {kind}"), "placed-vectors")
    sizes = np.zeros(parts, np.int64)
    for row in placed.groupBy("part").count().collect():
        sizes[row["part"]] = row["count"]
    blocks = np.maximum(1, -(-sizes // block_rows))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            vectors = _matrix(batch.column(1))
            order = np.argsort(-router.scores(vectors), axis=1, kind="stable")
            # Further partitions are visited until there are enough candidates.
            enough = (np.cumsum(sizes[order], axis=1) <= nearest).sum(axis=1) + 1
            visits = np.minimum(np.maximum(router.visits, enough), parts)
            row, place = np.nonzero(np.arange(parts) < visits[:, None])
            part = order[row, place]
            copies = blocks[part]
            row, part = np.repeat(row, copies), np.repeat(part, copies)
            cell = np.arange(len(part)) - np.repeat(np.cumsum(copies) - copies, copies)
            for at in range(0, len(row), 8192):
                some = pa.array(row[at:at + 8192])
                yield part[at:at + 8192], cell[at:at + 8192], batch.column(0).take(some), batch.column(1).take(some)

    sent = map_batches(asked.select("first", "vector"), send, f"part int, cell int, id long, vector {kind}")
    cell = F.pmod(F.xxhash64("id"), F.element_at(F.lit(blocks), F.col("part") + 1)).cast("int")
    dealt = placed.select("part", cell.alias("cell"), F.lit(False).alias("asks"), "id", "vector").union(
        sent.select("part", "cell", F.lit(True), "id", "vector"))
    found = _search(dealt.repartition("part", "cell").sortWithinPartitions("part", "cell", "asks"), nearest + 1)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec")
    top = staged(found.select("*", F.row_number().over(best).alias("place")).where(
        F.col("place") <= nearest + 1), "found-neighbours")

    ids = vectors.where("asks").select(F.col("id").alias("query_id"), F.col("vector").alias("of"))
    known = ids.join(asked, ids["of"] == asked["vector"]).select("query_id", "first")
    results = known.join(top, known["first"] == top["query"]).where("query_id <> vec")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec"))
    return results.select("query_id", rank.alias("rank"), F.col("vec").alias("vec_id"), "score").where(
        F.col("rank") <= nearest)


def neighbour_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest neighbours of every twentieth embedding, among all embeddings."""
    return nearest_neighbours(tables_of(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)
