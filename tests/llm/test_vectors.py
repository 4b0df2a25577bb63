"""Neighbour search and vector codes against plain versions, with odd rows."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.llm.neighbours import fit_router, nearest_neighbours, neighbour_report
from keelson.llm.vector_codes import compress, vector_code_report

SCHEMA = "vec_id long, embedding array<float>, label int, code string, id long"


def clustered(n, seed=3, clusters=12, length=16):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(clusters, length))
    return (centres[rng.integers(0, clusters, n)] + 0.15 * rng.normal(size=(n, length))).astype(np.float32)


def table(spark, vectors, more=()):
    rows = [(i, v.tolist(), i % 3, "x", -i) for i, v in enumerate(vectors)]
    return spark.createDataFrame([*rows, *more], SCHEMA).repartition(5)


def odd_rows(length=16):
    return [(9000, None, 1, None, None), (9020, [0.0] * length, None, None, None),
            (9040, [float("nan")] + [1.0] * (length - 1), 1, None, None),
            (9060, [None] + [1.0] * (length - 1), 1, None, None), (9080, [1.0], 1, None, None),
            (9100, [float("inf")] * length, 1, None, None), (9120, [], 1, None, None)]


def true_neighbours(vectors, query, k):
    scores = (vectors.astype(float) * vectors[query].astype(float)).sum(axis=1)
    scores[query] = -np.inf
    return [(int(i), scores[i]) for i in np.lexsort((np.arange(len(scores)), -scores))[:k]]


def found_neighbours(rows):
    found = {}
    for row in sorted(rows.collect(), key=lambda r: (r.query_id, r.rank)):
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(found[row.query_id])
    return found


def test_every_neighbour_is_found_where_one_partition_holds_all(spark):
    vectors = clustered(300)
    vectors[100:160] = vectors[20]  # a frequent vector: ties go to smaller ids
    rows = table(spark, vectors, odd_rows())
    found = found_neighbours(nearest_neighbours(rows.union(rows.limit(40)), F.col("vec_id") % 20 == 0))
    assert set(found) == set(range(0, 300, 20))
    for query, got in found.items():
        want = true_neighbours(vectors, query, 20)
        assert [i for i, _ in got] == [i for i, _ in want]
        assert np.allclose([s for _, s in got], [s for _, s in want], rtol=1e-12)


def test_partitions_find_nearly_all_neighbours_in_blocks(spark):
    vectors = clustered(4000)
    rows = table(spark, vectors)
    found = found_neighbours(nearest_neighbours(rows, F.col("vec_id") % 20 == 0, parts=10, block_rows=150))
    assert set(found) == set(range(0, 4000, 20))
    hits = sum(len({i for i, _ in got} & {i for i, _ in true_neighbours(vectors, query, 20)})
               for query, got in found.items())
    assert hits >= 0.9 * 20 * len(found)


def test_clustered_vectors_need_few_partitions():
    sample = np.random.default_rng(1).permutation(clustered(3000).astype(float))
    assert fit_router(sample, 12, 20, 0.95).visits <= 5


def test_fewer_candidates_than_asked_for_and_none(spark):
    few = table(spark, clustered(5))
    assert [len(x) for x in found_neighbours(nearest_neighbours(few, F.lit(True))).values()] == [4] * 5
    assert nearest_neighbours(few.limit(0), F.lit(True)).count() == 0
    assert nearest_neighbours(few, F.lit(False)).count() == 0


def plain_codes(vectors, parts, entries, rounds):
    whole = np.floor(vectors.astype(float) * 256).astype(int).reshape(len(vectors), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()
    for _ in range(rounds + 1):
        away = ((whole[:, :, None] - books[None]) ** 2).sum(axis=-1)
        codes, last = away.argmin(axis=2), books.copy()
        for part in range(parts):
            for entry in range(books.shape[1]):
                mine = whole[codes[:, part] == entry, part]
                if len(mine):
                    books[part, entry] = mine.sum(axis=0) // len(mine)
    return codes, away.min(axis=2).sum(axis=1), last


@pytest.mark.parametrize("n", [7, 500])
def test_codes_equal_plain_quantisation(spark, n):
    vectors = clustered(n)
    rows = table(spark, vectors, [row for row in odd_rows() if row[0] != 9020])
    codes, books = compress(rows, parts=4, entries=32)
    want, errors, entries = plain_codes(vectors, 4, 32, 2)
    assert (books.entries == entries).all()
    assert {r.vec_id: (list(r.codes), r.error) for r in codes.collect()} == {
        i: (want[i].tolist(), errors[i]) for i in range(n)}


def test_codes_of_odd_tables(spark):
    rows = table(spark, clustered(40))
    coded, books = compress(rows.limit(0))
    assert coded.count() == 0 and books is None
    coded, _ = compress(rows.union(rows), parts=4, keep=("code", "id"))
    assert coded.columns == ["vec_id", "code", "id", "codes", "error"]
    assert coded.count() == 80 and coded.distinct().count() == 40
    huge = spark.createDataFrame([(1, [3e38, -3e38]), (2, [0.0, 0.0])], "vec_id long, embedding array<double>")
    assert {r.error for r in compress(huge, parts=2)[0].collect()} == {0}
    with pytest.raises(ValueError):
        compress(rows, parts=3)


def test_reports_have_their_columns(spark, small):
    codes = vector_code_report(spark, small)
    assert dict(codes.dtypes) == {"vec_id": "bigint", "code": "string", "error": "bigint", "label_error": "bigint",
                                  "codebooks_sha256": "string"}
    rows = codes.collect()
    labels = {r.vec_id: r.label for r in spark.read.parquet(f"{small}/embeddings.parquet").collect()}
    assert set(labels) == {r.vec_id for r in rows}
    for row in rows:
        assert row.label_error == sum(r.error for r in rows if labels[r.vec_id] == labels[row.vec_id])
        assert len(bytes.fromhex(row.code)) == 16
    assert len({r.codebooks_sha256 for r in rows}) == 1
    assert len(rows[0].codebooks_sha256) == len(hashlib.sha256().hexdigest())
    near = neighbour_report(spark, small)
    assert dict(near.dtypes) == {"query_id": "bigint", "rank": "int", "vec_id": "bigint", "score": "double"}
    assert near.count() == 20 * sum(i % 20 == 0 for i in labels)
