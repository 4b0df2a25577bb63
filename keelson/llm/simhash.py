"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint is the bitwise majority over the XXH64 hashes of a text's word
shingles. Two documents are linked if their fingerprints differ in at most
three bits, and a link may run through other documents.

How pairs are found without comparing all of them: a 64-bit fingerprint is cut
into two 32-bit segments. If two fingerprints differ in three bits or fewer,
one segment differs in at most one bit. Every fingerprint is therefore looked
up under each segment itself and under the segment with one set bit cleared
(of two segments one bit apart, one is the other with a bit cleared). Rows that
meet under a key are verified on all 64 bits.

Only distinct fingerprints take part, so exact copies cost nothing. A key that
many distinct fingerprints share is cut again, into the halves of the other
segment, so that no task ever compares a large group; within a group, a search
emits one link per fingerprint found, never all pairs.

Null and empty texts have fingerprint zero and link like any other. Repeated
rows are kept. The results do not depend on the order of rows.
"""

from __future__ import annotations

import itertools
import operator
from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.common import as_bytes, map_arrays, map_rows, staged, tables_of
from keelson.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Fingerprints that may be compared with each other under one key.
GROUP_ROWS = 4096
#: Shingles hashed at once, which bounds memory for very long texts.
BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: A-Z lowered, repeated shingles counted each time."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(sizes) - 1
    starts = ends - sizes + 1
    n = max(1, len(words) - shingle_words + 1)
    first, last = starts[:n].tolist(), ends[-n:].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in
                           zip(first[at:at + BLOCK], last[at:at + BLOCK], strict=True)], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fp)`` for every row, ``fp`` as a signed 64-bit number."""
    id_type = docs.select(id_col).schema[0].dataType.simpleString()

    def rows(texts: Iterator[tuple]) -> Iterator[tuple]:
        for key, text in texts:
            value = fingerprint(text)
            yield key, value - (value >> 63 << 64)

    return map_rows(docs.select(F.col(id_col), as_bytes(text_col)), rows,
                    f"`{id_col}` {id_type}, fp long")


def _with_cleared(value: np.ndarray, low: int, high: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bits low to high of each value, then those with one set bit cleared: (rows, segment)."""
    mask = np.uint64((1 << high) - (1 << low))
    segment = value & mask
    yield np.arange(len(value)), segment
    for bit in range(low, high):
        flag = np.uint64(1 << bit)
        rows = np.flatnonzero(segment & flag)
        yield rows, segment[rows] ^ flag


def _keys(value: np.ndarray, base: np.ndarray | int, cuts: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Lookup keys of each value under the cuts, mixed with a base key; the lowest bit names the cut."""
    keys, values = [], []
    for at, (low, high) in enumerate(cuts):
        for rows, segment in _with_cleared(value, low, high):
            of = base[rows] if isinstance(base, np.ndarray) else np.uint64(base)
            mixed = (segment ^ (segment >> np.uint64(29)) ^ (of * np.uint64(5))) * np.uint64(0xFF51AFD7ED558CCD)
            mixed ^= mixed >> np.uint64(32)
            keys.append((mixed << np.uint64(1)) | np.uint64(at))
            values.append(value[rows])
    return np.concatenate(keys).view(np.int64), np.concatenate(values).view(np.int64)


def _halves(fp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return _keys(fp.astype(np.int64).view(np.uint64), 0, ((0, 32), (32, 64)))


def _quarters(key: np.ndarray, fp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Finer keys for rows that share one half: the other half, cut in two."""
    key, fp = (x.astype(np.int64).view(np.uint64) for x in (key, fp))
    upper = (key & np.uint64(1)).astype(bool)
    parts = [_keys(fp[rows], key[rows], cuts) for rows, cuts in
             ((~upper, ((32, 48), (48, 64))), (upper, ((0, 16), (16, 32))))]
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def _links(group: list[int], max_bits: int) -> Iterator[tuple[int, int, bool]]:
    """One link for each value that a search over near neighbours reaches in the group."""
    waiting = np.unique(np.array(group, np.int64)).view(np.uint64)
    while len(waiting) > 1:
        front, waiting = [waiting[0]], waiting[1:]
        while front and len(waiting):
            value = front.pop()
            near = np.bitwise_count(waiting ^ value) <= max_bits
            if near.any():
                found, waiting = waiting[near], waiting[~near]
                front.extend(found)
                yield from ((int(value.view(np.int64)), x, False) for x in found.view(np.int64).tolist())


def _lookup(probes: DataFrame, max_bits: int, most: int | None) -> DataFrame:
    """Links among the rows that share a key; groups over ``most`` rows come back as they are.

    Result: ``(a, b, open)``. An open row is (key, fingerprint) of a group too
    large to compare; such groups stream through, so memory stays bounded.
    """
    def rows(ordered: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in itertools.groupby(ordered, key=operator.itemgetter(0)):
            held = [fp for _, fp in itertools.islice(group, most)]
            more = next(group, None)
            if more is None:
                if len(held) > 1:
                    yield from _links(held, max_bits)
            else:
                yield from ((key, fp, True) for fp in held)
                yield from ((*row, True) for row in itertools.chain([more], group))

    return map_rows(probes.repartition("key").sortWithinPartitions("key"), rows,
                    "a long, b long, open boolean")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fp, component_id)`` per row: the fingerprint and the least id reachable over links."""
    fps = staged(fingerprints(docs, id_col, text_col), "fingerprints")
    distinct = fps.groupBy("fp").agg(F.min(id_col).alias("first_id"))
    probes = map_arrays(distinct.select("fp"), _halves, "key long, fp long")
    found = staged(_lookup(probes, MAX_BITS, GROUP_ROWS), "links")
    finer = map_arrays(found.where("open").select("a", "b"), _quarters, "key long, fp long")
    edges = found.where("not open").union(_lookup(finer, MAX_BITS, None)).select("a", "b")
    roots = connected_components(edges)
    rooted = staged(distinct.join(roots, distinct["fp"] == roots["node"], "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")), "roots")
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    ids = rooted.join(least, "root").select(F.col("fp").alias("of_fp"), "component_id")
    return fps.join(ids, fps["fp"] == ids["of_fp"]).select(id_col, "fp", "component_id")


def near_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and component of every document."""
    found = near_duplicates(tables_of(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        "component_id")
