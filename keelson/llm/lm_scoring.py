"""Cross-entropy difference scoring of documents with two matched bigram models.

One model is counted on target text (documents labelled as good), the other on
all documents. Both use the same words, order and smoothing, so they differ only in
what they have seen. A document's score is the mean over its words of background
loss minus target loss, in nats: above zero, it reads more like the target text.

Every word and word pair of the corpus counts. A document is judged by what the other
documents hold: its own counts are taken out of both models first, or else labelled
documents would stand out by their rare words alone.

The counts are a distributed table that grows with the corpus:

1. Documents are packed into blocks of a few MB, written once.
2. A block counts its distinct words and pairs, and sends the counts to the parts of
   the table, which add them up.
3. Each part sends the sums of what a block holds back to the block, which scores its
   documents with them.

Words and pairs are known by 62-bit hashes. Null and empty texts have no words and a
null score. Without target text both models are the background model and every score
is zero. Repeated rows count and score each time.
"""

from __future__ import annotations

import itertools
import operator
import uuid
from collections.abc import Iterator

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.common import as_bytes, map_rows, staged, tables_of, word_hashes

#: Pseudo-counts that pull a bigram's probability towards its word's frequency.
SMOOTHING = 200.0
BLOCK_BYTES = 8 << 20
PART = "block long, kind int, part int, data binary"
TEXTS, TARGETS, COUNTS, TOTALS = range(4)
#: The last two bits of a key tell what it counts: a pair, its first word, its second word.
PAIR, BEFORE, WORD = range(3)
MIX = np.uint64(0x9E3779B97F4A7C15)
START = np.uint64(0xD1B54A32D192ED03)


def pack(numbers: np.ndarray) -> bytes:
    """Rows of 64-bit numbers, compressed by bytes of equal weight."""
    return zstandard.compress(np.ascontiguousarray(numbers.reshape(-1).view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def unpack(data: bytes, rows: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.int64).reshape(rows, -1)


def blocks_of(docs: DataFrame, id_type: str) -> DataFrame:
    """Documents ``(id, data)`` packed into blocks, with their ids beside them."""
    def rows(found: Iterator[tuple]) -> Iterator[tuple]:
        keys, texts, size = [], [], 0
        for key, text in found:
            keys.append(key)
            texts.append(text)
            size += len(text)
            if size >= BLOCK_BYTES or len(keys) == 1 << 16:
                yield block(keys, texts)
                keys, texts, size = [], [], 0
        if keys:
            yield block(keys, texts)

    def block(keys: list, texts: list[bytes]) -> tuple:
        sizes = np.array([len(texts), *map(len, texts)], np.int64)
        return uuid.uuid4().int >> 65, TEXTS, 0, zstandard.compress(sizes.tobytes() + b"".join(texts), 3), keys

    return staged(map_rows(docs, rows, f"{PART}, ids array<{id_type}>", out_rows=8), "scored-texts")


def texts_of(data: bytes) -> list[bytes]:
    data = zstandard.decompress(data)
    n = int.from_bytes(data[:8], "little")
    ends = np.cumsum(np.frombuffer(data, np.int64, n + 1, 0)[1:]) + 8 * (n + 1)
    return [data[a:b] for a, b in itertools.pairwise([8 * (n + 1), *ends.tolist()])]


def gram_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the pair, the first and the second word at every word of the texts; the words of each text."""
    each = [word_hashes(text.split()) for text in texts]
    sizes = np.array([len(words) for words in each], np.int64)
    words = np.concatenate([*each, np.zeros(0, np.uint64)])
    before = np.concatenate([[START], words[:-1]])[:len(words)]
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = START
    keys = np.stack([before * MIX + words, before * MIX, words])
    return keys & ~np.uint64(3) | np.arange(3, dtype=np.uint64)[:, None], sizes


def part_cuts(keys: np.ndarray, parts: int) -> list[int]:
    """Where each part of the table begins and ends in sorted keys."""
    part = ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    return np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64)).tolist()


def _by_block(blocks: DataFrame, *others: DataFrame) -> DataFrame:
    """All that is known of each block, in one task, by kind and part."""
    for table in others:
        blocks = blocks.unionByName(table, allowMissingColumns=True)
    return blocks.repartition("block").sortWithinPartitions("block", "kind", "part")


def _read_block(rows: Iterator[tuple]) -> tuple[list[bytes], np.ndarray, list[bytes]]:
    """The texts of a block, which of them are target text, and the totals sent to it."""
    got = {kind: list(group) for kind, group in itertools.groupby(rows, key=operator.itemgetter(1))}
    texts = texts_of(got[TEXTS][0][3])
    is_target = np.zeros(len(texts), bool)
    is_target[[row[2] for row in got.get(TARGETS, [])]] = True
    return texts, is_target, [row[3] for row in got.get(TOTALS, [])]


def gram_totals(blocks: DataFrame, targets: DataFrame) -> DataFrame:
    """For each block, how often its keys occur in all texts and in target texts.

    Rows of the kind ``COUNTS`` hold each part's sums over words: words and distinct
    words, in all texts and in target texts.
    """
    parts = max(1, blocks.count() // 2)

    def count(found: Iterator[tuple]) -> Iterator[tuple]:
        for block, group in itertools.groupby(found, key=operator.itemgetter(0)):
            texts, is_target, _ = _read_block(group)
            grams, sizes = gram_keys(texts)
            keys, places, n = np.unique(grams, return_inverse=True, return_counts=True)
            wanted = places.reshape(grams.shape)[:, np.repeat(is_target, sizes)]
            n_target = np.bincount(wanted.reshape(-1), minlength=len(keys))
            for part, (a, b) in enumerate(itertools.pairwise(part_cuts(keys, parts))):
                if a < b:
                    steps = np.diff(keys[a:b], prepend=np.uint64(0)).view(np.int64)
                    yield block, COUNTS, part, pack(np.stack([steps, n[a:b], n_target[a:b]]))

    def add(found: Iterator[tuple]) -> Iterator[tuple]:
        for part, group in itertools.groupby(found, key=operator.itemgetter(2)):
            owners, told = [], []
            for block, _, _, data in group:
                told.append(unpack(data, 3))
                owners.append((block, told[-1].shape[1]))
            _, n, n_target = np.concatenate(told, axis=1)
            keys = np.concatenate([np.cumsum(own[0].view(np.uint64), dtype=np.uint64) for own in told])
            keys, places = np.unique(keys, return_inverse=True)
            sums = np.stack([np.bincount(places, x, len(keys)) for x in (n, n_target)]).astype(np.int64)
            words = sums[:, (keys & np.uint64(3)) == WORD]
            yield 0, COUNTS, part, pack(np.concatenate([words.sum(axis=1), (words > 0).sum(axis=1)]))
            for (block, size), end in zip(owners, np.cumsum([size for _, size in owners]).tolist(), strict=True):
                yield block, TOTALS, part, pack(sums[:, places[end - size:end]])

    counts = map_rows(_by_block(blocks.drop("ids"), targets), count, PART, out_rows=256)
    return staged(map_rows(counts.repartition(parts, "part").sortWithinPartitions("part"), add, PART, out_rows=256),
                  "word-pair-totals")


def losses(own: np.ndarray, seen: np.ndarray, everywhere: np.ndarray, sizes: np.ndarray,
           all_sizes: np.ndarray) -> np.ndarray:
    """Loss in nats at every word, by a model of the texts in ``seen``.

    ``seen`` and ``everywhere`` are counts of the pair, first and second word in the model's
    texts and in all texts; ``sizes`` are their (words, distinct words). ``own`` is 1
    where the document is part of the model's texts, so that its counts were taken out.
    """
    corpus = (everywhere[WORD] + 1) / (all_sizes[0] + all_sizes[1])
    prior = (seen[WORD] + sizes[1] * corpus) / (sizes[0] - own + sizes[1])
    return -np.log((seen[PAIR] + SMOOTHING * prior) / (seen[BEFORE] + SMOOTHING))


def score_texts(texts: list[bytes], is_target: np.ndarray, totals: np.ndarray, sizes: np.ndarray) -> Iterator[tuple]:
    """``(n_words, target_loss, background_loss, score)`` of each text.

    ``totals`` are the counts of the sorted distinct keys of the texts, in all and in
    target texts; ``sizes`` the (words, distinct words) of all and of target texts.
    """
    grams, lengths = gram_keys(texts)
    keys, places = np.unique(grams, return_inverse=True)
    places = places.reshape(grams.shape)
    for end, n, target in zip(np.cumsum(lengths).tolist(), lengths.tolist(), is_target.tolist(), strict=True):
        if not n:
            yield 0, None, None, None
            continue
        at = places[:, end - n:end]
        _, where, counts = np.unique(at, return_inverse=True, return_counts=True)
        own = counts[where].reshape(at.shape)
        everywhere = totals[0][at] - own
        other = float(losses(n, everywhere, everywhere, sizes[0], sizes[0]).mean())
        one = other
        if sizes[1][0]:
            one = float(losses(n * target, totals[1][at] - own * target, everywhere, sizes[1], sizes[0]).mean())
        yield n, one, other, other - one


def score(docs: DataFrame, target_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, target_loss, background_loss, score)`` of every row of ``docs``.

    ``target_ids`` has one column, the ids of the target documents.
    """
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    blocks = blocks_of(docs.select(F.col(id_col), as_bytes(text_col).alias("data")), id_type)
    wanted = target_ids.select(F.col(target_ids.columns[0]).alias("target_id")).distinct()
    placed = blocks.select("block", F.posexplode("ids").alias("part", "id"))
    # The target ids grow with the documents, so they are never broadcast: one plan at every size.
    targets = staged(placed.join(wanted.hint("merge"), placed["id"] == wanted["target_id"]).select(
        "block", F.lit(TARGETS).alias("kind"), "part", F.lit(None).cast("binary").alias("data")), "target-places")
    totals = gram_totals(blocks, targets)
    # Four numbers from each part of the table.
    sums = sum((unpack(bytes(row["data"]), 1)[0] for row in totals.where(F.col("kind") == COUNTS).select(
        "data").toLocalIterator()), np.zeros(4, np.int64))
    sizes = sums.reshape(2, 2).T

    def rows(found: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in itertools.groupby(found, key=operator.itemgetter(0)):
            group = list(group)
            keys = next(row[4] for row in group if row[1] == TEXTS)
            texts, is_target, told = _read_block(group)
            known = np.concatenate([np.zeros((2, 0), np.int64), *(unpack(data, 2) for data in told)], axis=1)
            for key, found_scores in zip(keys, score_texts(texts, is_target, known, sizes), strict=True):
                yield key, *found_scores

    return map_rows(_by_block(blocks, targets, totals.where(F.col("kind") == TOTALS)), rows,
                    f"`{id_col}` {id_type}, n_words long, target_loss double, background_loss double, score double")


def lm_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all documents, with the documents labelled good and not toxic as target text."""
    labels = tables_of(spark, base_dir, "labels")
    return score(tables_of(spark, base_dir, "documents"), labels.where("quality = 1 and toxic = 0").select("doc_id"))
