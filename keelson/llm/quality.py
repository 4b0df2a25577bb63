"""Quality rules: counted signals plus a calibrated n-gram classifier.

Every text gets a few exact counts (words, symbols, repeated lines and word
windows). Texts that pass the count rules are judged by two logistic
regressions over hashed word, word-pair and character n-grams: one for the
label ``quality``, one for ``toxic``. Both are trained on labelled rows, their
scores calibrated to probabilities on rows held out from training, and compared
with fixed thresholds.

The training sample is bounded: at most about ``TRAIN_DOCS`` labelled
documents, chosen by a hash of their id, and for each its whole text. All
documents are scored on their whole texts, in Arrow batches.

A null text has no words and fails the count rules. Labels that are null, or
whose document is missing, are not used. Repeated rows are judged alike. Without
labels of both classes a classifier passes every text.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.common import as_bytes, map_rows, tables_of, word_hashes
from keelson.session import ship_package

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_QUALITY = 0.5
MAX_TOXIC = 0.3
TRAIN_DOCS = 2000
HASH_BITS = 18
CHAR_NGRAM = 5
SYMBOLS = b"#*$%&|<>"
#: Characters hashed at once, which bounds memory for very long texts.
BLOCK = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)


def signals(text: bytes, words: list[bytes], hashes: np.ndarray) -> tuple[int, int, int, int, int]:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of a text."""
    chars = len(b"".join(words).decode("utf-8", "replace"))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    repeated = 0
    if len(words) >= 3:
        windows = (hashes[:-2] * MIX + hashes[1:-1]) * MIX + hashes[2:]
        order = np.argsort(windows)
        same = windows[order][1:] == windows[order][:-1]
        twice = np.zeros(len(windows), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        covered = np.zeros(len(words), bool)
        for at in range(3):
            covered[at:at + len(twice)] |= twice
        repeated = int(covered.sum())
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated


def base_rule_fails(n_words: int, n_repeat_words: int) -> bool:
    """Too short, or most words lie in repeated windows."""
    return n_words < MIN_WORDS or 100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words


def char_slots(text: bytes) -> Iterator[np.ndarray]:
    """Slots of the character n-grams of a text, block by block."""
    data = np.frombuffer(text, np.uint8)
    shift = np.uint64(64 - HASH_BITS)
    for at in range(0, max(0, len(data) - CHAR_NGRAM + 1), BLOCK):
        part = data[at:at + BLOCK + CHAR_NGRAM - 1].astype(np.uint64)
        gram = np.zeros(len(part) - CHAR_NGRAM + 1, np.uint64)
        for k in range(CHAR_NGRAM):
            gram = (gram << np.uint64(8)) | part[k:k + len(gram)]
        yield ((gram * MIX) >> shift).astype(np.int64)


def word_slots(hashes: np.ndarray) -> np.ndarray:
    """Slots of the distinct words and word pairs of a text."""
    pairs = (hashes[:-1] * MIX) ^ hashes[1:]
    return (np.unique(np.concatenate([hashes, pairs]) * MIX) >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def features(text: bytes, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sparse row for training: character n-grams by share, then words by presence."""
    slots = np.concatenate([*char_slots(text), np.zeros(0, np.int64)])
    chars, counts = np.unique(slots, return_counts=True)
    words = word_slots(hashes)
    return (np.concatenate([chars, words + (1 << HASH_BITS)]).astype(np.int32),
            np.concatenate([CHAR_SCALE * counts / max(1, len(slots)), np.full(len(words), WORD_SCALE)]).astype(np.float32))


#: Relative weight of the two groups of features.
CHAR_SCALE, WORD_SCALE = 30.0, 0.3
#: Features found in fewer labelled documents are left out, however many documents there are.
LEAST_DOCS = 3
#: Rows that training handles at once.
FIT_ROWS = 128
#: Standard errors by which a feature's log odds are drawn towards zero, so that rare words
#: count if they tell the classes apart, and chance finds don't.
DOUBT = 3.0


@dataclasses.dataclass
class Classifier:
    """Weights over hashed slots and the calibration of their sum."""

    chars: np.ndarray
    words: np.ndarray
    slope: float
    offset: float

    def probability(self, text: bytes, words: np.ndarray) -> float:
        total, n = 0.0, 0
        for slots in char_slots(text):
            total, n = total + float(self.chars[slots].sum()), n + len(slots)
        score = WORD_SCALE * float(self.words[words].sum()) + CHAR_SCALE * total / max(1, n)
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.slope * score + self.offset))))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray,
        rounds: int = 60, decay: float = 1e-4) -> Classifier | None:
    """Adam on the class-balanced log loss; calibrated on every fourth row, held out."""
    if not len(labels) or labels.min() == labels.max():
        return None
    held = np.arange(len(labels)) % 4 == 3
    if len(labels) < 40 or len(np.unique(labels[held])) < 2:
        held[:] = False
    size = 1 << HASH_BITS
    enough = np.zeros(2 * size, np.int64)
    for slots, _ in rows:
        enough += np.bincount(slots, minlength=2 * size)
    enough = enough >= LEAST_DOCS
    # Numbers the features left from 0, by a table rather than by sorting all entries.
    columns, number = np.flatnonzero(enough), np.cumsum(enough, dtype=np.int32) - 1
    # Rows are handled a few at a time, which bounds the memory beyond the entries themselves.
    parts = []
    for at in range(0, len(rows), FIT_ROWS):
        some = rows[at:at + FIT_ROWS]
        slots, values = (np.concatenate(x) for x in zip(*some, strict=True))
        owner = np.repeat(np.arange(at, at + len(some), dtype=np.int32), [len(x) for x, _ in some])
        used = enough[slots]
        parts.append((number[slots[used]], values[used].astype(np.float32), owner[used]))
    seen = [np.ones(len(columns)), np.ones(len(columns))]
    for slots, _, owner in parts:
        for label in (0, 1):
            seen[label] += np.bincount(slots[~held[owner] & (labels[owner] == label)], minlength=len(columns))
    # Each feature counts by its log odds between the classes, so that telling words stand out.
    odds = np.log(seen[1] / (labels[~held].sum() + 2) / seen[0] * ((1 - labels[~held]).sum() + 2)).astype(np.float32)
    doubt = DOUBT * np.sqrt(1 / seen[0] + 1 / seen[1]).astype(np.float32)
    odds = np.sign(odds) * np.maximum(np.abs(odds) - doubt, 0)
    for slots, values, _ in parts:
        values *= odds[slots]

    def scores(weights: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for slots, values, owner in parts:
            total += np.bincount(owner, values * weights[slots], len(rows))
        return total

    def slopes(error: np.ndarray) -> np.ndarray:
        total = np.zeros(len(columns))
        for slots, values, owner in parts:
            # Adds entry by entry, so the sums don't depend on how rows are dealt.
            np.add.at(total, slots, (values * error[owner]).astype(float))
        return total.astype(np.float32)

    balance = np.where(labels == 1, 0.5 / max(1, labels[~held].sum()), 0.5 / max(1, (1 - labels[~held]).sum()))
    balance[held] = 0
    weights, first, second = (np.zeros(len(columns), np.float32) for _ in range(3))
    bias = 0.0
    for step in range(1, rounds + 1):
        error = (balance * (1 / (1 + np.exp(-np.clip(scores(weights) + bias, -50, 50))) - labels)).astype(np.float32)
        slope = slopes(error) + decay * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope * slope
        weights -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
        bias -= 0.5 * float(error.sum())
    on = held if held.any() else ~held
    slope, offset = _calibrate(scores(weights)[on] + bias, labels[on])
    full = np.zeros(2 * size, np.float32)
    full[columns] = weights * odds
    return Classifier(full[:size], full[size:], slope, offset + slope * bias)


def _calibrate(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a sigmoid from scores to probabilities (Newton steps, smoothed targets)."""
    ones = labels.sum()
    goal = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    x = np.stack([scores / (scores.std() + 1e-9), np.ones_like(scores)], axis=1)
    at = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        at -= np.linalg.solve(hessian, x.T @ (p - goal) + 1e-3 * at)
    return float(at[0] / (scores.std() + 1e-9)), float(at[1])


def train(docs: DataFrame, labels: DataFrame, train_docs: int = TRAIN_DOCS) -> dict[str, Classifier | None]:
    """Classifiers for ``quality`` and ``toxic`` from a bounded sample of labelled documents."""
    usable = labels.where("doc_id is not null and (quality is not null or toxic is not null)")
    share = min(1.0, train_docs / max(1, usable.count()))
    ids = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))).select(
        F.col("doc_id").alias("labelled_id"), F.col("quality").cast("int").alias("is_good"),
        F.col("toxic").cast("int").alias("is_toxic")).dropDuplicates(["labelled_id"])
    texts = docs.select("doc_id", as_bytes("text").alias("data"))
    # About train_docs ids, whatever the size of the labels table.
    chosen = texts.join(F.broadcast(ids), texts["doc_id"] == ids["labelled_id"]).dropDuplicates(
        ["labelled_id"]).select("labelled_id", "data", "is_good", "is_toxic")

    def rows(found: Iterator[tuple]) -> Iterator[tuple]:
        for key, text, good, toxic in found:
            hashes = word_hashes(text.split())
            if len(hashes) >= MIN_WORDS:
                slots, values = features(text, hashes)
                yield key, good, toxic, slots.tobytes(), values.astype(np.float16).tobytes()

    sample = sorted(map_rows(chosen, rows, "doc_id long, good int, toxic int, slots binary, shares binary",
                             ).toLocalIterator(), key=lambda row: row[0])
    made = {}
    for name, at in (("quality", 1), ("toxic", 2)):
        kept = [row for row in sample if row[at] in (0, 1)]
        made[name] = fit([(np.frombuffer(row[3], np.int32), np.frombuffer(row[4], np.float16))
                           for row in kept], np.array([row[at] for row in kept], float))
    return made


def verdict(text: bytes, models: dict[str, Classifier | None]) -> tuple:
    """(five counts, base rules failed, probability of quality, of toxicity, kept) of a text."""
    words = text.split()
    hashes = word_hashes(words)
    counts = signals(text, words, hashes)
    if base_rule_fails(counts[0], counts[4]):
        return *counts, True, None, None, False
    slots = word_slots(hashes)
    good = models["quality"].probability(text, slots) if models["quality"] else 1.0
    bad = models["toxic"].probability(text, slots) if models["toxic"] else 0.0
    return *counts, False, good, bad, good >= MIN_QUALITY and bad <= MAX_TOXIC


def judge(docs: DataFrame, models: dict[str, Classifier | None], id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """Counts, probabilities and verdict of every row."""
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    sent = docs.sparkSession.sparkContext.broadcast(models)

    def rows(texts: Iterator[tuple]) -> Iterator[tuple]:
        for key, text in texts:
            yield key, *verdict(text, sent.value)

    return map_rows(docs.select(F.col(id_col), as_bytes(text_col)), rows,
                    f"`{id_col}` {id_type}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                    "n_repeat_words long, base_failed boolean, quality double, toxicity double, kept boolean")


def keep_good(docs: DataFrame, models: dict[str, Classifier | None], text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns and no shuffle."""
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(models)
    at = docs.columns.index(text_col)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (text.as_py() or "" for text in batch.column(at))
            yield batch.filter(pa.array([verdict(text.encode(), sent.value)[-1] for text in texts], pa.bool_()))

    return docs.mapInArrow(rows, docs.schema)


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, probabilities and verdict of every document, with classifiers trained on its labels."""
    docs = tables_of(spark, base_dir, "documents")
    return judge(docs, train(docs, tables_of(spark, base_dir, "labels")))
