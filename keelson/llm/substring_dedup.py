"""Exact removal of repeated passages with a distributed merge sort of suffixes.

A byte is removed if a string of ``LENGTH`` bytes that covers it also starts in a
document with a smaller id. Strings are judged on the input and never cross
documents.

Suffixes are compared on their first ``LENGTH`` bytes. Sorting all of them would move
about fifty times the text, so only those that can matter take part:

1. Documents are packed into blocks of a few MB, written once.
2. A string's anchor is the smallest hash of its ``GRAM``-byte parts, so equal strings
   have equal anchors. Anchors are exchanged as packed hashes; a string whose anchor
   occurs in one document only can't be repeated.
3. Of the others, a block first sorts those whose anchor lies at either end, about one
   in fourteen. Which ones these are depends on the string alone, so all copies agree.
   If two neighbours are repeated, so is all the text between them.
4. Where a neighbour isn't, the strings in the gap are open. If an earlier document
   holds the anchor of an open string, the strings of that anchor are asked for. The first
   copy of a passage is open throughout, but nothing asks for most of it.
5. Hashes of the strings asked for are exchanged in turn, and a second sort takes those
   that two documents hold.

Between these steps a block's findings travel as two sets of places, so no step repeats
the work of an earlier one.

In each sort a block makes one sorted run of its distinct strings, each with the
smallest id that holds it. Runs are cut at common splitters, compressed, and merged by a
stable sort that takes sorted stretches as they are.

A frequent passage costs one string per block, however many documents share it. Null
and empty texts have nothing to remove; rows that repeat an id are not smaller than
each other. A document is handled in one task, with memory of about 150 times its size.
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

from keelson.llm.common import Steps, as_bytes, map_rows, shuffles_removed, staged, tables_of

LENGTH = 50
GRAM = 24
BLOCK_BYTES = 3 << 20
#: Strings that choose the splitters between merge tasks.
SAMPLE = 20_000
PART = "block long, kind int, part int, data binary"
#: Kinds of rows: a block's documents, its places found so far, and what it was told in the last step.
TEXTS, PLACES, TOLD = range(3)
#: What a block tells of an anchor or string: the lower bits of its hash, and whether two documents of the block hold it.
HELD = np.dtype([("low", np.uint32), ("twice", np.bool_)])
#: Of an anchor: its lower bits, the smallest id that holds it, and the largest id with an open string of it.
OPEN = np.dtype([("low", np.uint32), ("least", np.int64), ("most", np.int64)])
#: A string met in a merge: whether a smaller id holds it too, its run, and its place in the run.
MERGED = np.dtype([("later", np.bool_), ("run", np.int32), ("place", np.int64)])
NO_ID = -(1 << 63)
#: Places whose anchors are made at once, so that the arrays stay in the processor's cache.
SLICE = 1 << 14
#: Bits of a hash that give way to the document's place in its block, and bits that find a hash in a table.
DOC_BITS, TABLE_BITS = np.uint64(16), 20
#: Strings in arrays end in a byte 1, because NumPy ignores zeros at the end.
STRING = np.dtype(f"S{LENGTH + 1}")
MIX = np.uint64(0x9E3779B97F4A7C15)


def pack(data: bytes) -> bytes:
    return zstandard.compress(data, 3)


def unpack(data: bytes) -> bytes:
    return zstandard.decompress(data)


def blocks_of(docs: DataFrame) -> DataFrame:
    """Documents ``(id, text)`` packed into blocks, in ascending order of id within a block."""
    def rows(found: Iterator[tuple]) -> Iterator[tuple]:
        held, size = [], 0
        for key, text in found:
            held.append((key, text))
            size += len(text)
            if size >= BLOCK_BYTES or len(held) == 1 << 16:
                yield block(held)
                held, size = [], 0
        if held:
            yield block(held)

    def block(held: list[tuple]) -> tuple:
        held.sort(key=operator.itemgetter(0))
        head = np.array([(key, len(text)) for key, text in held], np.int64)
        return uuid.uuid4().int >> 65, TEXTS, 0, pack(
            len(held).to_bytes(8, "little") + head.tobytes() + b"".join(text for _, text in held))

    return staged(map_rows(docs, rows, PART, out_rows=8), "blocks")


def texts_of(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The documents of a block: their ids, their sizes, and all bytes in a row."""
    data = unpack(data)
    n = int.from_bytes(data[:8], "little")
    head = np.frombuffer(data, np.int64, 2 * n, 8).reshape(n, 2)
    return head[:, 0], head[:, 1], np.frombuffer(data, np.uint8, offset=8 + 16 * n)


def _eights(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every place on, as numbers."""
    return np.ndarray(len(text) - 7, np.uint64, text, strides=(1,))


def string_anchors(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each string start: the anchor, and whether the anchor lies at either end."""
    if len(text) < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    eight = _eights(text) * MIX
    eight ^= eight >> np.uint64(31)
    gram = (eight[:-16] * MIX + eight[8:-8]) * MIX + eight[16:]
    gram ^= gram >> np.uint64(33)
    gram *= MIX
    least = gram
    for step in (1, 2, 4, 8, 11):
        least = np.minimum(least[:-step], least[step:])
    # The smallest hashes are all small; mixed once more, they spread over the whole range.
    return least * MIX, (least == gram[:len(least)]) | (least == gram[len(gram) - len(least):])


def string_hashes(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the whole string at each start."""
    found = np.zeros(len(starts), np.uint64)
    if len(starts):
        eight = _eights(text)
        for offset in (*range(0, LENGTH - 8, 8), LENGTH - 8):
            found = (found ^ eight[starts + offset]) * MIX
            found ^= found >> np.uint64(32)
    return found * MIX


def sliced_anchors(sizes: np.ndarray, text: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first place, anchors, anchor at either end, string within one document) for the places of a block, slice by slice."""
    crossing = np.minimum(sizes, LENGTH - 1)
    inside = np.repeat(np.tile([True, False], len(sizes)), np.stack([sizes - crossing, crossing], axis=1).ravel())
    for at in range(0, len(text) - LENGTH + 1, SLICE):
        anchors, at_end = string_anchors(text[at:at + SLICE + LENGTH - 1])
        yield at, anchors, at_end, inside[at:at + len(anchors)]


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where any of the columns differs from the value before; the first place always counts."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def _lengths(starts: np.ndarray, n: int) -> np.ndarray:
    """Lengths of the stretches of n values that begin at the starts."""
    return np.diff(np.append(starts, n))


def _lower(hashes: np.ndarray) -> np.ndarray:
    """The bits of hashes that are sent; the top ones choose the part."""
    return (hashes >> DOC_BITS).astype(np.uint32)


def holders(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct hashes, with the first and the last document of the block that holds each."""
    keys = np.sort((hashes >> DOC_BITS << DOC_BITS) | docs)
    hashes, docs = keys >> DOC_BITS << DOC_BITS, keys.astype(np.uint16)
    starts = _changes(hashes)
    return hashes[starts], docs[starts], docs[starts + _lengths(starts, len(keys)) - 1]


def by_part(block: int, parts: int, anchors: np.ndarray, told: np.ndarray) -> Iterator[tuple]:
    """Rows of what a block tells of its sorted distinct anchors, one for each part of the hash range."""
    part = ((anchors >> np.uint64(40)) * np.uint64(parts)) >> np.uint64(24)
    told["low"] = _lower(anchors)
    for at, (a, b) in enumerate(itertools.pairwise(np.searchsorted(part, np.arange(parts + 1)))):
        if a < b:
            yield block, TOLD, at, told[a:b].tobytes()


def exchange(told: DataFrame, parts: int, form: np.dtype, wanted, steps: Steps, name: str) -> DataFrame:
    """For each block, those of its anchors that are wanted by what all blocks told.

    ``wanted(rows, starts)`` judges each anchor; its rows begin at its start. Rows of places pass unchanged.
    """
    def meet(found: Iterator[tuple]) -> Iterator[tuple]:
        for part, group in itertools.groupby(found, key=operator.itemgetter(2)):
            owners = []
            for row in group:
                if row[1] == PLACES:
                    yield row
                else:
                    owners.append((row[0], np.frombuffer(row[3], form)))
            rows = np.concatenate([np.zeros(0, form), *(own for _, own in owners)])
            if not len(rows):
                continue
            # Sorting numbers that end in the row's place is faster than an indirect sort.
            order = np.sort((rows["low"].astype(np.uint64) << np.uint64(32)) | np.arange(len(rows), dtype=np.uint64)).astype(
                np.uint32)
            rows = rows[order]
            starts = _changes(rows["low"])
            hit = np.zeros(len(rows), bool)
            hit[order] = np.repeat(wanted(rows, starts), _lengths(starts, len(rows)))
            at = 0
            for block, own in owners:
                kept = own["low"][hit[at:at + len(own)]]
                at += len(own)
                if len(kept):
                    yield block, TOLD, part, kept.tobytes()

    return steps.staged(map_rows(told.repartition(parts, "part").sortWithinPartitions("part"), meet, PART, out_rows=256), name)


def tell_held(block: int, parts: int, hashes: np.ndarray, docs: np.ndarray) -> Iterator[tuple]:
    """Rows that tell the hashes of a block, given with the document of each."""
    hashes, first, last = holders(hashes, docs)
    told = np.zeros(len(hashes), HELD)
    told["twice"] = first != last
    yield from by_part(block, parts, hashes, told)


def _in_two_documents(rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return (_lengths(starts, len(rows)) > 1) | np.logical_or.reduceat(rows["twice"], starts)


def shared_anchors(blocks: DataFrame, parts: int, steps: Steps) -> DataFrame:
    """For each block, its anchors that occur in two documents or more."""
    def tell(found: Iterator[tuple]) -> Iterator[tuple]:
        for block, _, _, data in found:
            _, sizes, text = texts_of(data)
            owner = np.repeat(np.arange(len(sizes), dtype=np.uint16), sizes)
            hashes, docs = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint16)]
            for at, anchors, _, inside in sliced_anchors(sizes, text):
                starts = _changes(anchors, inside, own := owner[at:at + len(anchors)])
                starts = starts[inside[starts]]
                hashes.append(anchors[starts])
                docs.append(own[starts])
            yield from tell_held(block, parts, np.concatenate(hashes), np.concatenate(docs))

    return exchange(map_rows(blocks, tell, PART, out_rows=256), parts, HELD, _in_two_documents, steps, "anchors")


def asked_anchors(blocks: DataFrame, sorted_ends: DataFrame, parts: int, steps: Steps) -> DataFrame:
    """For each block, its anchors of strings that are open in a document after the first that holds the anchor."""
    def tell(block: Block) -> Iterator[tuple]:
        ends, inner = block.places
        repeated = block.repeated(ends)
        anchors, docs = block.anchors_at(inner), block.owner[inner]
        starts = _changes(anchors, docs)
        held, first, _ = holders(anchors[starts], docs[starts])
        still = np.flatnonzero(open_strings(inner, repeated))
        still = still[_changes(anchors[still], docs[still])]
        opened, _, last = holders(anchors[still], docs[still])
        told = np.zeros(len(held), OPEN)
        # Documents are in order of id.
        told["least"], told["most"] = block.ids[first], NO_ID
        told["most"][np.searchsorted(held, opened)] = block.ids[last]
        yield block.key, PLACES, block.key % parts, block.packed(repeated, inner)
        yield from by_part(block.key, parts, held, told)

    return exchange(by_block(blocks, sorted_ends, tell, PART), parts, OPEN, lambda rows, starts: np.maximum.reduceat(
        rows["most"], starts) > np.minimum.reduceat(rows["least"], starts), steps, "asked-anchors")


def shared_strings(blocks: DataFrame, asked: DataFrame, parts: int, steps: Steps) -> DataFrame:
    """For each block, hashes of the strings asked for that occur in two documents or more."""
    def tell(block: Block) -> Iterator[tuple]:
        repeated, inner = block.places
        wanted = inner[Known(block.told).has_each(block.anchors_at(inner))]
        yield block.key, PLACES, block.key % parts, block.packed(repeated, wanted)
        yield from tell_held(block.key, parts, string_hashes(block.text, wanted), block.owner[wanted])

    return exchange(by_block(blocks, asked, tell, PART), parts, HELD, _in_two_documents, steps, "shared-strings")


class Known:
    """Hashes that a block was told, by their lower bits."""

    def __init__(self, rows: list[tuple]):
        self.low = np.sort(np.concatenate([np.zeros(0, np.uint32), *(np.frombuffer(data, np.uint32) for _, data in rows)]))
        # Most hashes that aren't known end at this table, which fits the processor's cache.
        self.table = np.zeros(1 << TABLE_BITS, bool)
        self.table[self.low >> (32 - TABLE_BITS)] = True

    def has(self, hashes: np.ndarray) -> np.ndarray:
        """Which hashes are known."""
        low = _lower(hashes)
        found = self.table[low >> (32 - TABLE_BITS)]
        likely = np.flatnonzero(found)
        low = low[likely]
        found[likely] = self.low[np.minimum(np.searchsorted(self.low, low), len(self.low) - 1)] == low
        return found

    def has_each(self, anchors: np.ndarray) -> np.ndarray:
        """Which anchors are known; neighbours mostly share theirs, so each stretch is looked up once."""
        starts = _changes(anchors)
        return np.repeat(self.has(anchors[starts]), _lengths(starts, len(anchors)))


class Block:
    """A block's documents, and what the last step left: two sets of places, and what the block was told."""

    def __init__(self, key: int, rows: list[tuple]):
        """``rows``: (kind, part, data) of the block, by kind."""
        self.key = key
        self.ids, self.sizes, self.text = texts_of(rows[0][2])
        #: For each byte, its document's place among the ids.
        self.owner = np.repeat(np.arange(len(self.ids), dtype=np.uint16), self.sizes)
        self.places = [self._unpacked(data) for kind, _, data in rows if kind == PLACES]
        self.places = self.places[0] if self.places else None
        self.told = [(part, data) for kind, part, data in rows if kind == TOLD]

    def packed(self, *places: np.ndarray) -> bytes:
        """Sets of places as one bit for each byte of text."""
        marks = np.zeros((len(places), len(self.text)), bool)
        for row, each in zip(marks, places, strict=True):
            row[each] = True
        return pack(np.packbits(marks, axis=1).tobytes())

    def _unpacked(self, data: bytes) -> list[np.ndarray]:
        marks = np.frombuffer(unpack(data), np.uint8).reshape(2, -1)
        return [np.flatnonzero(np.unpackbits(row, count=len(self.text)).view(bool)) for row in marks]

    def candidates(self) -> tuple[np.ndarray, np.ndarray]:
        """Strings whose anchor the block was told: those with it at either end, and the inner ones."""
        known = Known(self.told)
        ends, inner = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for at, anchors, at_end, inside in sliced_anchors(self.sizes, self.text):
            can = known.has_each(anchors) & inside
            ends.append(np.flatnonzero(can & at_end) + at)
            inner.append(np.flatnonzero(can & ~at_end) + at)
        return np.concatenate(ends), np.concatenate(inner)

    def anchors_at(self, places: np.ndarray) -> np.ndarray:
        """The anchors of the strings at sorted places."""
        found, done = [np.zeros(0, np.uint64)], 0
        for at in range(0, len(self.text) - LENGTH + 1, SLICE):
            until = int(np.searchsorted(places, at + SLICE))
            if until > done:
                found.append(string_anchors(self.text[at:at + SLICE + LENGTH - 1])[0][places[done:until] - at])
            done = until
        return np.concatenate(found)

    def run(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct strings at the places, sorted; the smallest id that holds each; each place's string in this order."""
        strings = np.ones((len(places), LENGTH + 1), np.uint8)
        if len(places):
            strings[:, :LENGTH] = np.lib.stride_tricks.sliding_window_view(self.text, LENGTH)[places]
        strings = strings.view(STRING).ravel()
        # Numbers sort fast; the second sort finds most strings in place.
        order = np.argsort(strings.view(np.uint8).reshape(-1, LENGTH + 1)[:, :8].copy().view(">u8").ravel().astype(np.uint64))
        order = order[np.argsort(strings[order], kind="stable")]
        strings = strings[order]
        starts = _changes(strings)
        run_places = np.empty(len(strings), np.int64)
        run_places[order] = np.repeat(np.arange(len(starts)), _lengths(starts, len(strings)))
        # Documents are in order of id.
        return strings[starts], self.ids[np.minimum.reduceat(self.owner[places[order]], starts)], run_places

    def repeated(self, places: np.ndarray) -> np.ndarray:
        """Those of the sorted places whose string an earlier document holds, by this block and what a merge told."""
        _, least, run_places = self.run(places)
        # A string met in an earlier document of another block is repeated here for all ids.
        for at, data in self.told:
            least[at + np.frombuffer(data, np.int32)] = NO_ID
        return places[least[run_places] < self.ids[self.owner[places]]]


def open_strings(inner: np.ndarray, repeated: np.ndarray) -> np.ndarray:
    """Which inner strings don't lie between two repeated neighbours close to each other."""
    if not len(repeated):
        return np.ones(len(inner), bool)
    after = np.searchsorted(repeated, inner)
    between = (after > 0) & (after < len(repeated))
    gap = repeated[np.minimum(after, len(repeated) - 1)] - repeated[np.maximum(after - 1, 0)]
    return ~(between & (gap <= LENGTH))


def front_code(strings: np.ndarray, ids: np.ndarray) -> bytes:
    """A sorted run of distinct strings and their ids; compression leaves little of what neighbours share."""
    return pack(len(ids).to_bytes(4, "little") + ids.tobytes() + strings.tobytes())


def read_run(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(strings, ids) of a coded run."""
    data = unpack(data)
    n = int.from_bytes(data[:4], "little")
    return np.frombuffer(data, STRING, n, 4 + 8 * n), np.frombuffer(data, np.int64, n, 4)


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """All strings of sorted runs in order, as ``MERGED`` tells them."""
    strings, ids = map(np.concatenate, zip(*runs, strict=True))
    order = np.argsort(strings, kind="stable")
    starts = _changes(strings[order])
    ids = ids[order]
    sizes = np.array([len(own) for _, own in runs])
    merged = np.empty(len(order), MERGED)
    merged["later"] = ids > np.repeat(np.minimum.reduceat(ids, starts), _lengths(starts, len(ids)))
    merged["run"] = np.repeat(np.arange(len(runs)), sizes)[order]
    merged["place"] = order - (np.cumsum(sizes) - sizes)[merged["run"]]
    return merged


def by_block(blocks: DataFrame, last: DataFrame, rows, schema: str) -> DataFrame:
    """Run ``rows(Block)`` over each block with what the last step found of it."""
    def run(found: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in itertools.groupby(found, key=operator.itemgetter(0)):
            yield from rows(Block(key, [row[1:] for row in group]))

    return map_rows(blocks.union(last).repartition("block").sortWithinPartitions("block", "kind"), run, schema)


def first_strings(block: Block) -> tuple[np.ndarray, list[np.ndarray]]:
    """The places to sort first, and the places to keep."""
    ends, inner = block.candidates()
    return ends, [ends, inner]


def second_strings(block: Block) -> tuple[np.ndarray, list[np.ndarray]]:
    """The places that the first sort left open and whose string two documents seem to hold, and the places to keep."""
    repeated, asked = block.places
    asked = asked[Known(block.told).has(string_hashes(block.text, asked))]
    return asked, [repeated, asked]


def sort_strings(blocks: DataFrame, last: DataFrame, chosen, splitters: list[bytes], steps: Steps) -> DataFrame:
    """Merge the blocks' runs of ``chosen`` strings; for each block, the places in its run that smaller ids hold elsewhere."""
    tasks = len(splitters) + 1
    cutters = np.array([string + b"\1" for string in splitters], STRING)

    def send(block: Block) -> Iterator[tuple]:
        places, kept = chosen(block)
        yield block.key, block.key % tasks, -1, block.packed(*kept)
        strings, ids, _ = block.run(places)
        cuts = [0, *np.searchsorted(strings, cutters).tolist(), len(strings)]
        for task, (a, b) in enumerate(itertools.pairwise(cuts)):
            if a < b:
                yield block.key, task, a, front_code(strings[a:b], ids[a:b])

    def merge(found: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in itertools.groupby(found, key=operator.itemgetter(1)):
            owners, runs = [], []
            for block, _, start, data in group:
                if start < 0:
                    yield block, PLACES, 0, data
                else:
                    owners.append((block, start))
                    runs.append(read_run(data))
            if not runs:
                continue
            merged = merge_runs(runs)
            later = merged[merged["later"]]
            later = later[np.argsort(later["run"], kind="stable")]
            cuts = np.searchsorted(later["run"], np.arange(len(runs) + 1))
            for (block, start), (a, b) in zip(owners, itertools.pairwise(cuts.tolist()), strict=True):
                if a < b:
                    yield block, TOLD, start, later["place"][a:b].astype(np.int32).tobytes()

    runs = by_block(blocks, last, send, "block long, task int, start int, data binary")
    return steps.staged(map_rows(runs.repartition(tasks, "task").sortWithinPartitions("task"), merge, PART,
                                 out_rows=256), "repeated-strings")


def repeated_bytes(n: int, starts: np.ndarray) -> np.ndarray:
    """Which of n bytes the strings at the starts cover."""
    marks = np.zeros(n + 1, np.int64)
    np.add.at(marks, starts, 1)
    np.add.at(marks, starts + LENGTH, -1)
    return np.cumsum(marks[:-1]) > 0


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, kept, n_bytes, n_removed, spans)`` per document: remaining bytes and removed byte ranges.

    Documents without an id have no place in the order; they come back whole.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), as_bytes(text_col).alias("data"))
    blocks = blocks_of(texts)
    parts = max(1, blocks.count() // 2)
    rows = max(1, texts.count())
    sample = texts.where((F.length("data") >= LENGTH) & (F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < int(
        min(1.0, SAMPLE / rows) * (1 << 30)))).select(F.substring(
            "data", F.pmod(F.hash(id_col), F.length("data") - LENGTH + 1) + 1, F.lit(LENGTH)).alias("string"))
    strings = sorted({bytes(row["string"]) for row in sample.collect()})
    splitters = sorted({strings[i * len(strings) // parts] for i in range(1, parts)}) if strings else []
    with shuffles_removed(docs.sparkSession):
        steps = Steps(docs.sparkSession)
        last = sort_strings(blocks, shared_anchors(blocks, parts, steps), first_strings, splitters, steps)
        last = shared_strings(blocks, asked_anchors(blocks, last, parts, steps), parts, steps)
        last = sort_strings(blocks, last, second_strings, splitters, steps)

    def finish(block: Block) -> Iterator[tuple]:
        repeated, asked = block.places
        all_gone, end = repeated_bytes(len(block.text), np.concatenate([repeated, block.repeated(asked)])), 0
        for key, size in zip(block.ids.tolist(), block.sizes.tolist(), strict=True):
            text, gone = block.text[end:end + size], all_gone[end:end + size]
            end += size
            if gone.any():
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]))).reshape(-1, 2).tolist()
                yield key, text[~gone].tobytes(), size, int(gone.sum()), [{"start": a, "end": b} for a, b in edges]
            else:
                yield key, text.tobytes(), size, 0, []

    found = by_block(blocks, last, finish, f"`{id_col}` long, kept binary, n_bytes long, n_removed long, "
                     "spans array<struct<start: long, end: long>>")
    data = as_bytes(text_col)
    return found.union(docs.where(F.col(id_col).isNull()).select(
        F.col(id_col).cast("long"), data, F.length(data).cast("long"), F.lit(0).cast("long"),
        F.array().cast("array<struct<start: long, end: long>>")))


def substring_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and spans removed from every document, and a digest of what remains."""
    return remove_repeats(tables_of(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
