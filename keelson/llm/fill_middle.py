"""Fill-in-the-middle examples: a text cut in three, with its middle moved to the end.

A model trained on such texts learns to fill a gap from what stands on both sides.
Cuts are counted in characters, while texts are stored as UTF-8 bytes. An index of
exceptions joins the two: it holds only the characters of more than one byte, with
their places and how many bytes they add. A cut in plain ASCII is then arithmetic, and
any other is one binary search. A text is never decoded.

Whether a text stays whole, where it is cut and which order its parts take follow from
a hash of the seed and the document id, so that repeated runs give equal examples. Null
and empty texts stay whole and empty, and so do texts that hold one of the marks (their
parts could not be told apart again). Null ids count as an empty id. Repeated rows give
repeated examples, and an empty table gives no rows. Further columns are not returned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.common import as_bytes, map_rows, tables_of

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
SEED = 1
#: Of 100 texts, how many are cut, and of 100 cut texts, how many start with the suffix.
CUT_SHARE = 90
SUFFIX_FIRST_SHARE = 20


class CharIndex:
    """Converts between character and byte places of a UTF-8 text.

    ``places`` holds the character places of the multibyte characters, ``excess`` the
    bytes that those up to each place add, with a 0 in front.
    """

    def __init__(self, data: bytes):
        self.size = len(data)
        if data.isascii():
            self.places = self.ends = np.empty(0, np.int64)
            self.excess = np.zeros(1, np.int64)
            return
        codes = np.frombuffer(data, np.uint8)
        starts = np.flatnonzero(codes >= 0xC0)
        lead = codes[starts]
        added = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self.excess = np.concatenate(([0], np.cumsum(added)))
        self.places = starts - self.excess[:-1]
        self.ends = starts + added

    def __len__(self) -> int:
        return self.size - int(self.excess[-1])

    def to_byte(self, char: int) -> int:
        """Byte place at which the character of place ``char`` starts."""
        return char + int(self.excess[np.searchsorted(self.places, char)])

    def to_char(self, byte: int) -> int:
        """Character place of the character that starts at ``byte``."""
        return byte - int(self.excess[np.searchsorted(self.ends, byte)])


def _draws(seed: int, doc_id: object) -> list[int]:
    """Four numbers of 32 bits that follow from the seed and the id."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[at:at + 4], "big") for at in range(0, 16, 4)]


def rearrange(data: bytes, doc_id: object, seed: int = SEED, cut_share: int = CUT_SHARE,
              suffix_first_share: int = SUFFIX_FIRST_SHARE) -> tuple[int, str, int | None, int | None, bytes]:
    """``(characters, form, prefix characters, middle characters, example)`` of one text."""
    index = CharIndex(data)
    n = len(index)
    first, second, cut, order = _draws(seed, doc_id)
    p, s, m = (mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))
    if not n or cut % 100 >= cut_share or p in data or s in data or m in data:
        return n, PLAIN, None, None, data
    start, end = sorted((first % (n + 1), second % (n + 1)))
    a, b = index.to_byte(start), index.to_byte(end)
    prefix, middle, suffix = data[:a], data[a:b], data[b:]
    if order % 100 < suffix_first_share:
        return n, SUFFIX_FIRST, start, end - start, b"".join((s, suffix, p, prefix, m, middle))
    return n, PREFIX_FIRST, start, end - start, b"".join((p, prefix, s, suffix, m, middle))


def fill_in_middle(docs: DataFrame, seed: int = SEED, cut_share: int = CUT_SHARE,
                   suffix_first_share: int = SUFFIX_FIRST_SHARE, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``(id, n, form, prefix_chars, middle_chars, example)``: one training example for each row.

    ``prefix_chars`` and ``middle_chars`` are null where the text stays whole.
    """
    def rows(given: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, data in given:
            n, form, prefix, middle, example = rearrange(data, doc_id, seed, cut_share, suffix_first_share)
            yield doc_id, n, form, prefix, middle, example

    kind = docs.schema[id_col].dataType.simpleString()
    made = map_rows(docs.select(F.col(id_col), as_bytes(text_col)), rows,
                    f"`{id_col}` {kind}, n long, form string, prefix_chars long, middle_chars long, example binary",
                    256)
    return made.withColumn("example", F.col("example").cast("string"))


def restored(example: Column, form: Column) -> Column:
    """The text from which an example was made."""
    parts = F.substr(example, F.lit(1 + len(PREFIX)))

    def rebuilt(second: str) -> tuple[Column, Column, Column]:
        rest = F.split_part(parts, F.lit(second), F.lit(2))
        return (F.split_part(parts, F.lit(second), F.lit(1)), F.split_part(rest, F.lit(MIDDLE), F.lit(1)),
                F.split_part(rest, F.lit(MIDDLE), F.lit(2)))

    prefix, suffix, middle = rebuilt(SUFFIX)
    suffix_2, prefix_2, middle_2 = rebuilt(PREFIX)
    return (F.when(form == PREFIX_FIRST, F.concat(prefix, middle, suffix))
            .when(form == SUFFIX_FIRST, F.concat(prefix_2, middle_2, suffix_2)).otherwise(example))


def fill_in_middle_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Form and cuts of every document, with digests of its example and of the text rebuilt from it."""
    made = fill_in_middle(tables_of(spark, base_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("example", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("example"), F.col("form")), 256).alias("restored_sha256"))
