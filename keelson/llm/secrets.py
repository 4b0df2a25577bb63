"""Secret scanning: a keyword automaton, anchored patterns, checksum validation.

One Aho-Corasick pass over each text finds the keywords that can start a
secret. Patterns are then tried only at those places, never over the whole
text. Tokens that carry their own checksum are reported only if it holds.

Kinds, in the order in which they are listed at equal starts:

- ``assign``: a password, secret, token or API key given a value of six
  characters or more;
- ``access``: an access key id starting with ``AKIA``, 20 characters or more;
- ``hex``: a run of 24 or more lower-case hexadecimal digits;
- ``checked``: a ``ghp_``, ``gho_``, ``ghu_``, ``ghs_``, ``ghr_`` or ``npm_``
  token whose last six characters are the base-62 CRC-32 of the 30 before.

Spans of one kind never overlap; a match that is too short still uses up its
text. Null and empty texts have no spans, repeated rows give repeated results.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Iterator

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.common import map_rows, tables_of

KINDS = ("assign", "access", "hex", "checked")
BASE_KINDS = KINDS[:3]
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "api_key", "apikey"),
    "access": ("akia",),
    "checked": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
}
PATTERNS = {
    "assign": re.compile(
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.ASCII),
    "access": re.compile(r"(AKIA[A-Z0-9]+)"),
    "checked": re.compile(r"((?:gh[pousr]|npm)_[A-Za-z0-9]{36})(?![A-Za-z0-9])"),
}
LEAST = {"assign": 6, "access": 20, "checked": 40}
HEX_RUN = re.compile(r"[0-9a-f]{24,}")


@functools.cache
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, keywords in KEYWORDS.items():
        for keyword in keywords:
            automaton.add_word(keyword, (kind, len(keyword)))
    automaton.make_automaton()
    return automaton


def checksum_holds(token: str) -> bool:
    """Whether the last six characters are the base-62 CRC-32 of the token's body."""
    body, given = token[4:-6], token[-6:]
    value, digits = zlib.crc32(body.encode()), ""
    while value:
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits.rjust(6, "0") == given


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """Spans ``(start, end, kind)`` in code points, by start, then kind as listed."""
    # Only A-Z is lowered, so positions stay those of the text.
    lowered = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    starts: dict[str, set[int]] = {}
    for end, (kind, length) in _automaton().iter(lowered):
        starts.setdefault(kind, set()).add(end - length + 1)
    found = [(*m.span(), "hex") for m in HEX_RUN.finditer(text)]
    for kind, places in starts.items():
        used = 0
        for start in sorted(places):
            match = PATTERNS[kind].match(text, start) if start >= used else None
            if match:
                used = match.end()
                if len(match[1]) >= LEAST[kind] and (kind != "checked" or checksum_holds(match[1])):
                    found.append((*match.span(), kind))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, secrets)`` for every row; ``secrets`` is an array of (start, end, kind)."""
    id_type = docs.select(id_col).schema[0].dataType.simpleString()

    def rows(texts: Iterator[tuple]) -> Iterator[tuple]:
        for key, text in texts:
            yield key, [{"start": a, "end": b, "kind": kind} for a, b, kind in find_secrets(text)]

    return map_rows(
        docs.select(F.col(id_col), F.coalesce(F.col(text_col).cast("string"), F.lit(""))), rows,
        f"`{id_col}` {id_type}, secrets array<struct<start: long, end: long, kind: string>>")


def secret_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans, and a digest of the base kinds."""
    found = scan_secrets(tables_of(spark, base_dir, "documents"))

    def spans(kinds: tuple[str, ...]):
        kept = F.filter("secrets", lambda s: s["kind"].isin(*kinds))
        return F.array_join(F.transform(kept, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(spans(BASE_KINDS), 256).alias("base_sha256"),
                        spans(KINDS).alias("spans"))


