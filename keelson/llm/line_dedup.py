"""Removal of repeated and near-duplicate lines by an exact set-similarity join.

A line is removed if an earlier line (by document id, then place in the text) has the same
words, or a Jaccard similarity of 0.8 or more over its distinct runs of five words. Lines
are judged on the input, not on what is left.

1. Lines with the same words are reduced to their first copy. Lines of fewer than five
   words have no runs, so this is all that can remove them.
2. Of all runs, a fixed part is chosen by hash, the same for all lines. A line drops out if more
   of its chosen runs occur in no other line than a similar line could lack.
3. The runs of the lines left are counted and ordered by rarity, and only a line's rarest
   ones are looked up (prefix filter). Line sizes (length filter) and the place of the
   shared run (positional filter) bound the overlap before any two lines are compared.
4. Each line is first compared with the first line that holds the same rare run,
   which settles most members of a large group. Only lines that this leaves open are
   compared with all others that can match.

Lines without words, null and empty texts have nothing to remove, documents without an id are
left as they are, and repeated rows are treated alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.common import remove_staged, shuffles_removed, staged, tables_of
from keelson.session import new_work_dir

TOKEN_WORDS = 5
MIN_SIMILARITY = 0.8
#: Part of all tokens that is looked at to rule out most lines. Has to exceed the part that similar lines can lack.
CHOSEN_SHARE = 0.3


def _differing(size: Column) -> Column:
    """The most tokens of a line that a similar line can lack."""
    return size - F.ceil(size * MIN_SIMILARITY - 1e-9)


def _lines(text: str) -> Column:
    """The lines of a text, with spaces for all other white space."""
    return F.split(F.regexp_replace(text, r"[\t\x0B\f\r]", " "), "\n")


def _words(line: str) -> Column:
    """A 64-bit hash of every word of a line of :func:`_lines`."""
    return F.transform(F.array_remove(F.split(line, " "), ""), lambda word: F.xxhash64(word))


def _token(words: str, at: Column) -> Column:
    """A 64-bit hash of the five words from a place on."""
    return F.xxhash64(*(F.get(words, at + k) for k in range(TOKEN_WORDS)))


def describe_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(doc, line, mark, size, token)`` of all documents that have an id.

    Each line with words has one row with its place and size, and a row for each chosen token;
    the first row may be both. Lines with the same words have the same mark. The size counts
    runs that a line repeats each time, so it is never too small.
    """
    # An inner explode would first test each array for being empty, which makes the array twice.
    lines = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc"), F.posexplode_outer(_lines(text_col)).alias("line", "text"))
    words = lines.select("doc", "line", _words("text").alias("words"))
    marked = words.select("doc", "line", "words", F.xxhash64("words").alias("mark"), (F.size("words") - (TOKEN_WORDS - 1)).alias("runs"))
    each = marked.select("*", F.posexplode_outer("words").alias("at", "word"))
    first = F.col("at") == 0
    token = _token("words", F.col("at"))
    chosen = (F.col("at") < F.col("runs")) & (token < F.lit(int((CHOSEN_SHARE - 0.5) * 2**64)))
    return each.where(first | chosen).select(
        F.when(first, F.col("doc")).alias("doc"), F.when(first, F.col("line")).alias("line"), "mark",
        F.when(first, F.greatest("runs", F.lit(0))).alias("size"), F.when(chosen, token).alias("token"))


def first_lines(lines: DataFrame) -> DataFrame:
    """``(mark, head, size)``: the place of the first of all lines with the same words."""
    in_doc = lines.groupBy("mark", "doc").agg(F.min("line").alias("line"), F.max("size").alias("size"))
    first = in_doc.groupBy("mark").agg(F.min("doc").alias("doc"), F.min_by("line", "doc").alias("line"), F.max("size").alias("size"))
    return first.select("mark", F.struct("doc", "line").alias("head"), "size")


def unshared_tokens(tokens: DataFrame) -> DataFrame:
    """``(mark, unshared)``: how many of a line's chosen tokens no line with other words has."""
    return tokens.groupBy("token").agg(F.min("mark").alias("mark"), F.max("mark").alias("last")).where(
        "mark = last").groupBy("mark").agg(F.count(F.lit(1)).alias("unshared"))


def token_sets(docs: DataFrame, lines: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(doc, line, tokens)`` of the given lines ``(doc, line)``; tokens are distinct 64-bit hashes."""
    wanted = lines.groupBy("doc").agg(F.collect_list("line").alias("lines"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("data"))
    each = texts.join(wanted, texts["id"] == wanted["doc"]).select("doc", "lines", F.posexplode_outer(_lines("data")).alias("line", "text"))
    words = each.where(F.array_contains("lines", F.col("line"))).select("doc", "line", _words("text").alias("words"))
    # Rows that repeat an id may have a shorter line in that place, without tokens.
    runs = F.sequence(F.lit(0), F.size("words") - TOKEN_WORDS)
    return words.select("doc", "line", F.when(F.size("words") >= TOKEN_WORDS, F.array_distinct(
        F.transform(runs, lambda at: _token("words", at)))).alias("tokens"))


def rare_tokens(sets: DataFrame) -> DataFrame:
    """``(token, doc, line, before, after, size)``: the rarest tokens of each line, as many as the prefix filter needs.

    Tokens that occur once come first in the order. They match nothing and are left out, so
    ``before`` counts only tokens that another line can share; ``after`` counts the token and all later ones.
    """
    each = sets.select("doc", "line", F.size("tokens").alias("size"), F.explode("tokens").alias("token"))
    counts = each.groupBy("token").count().where("count > 1").withColumnRenamed("token", "again")
    ranked = each.join(counts, each["token"] == counts["again"]).groupBy("doc", "line").agg(
        F.max("size").alias("size"), F.sort_array(F.collect_set(F.struct("count", "token"))).alias("repeated"))
    single = F.col("size") - F.size("repeated")
    needed = _differing(F.col("size")).cast("int") + 1 - single
    return ranked.where(needed > 0).select(
        "doc", "line", "size", single.alias("single"), F.posexplode(F.slice("repeated", F.lit(1), needed)).alias("at", "x")).select(
        F.col("x.token").alias("token"), "doc", "line", F.col("at").alias("before"),
        (F.col("size") - F.col("single") - F.col("at")).alias("after"), "size")


def _can_match(a: DataFrame, b: DataFrame) -> Column:
    """Whether two lines that share a token can be similar enough, and the second is earlier."""
    least = (a["size"] + b["size"]) * (MIN_SIMILARITY / (1 + MIN_SIMILARITY)) - 1e-9
    most = F.least(a["before"], b["before"]) + F.least(a["after"], b["after"])
    earlier = (b["doc"] < a["doc"]) | ((b["doc"] == a["doc"]) & (b["line"] < a["line"]))
    return earlier & (F.least(a["size"], b["size"]) >= F.greatest(a["size"], b["size"]) * MIN_SIMILARITY - 1e-9) & (
        most >= least)


def _matched(later: DataFrame, earlier: DataFrame, sets: DataFrame) -> DataFrame:
    """Lines of ``later`` with a similar line in ``earlier``, verified on the whole token sets."""
    names = ("token", "doc", "line", "before", "after", "size")
    a = later.select(*(F.col(name).alias(f"a_{name}") for name in names))
    b = earlier.select(*(F.col(name).alias(f"b_{name}") for name in names))
    both = a.join(b, a["a_token"] == b["b_token"])
    side = [{name: both[f"{x}_{name}"] for name in names} for x in "ab"]
    pairs = both.where(_can_match(*side)).select("a_doc", "a_line", "b_doc", "b_line").distinct()
    one, two = (sets.select(*(F.col(name).alias(f"{x}_{name}") for name in ("doc", "line", "mark", "tokens"))) for x in "ab")
    # Equal lines need no comparison; only pairs of different lines read the token sets.
    marked = staged(pairs.join(one.drop("a_tokens"), ["a_doc", "a_line"]).join(
        two.drop("b_tokens"), ["b_doc", "b_line"]), "line-pairs")
    equal = marked.where("a_mark = b_mark").select("a_doc", "a_line").distinct()
    pairs = marked.where("a_mark <> b_mark").drop("a_mark", "b_mark").join(equal, ["a_doc", "a_line"], "left_anti")
    shared = F.size(F.array_intersect("a_tokens", "b_tokens"))
    union = F.size("a_tokens") + F.size("b_tokens") - shared
    similar = pairs.join(one, ["a_doc", "a_line"]).join(two, ["b_doc", "b_line"]).where(
        shared >= union * MIN_SIMILARITY - 1e-9).select("a_doc", "a_line")
    return equal.union(similar).distinct().toDF("doc", "line")


def similar_lines(sets: DataFrame) -> DataFrame:
    """``(doc, line)`` of the lines ``(doc, line, tokens)`` that have a similar earlier one."""
    rare = staged(rare_tokens(sets), "rare-tokens")
    repeated = rare.groupBy("token").count().where("count > 1").select(F.col("token").alias("again"))
    shared = staged(rare.join(repeated, rare["token"] == repeated["again"]).drop("again"), "shared-tokens")
    lines = shared.select("doc", "line").distinct()
    sets = staged(sets.join(lines, ["doc", "line"]).dropDuplicates(["doc", "line"]).withColumn(
        "mark", F.xxhash64(F.sort_array("tokens"))), "line-sets")
    first = shared.groupBy("token").agg(F.min(F.struct("doc", "line", "before", "after", "size")).alias("first")).select(
        "token", "first.*")
    settled = staged(_matched(shared, first, sets), "settled-lines")
    open_lines = shared.join(settled, ["doc", "line"], "left_anti")
    return settled.union(_matched(open_lines, shared, sets))


def duplicate_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc, line)`` of every line that repeats or resembles an earlier line; lines count from 0."""
    spark = docs.sparkSession
    with shuffles_removed(spark):
        path = new_work_dir(spark, "lines")
        found = describe_lines(docs, id_col, text_col)
        found.write.parquet(path)
        found = spark.read.schema(found.schema).parquet(path)
        lines = found.where("size IS NOT NULL").select("doc", "line", "mark", "size")
        heads = staged(first_lines(lines), "first-lines")
        copies = staged(lines.join(heads.select("mark", "head"), "mark").where(
            F.struct("doc", "line") != F.col("head")).select("doc", "line"), "repeated-lines")
        unshared = unshared_tokens(found.where("token IS NOT NULL"))
        chosen = staged(heads.where("size > 0").join(unshared, "mark", "left").where(
            F.coalesce("unshared", F.lit(0)) <= _differing(F.col("size"))).select("head.*"), "sharing-lines")
        # The largest table of the job; from here on only lines that may match are read.
        remove_staged(spark, path)
        return copies.union(similar_lines(staged(token_sets(docs, chosen, id_col, text_col), "token-sets")))


def drop_duplicate_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated and similar later lines taken out of the text; all rows and columns stay."""
    found = duplicate_lines(docs, id_col, text_col).groupBy("doc").agg(F.collect_set("line").alias("lines"))
    kept = F.array_join(F.filter(F.split(docs[text_col], "\n"), lambda _, at: ~F.array_contains(found["lines"], at)), "\n")
    return docs.join(found, docs[id_col] == found["doc"], "left").select(*[
        (F.when(found["lines"].isNotNull(), kept).otherwise(docs[name]) if name == text_col else docs[name]).alias(name)
        for name in docs.columns])


def line_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the number and places of the lines to remove."""
    docs = tables_of(spark, base_dir, "documents")
    found = duplicate_lines(docs).groupBy("doc").agg(F.sort_array(F.collect_set("line")).alias("lines"))
    return docs.select("doc_id").join(found, F.col("doc_id") == F.col("doc"), "left").select(
        "doc_id", F.coalesce(F.size("lines"), F.lit(0)).alias("n_removed"),
        F.coalesce("lines", F.array().cast("array<int>")).alias("removed_lines"))
