"""Mixing sources to target weights by hierarchical token budgets.

Documents hang in a tree of levels, such as domain, language and source. A token
budget is handed down the tree by weight. Where a branch has too little text,
what it can't use goes to its siblings first, and to other branches of the level
above only when the siblings are full too. A leaf may be used for up to
``max_epochs`` passes.

A leaf's budget is filled from seeded epochs: every pass has its own random order,
whole passes take all documents, and the last pass takes the documents from the
start of its order whose running token count fits the rest of the budget.

To find that prefix without sorting a leaf in one task, the order is a hash: token
sums per slice of the hash range locate the one slice in which the budget ends, and
only that slice is ordered.

Null levels count as ``unknown``; a name without a weight has weight 1 among its
siblings, weight 0 leaves a branch out. Null and empty texts have no tokens and come
with whole passes. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from keelson.llm.common import WORD_PATTERN, staged, tables_of

SLICE_BITS = 12
MAX_EPOCHS = 4
SEED = 17

#: Target weights: shares of each branch among its siblings, by path.
TARGET_WEIGHTS = {
    ("crawl",): 0.4, ("curated",): 0.6,
    ("crawl", "en"): 0.5, ("crawl", "de"): 0.2, ("crawl", "fr"): 0.2, ("crawl", "es"): 0.1,
    ("curated", "en"): 0.4, ("curated", "de"): 0.2, ("curated", "fr"): 0.2, ("curated", "es"): 0.2,
}


def share_out(capacity: Mapping[str, float], weights: Mapping[str, float], amount: float) -> dict[str, float]:
    """Split an amount by weight; what a full branch can't take goes to the others."""
    given = dict.fromkeys(capacity, 0.0)
    open_names = {name for name in capacity if capacity[name] > 0 and weights[name] > 0}
    while open_names and amount > 1e-6:
        total = sum(weights[name] for name in open_names)
        full = {name for name in open_names
                if capacity[name] - given[name] <= amount * weights[name] / total}
        if not full:
            for name in open_names:
                given[name] += amount * weights[name] / total
            break
        for name in full:
            amount -= capacity[name] - given[name]
            given[name] = capacity[name]
        open_names -= full
    return given


def leaf_budgets(tokens: Mapping[tuple, float], weights: Mapping[tuple, float], budget: float,
                 max_epochs: int = MAX_EPOCHS) -> dict[tuple, float]:
    """Token budget of every leaf path."""
    found: dict[tuple, float] = {}

    def usable(path: tuple) -> float:
        return max_epochs * tokens[path] if weights.get(path, 1.0) > 0 else 0.0

    def hand_down(paths: list[tuple], depth: int, amount: float) -> None:
        branches: dict[str, list[tuple]] = {}
        for path in paths:
            branches.setdefault(path[depth], []).append(path)
        # A branch can hold what its leaves that may be used can hold.
        capacity = {name: sum(usable(p) for p in under
                              if all(weights.get(p[:k], 1.0) > 0 for k in range(depth + 1, len(p))))
                    for name, under in branches.items()}
        own = {name: weights.get((*paths[0][:depth], name), 1.0) for name in branches}
        for name, part in share_out(capacity, own, amount).items():
            if depth + 1 == len(branches[name][0]):
                found[branches[name][0]] = part
            else:
                hand_down(branches[name], depth + 1, part)

    if tokens:
        hand_down(sorted(tokens), 0, budget)
    return found


def mix(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[tuple, float], budget: int | None = None,
        max_epochs: int = MAX_EPOCHS, seed: int = SEED, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, level columns, n_tokens, epoch)``: one row for each use of a document.

    ``budget`` is in tokens (words); by default as many as the documents hold. The
    tree has one leaf for each combination of level values; only its token sums
    reach the driver.
    """
    names = list(levels)
    sized = staged(docs.select(
        F.col(id_col), *[F.coalesce(column.cast("string"), F.lit("unknown")).alias(name)
                         for name, column in levels.items()],
        F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("n_tokens")), "tokens")
    sums = {tuple(row[:-1]): row[-1] for row in sized.groupBy(*names).agg(F.sum("n_tokens")).collect()}
    budgets = leaf_budgets(sums, weights, sum(sums.values()) if budget is None else budget, max_epochs)
    plan = [(*path, int((budgets[path] + 0.5) // max(1, sums[path])) if sums[path] else int(budget is None),
             int((budgets[path] + 0.5) % max(1, sums[path]))) for path in sums]
    leaves = docs.sparkSession.createDataFrame(
        plan, ", ".join(f"leaf_{i} string" for i in range(len(names))) + ", passes int, rest long")
    # One row per leaf of the tree.
    on = [sized[name] == leaves[f"leaf_{i}"] for i, name in enumerate(names)]
    order = F.xxhash64(F.lit(seed), F.col("passes"), F.col(id_col))
    placed = sized.join(leaves, on).withColumn("place", order).withColumn(
        "slice", F.shiftright("place", 64 - SLICE_BITS))
    slices = placed.where("rest > 0").groupBy(*names, "slice").agg(F.sum("n_tokens").alias("slice_tokens"))
    # At most 2^SLICE_BITS rows per leaf.
    before = slices.withColumn("before", F.sum("slice_tokens").over(
        Window.partitionBy(*names).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))).select(
        *[F.col(name).alias(f"of_{i}") for i, name in enumerate(names)], F.col("slice").alias("of_slice"),
        F.coalesce("before", F.lit(0)).alias("before"), "slice_tokens")
    located = placed.join(before, [*(placed[name] == before[f"of_{i}"] for i, name in enumerate(names)),
                                   placed["slice"] == before["of_slice"]], "left")
    whole = F.col("before") + F.col("slice_tokens") <= F.col("rest")
    ends = (F.col("before") < F.col("rest")) & ~whole
    columns = [id_col, *names, "n_tokens", "passes"]
    sure = located.select(*columns, F.coalesce(whole, F.lit(False)).alias("extra"), F.coalesce(ends, F.lit(False)).alias("cut"))
    running = F.sum("n_tokens").over(Window.partitionBy(*names, "slice").orderBy("place", id_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    cut = located.where(ends).select(*columns, (F.col("before") + running <= F.col("rest")).alias("extra"))
    uses = sure.where("not cut").drop("cut").union(cut).withColumn("uses", F.col("passes") + F.col("extra").cast("int"))
    return uses.where("uses > 0").select(id_col, *names, "n_tokens",
                                         F.explode(F.sequence(F.lit(1), F.col("uses"))).alias("epoch"))


def corpus_levels() -> dict[str, Column]:
    """The levels of the documents table: the bulk crawl against curated sources, language, source."""
    return {"domain": F.when(F.col("source") == "src0", "crawl").otherwise("curated"),
            "lang": F.col("lang"), "source": F.col("source")}


def mixing_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents chosen for a training mix of as many tokens as there are, one row per use."""
    return mix(tables_of(spark, base_dir, "documents"), corpus_levels(), TARGET_WEIGHTS)
