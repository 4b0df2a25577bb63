"""Training-corpus pipeline: quality rules, line and document dedup, decontamination, mixing.

Every stage takes ``(spark, docs, base_dir)`` and returns the documents it keeps.
``run`` applies all stages to the ``documents`` table of a folder, writing each
stage's result to the shared checkpoint folder before the next one reads it.
All stages but the last return the columns they got; the last adds ``epoch``, the
pass over the corpus in which a document is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import decontamination, line_dedup, mixing, quality, simhash
from keelson.llm.common import staged, tables_of


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the count rules and the classifiers trained on the folder's labels."""
    return quality.keep_good(docs, quality.train(docs, tables_of(spark, base_dir, "labels")))


def line_deduplication(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, without lines that are similar to an earlier line."""
    cleaned = line_dedup.drop_duplicate_lines(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def near_deduplication(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The first document of every group of near duplicates."""
    groups = simhash.near_duplicates(docs)
    later = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("later_id"))
    return docs.join(later, docs["doc_id"] == later["later_id"], "left_anti")


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontamination.find_contaminated(docs, tables_of(spark, base_dir, "benchmark"))
    leaked = found.select(F.col("doc_id").alias("leaked_id"))
    return docs.join(leaked, docs["doc_id"] == leaked["leaked_id"], "left_anti")


def source_mixing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One row for each use of a document in a mix with the target weights.

    Documents without an id can't be told apart, so all of them are used whenever one is.
    """
    uses = mixing.mix(docs, mixing.corpus_levels(), mixing.TARGET_WEIGHTS).select(
        F.col("doc_id").alias("used_id"), "epoch").distinct()
    docs = docs.drop("epoch")
    return docs.join(uses, docs["doc_id"].eqNullSafe(uses["used_id"])).select(docs["*"], uses["epoch"])


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_deduplication),
    ("near-duplicate documents", near_deduplication),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixing", source_mixing),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``base_dir``."""
    docs = tables_of(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
