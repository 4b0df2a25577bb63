"""The corpus pipeline on a small folder with odd rows; every document that is lost has its reason."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from keelson.llm import quality

SYLLABLES = ["ta", "ko", "mi", "ra", "se", "len", "dor", "an", "te", "lu", "mo", "fi", "quil", "bra", "sk"]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Texts made up for the test: good ones, junk, copies, a leaked item, nulls and repeated rows."""
    item = prose(900, 30)
    texts = {i: f"{prose(i, 80)}\n{prose(1000 + i, 40)}" for i in range(60)}
    texts |= {i: " ".join(["#buy", "now!!"] * 60) for i in range(60, 80)}
    texts |= {80: texts[3], 81: f"{prose(81, 60)} {item} {prose(82, 60)}", 82: "", 83: None, 84: f"{prose(84, 90)}\n{texts[5].splitlines()[1]}"}
    rows = [(i, text, "en", f"src{i % 3}", len(text or ""), "clash", 7) for i, text in texts.items()]
    rows += [rows[9], (None, prose(500, 90), None, None, 1, "clash", 7), (None, prose(501, 90), "en", "src0", 1, None, 7)]
    made = str(tmp_path_factory.mktemp("corpus"))
    schema = "doc_id long, text string, lang string, source string, n_chars int, component_id string, epoch int"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{made}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(80)], "doc_id long, quality int, toxic int").write.parquet(
        f"{made}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{made}/benchmark.parquet")
    return made


def ids(docs):
    return sorted((row[0] for row in docs.select("doc_id").collect()), key=lambda x: (x is None, x))


def test_empty_tables_give_no_documents(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").where(F.lit(False)).write.parquet(f"{tmp_path}/{name}.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0
