"""Fill-in-the-middle examples: exact cuts, exact round trips and odd texts."""

import hashlib

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keelson.llm.fill_middle import CharIndex, fill_in_middle, fill_in_middle_report, rearrange, restored


@given(st.text(alphabet=st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from("ab<>PSM")), max_size=60))
def test_places_agree_with_decoded_text(text):
    data = text.encode()
    index = CharIndex(data)
    assert len(index) == len(text)
    for char in range(len(text) + 1):
        byte = len(text[:char].encode())
        assert index.to_byte(char) == byte
        assert index.to_char(byte) == char


def plain(text, doc_id):
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    first, second, cut, order = (int(digest[at:at + 8], 16) for at in (0, 8, 16, 24))
    n = len(text)
    if not text or cut % 100 >= 90 or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return n, "plain", None, None, text
    a, b = sorted((first % (n + 1), second % (n + 1)))
    if order % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


# Made up for the test: texts with characters of one to four bytes and with marks.
TEXTS = ["", None, "a", "é", "<P>", "a<M>b", "<<S", "plain words", "naïve café 😀 ไทย", "😀" * 9, "<" * 40, "S><P", "x\n" * 5000,
         "日本語 text " * 3000]


def test_examples_and_round_trip(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "n", 1) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int").repartition(7)
    made = fill_in_middle(docs).withColumn("back", restored(F.col("example"), F.col("form")))
    got = {r.doc_id: r for r in made.collect()}
    assert {r.form for r in got.values()} == {"plain", "psm", "spm"}
    for doc_id, text, _, _ in rows:
        row = got[doc_id]
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.example) == plain(text, doc_id)
        assert row.back == (text or "")


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "words to cut"), (None, "words to cut"), (3, None)], "doc_id long, text string")
    rows = fill_in_middle(docs).collect()
    assert len(rows) == 3 and len({r.example for r in rows if r.doc_id is None}) == 1
    assert fill_in_middle(docs.limit(0)).count() == 0
    assert rearrange(b"abc", 5, cut_share=0)[1] == "plain"


def test_report_digests(spark, small):
    report = fill_in_middle_report(spark, small)
    assert dict(report.dtypes) == {
        "doc_id": "bigint", "n": "bigint", "form": "string", "prefix_chars": "bigint", "middle_chars": "bigint",
        "output_sha256": "string", "restored_sha256": "string"}
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    rows = report.collect()
    assert len(rows) == len(texts)
    for row in rows:
        n, form, prefix, middle, example = plain(texts[row.doc_id], row.doc_id)
        assert tuple(row) == (row.doc_id, n, form, prefix, middle, hashlib.sha256(example.encode()).hexdigest(),
                              hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest())
