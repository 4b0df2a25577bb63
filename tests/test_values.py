"""Field readers on hand-written values, odd ones included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keelson.functions import values as V
from keelson.operators.normalize import lines_checked


def read(spark, texts, build):
    df = spark.createDataFrame([(t,) for t in texts], "j string")
    df = df.select(F.try_parse_json("j").alias("v"))
    return [r[0] for r in df.select(build(F.col("v"))).collect()]


LABELS = [
    ("[A1] Gas", "A1", "Gas"),
    ("[ A ]  b ", "A", "b"),
    ("[A]\tก๊าซ\n", "A", "ก๊าซ"),
    ("[]x", "", "x"),
    ("[A]", "A", ""),
    ("[a][b] c", "a", "[b] c"),
    ("[open", "", "[open"),
    (" [A] x", "", " [A] x"),
    (" plain ", "", " plain "),
    ("", "", ""),
    ("[X]　name ", "X", "name"),
]


def test_split_product_display(spark):
    df = spark.createDataFrame([(lab,) for lab, _, _ in LABELS], "label string")
    code, name = V.split_display(F.col("label"))
    got = [(r[0], r[1]) for r in df.select(code, name).collect()]
    assert got == [(c, n) for _, c, n in LABELS]


def test_python_whitespace_set_matches_strip():
    sample = "".join(chr(c) for c in range(0x3100))
    assert sample.strip() == sample.strip(V.WHITESPACE)


def test_many2one(spark):
    # Relation values as the ERP sends them, made up for the test.
    texts = ['{"p":[7,"Acme"]}', '{"p":[7]}', '{"p":false}', '{"p":[]}', '{}',
             '{"p":[8589934592,"Big"]}', '{"p":null}']
    ids = read(spark, texts, lambda v: V.relation_id(V.field(v, "p")))
    labels = read(spark, texts, lambda v: V.relation_label(V.field(v, "p")))
    assert ids == [7, 7, 0, 0, 0, 8589934592, 0]
    assert labels == ["Acme", "", "", "", "", "Big", ""]


def test_first_related_id_keeps_list_order(spark):
    texts = ['{"p":[9,4]}', '{"p":[]}', '{"p":false}', '{}']
    assert read(spark, texts, lambda v: V.first_related_id(V.field(v, "p"))) == [9, 0, 0, 0]
    assert read(spark, texts, lambda v: V.related_count(V.field(v, "p"))) == [2, 0, 0, 0]


def test_text_and_falsy(spark):
    texts = ['{"n":false}', '{"n":"false"}', '{"n":""}', '{"n":0}', '{"n":"0"}', '{"n":" "}',
             '{"n":{}}', '{"n":[]}', '{}', '{"n":null}', '{"n":0.0}']
    assert read(spark, texts, lambda v: V.as_text(V.field(v, "n"))) == [
        "", "false", "", "", "0", " ", "", "", "", "", ""]


def test_numbers(spark):
    texts = ['{"a":false}', '{"a":""}', '{}', '{"a":"2.5"}', '{"a":"x"}', '{"a":12}',
             '{"a":[1]}', '{"a":" 3 "}']
    values = read(spark, texts, lambda v: V.number_value(V.field(v, "a")))
    errors = read(spark, texts, lambda v: V.number_error(V.field(v, "a")))
    assert values == [0.0, 0.0, 0.0, 2.5, None, 12.0, None, 3.0]
    assert errors == [False, False, False, False, True, False, True, False]


@pytest.mark.parametrize("text,expected", [
    ("2024-01-02", dt.datetime(2024, 1, 2)),
    ("2024-01-02 03:04:05", dt.datetime(2024, 1, 2, 3, 4, 5)),
    ("2024-01-02T03:04:05.123456", dt.datetime(2024, 1, 2, 3, 4, 5, 123456)),
    ("2024", None), ("20240102", None), ("2024-W01-1", None),
    ("2024-01-02T03:04:05+07:00", None), ("2024-02-30", None),
])
def test_order_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(V.order_date(F.col("t"))).first()[0] == expected


def test_date_value_needs_a_string(spark):
    texts = ['{"d":false}', '{"d":2024}', '{"d":"2024-03-04"}']
    assert read(spark, texts, lambda v: V.date_value(V.field(v, "d"))) == [
        None, None, dt.datetime(2024, 3, 4)]


def test_event_text(spark):
    texts = ['{"o":"S1 "}', '{"o":42}', '{"o":false}', '{"o":[]}', '{"o":{}}', '{"o":null}', '{}']
    assert read(spark, texts, lambda v: V.event_text(V.field(v, "o"))) == [
        "S1 ", "42", "false", "[]", "{}", None, None]


def test_payload_and_widths(spark):
    df = spark.createDataFrame([(5, "ก๊าซ😀")], "p long, s string")
    row = df.select(V.notify_payload(F.col("p")), V.utf16_length(F.col("s"))).first()
    assert row[0] == '{"picking_id":5}'
    assert row[1] == len("ก๊าซ😀".encode("utf-16-le")) // 2


def test_values_cut_from_json_text_equal_typed_reads(spark):
    values = ["1", "-7", "0.1", "1e3", "9007199254740993.5", "99999999999999999999", '"12.5"', '"a"', r'"a\"b"', r'"\\"', '"é"',
              '[5,"x"]', r'[-5,"a\"b"]', '[5,""]', '[1.0,"x"]', '["7","x"]', '[[1],"x"]', '[1,2]', "[1]", '[12345678901234567890,"y"]']
    x = V.field("v", "x")
    typed = {"text": "string", "number": "double", "id": "long", "label": "string"}
    rows = spark.createDataFrame([(f'{{"x":{value}}}',) for value in values], "t string").select(
        V.parse_record("t").alias("v")).select(
        V.as_text(x).alias("text"), V.number_value(x).alias("number"), V.relation_id(x).alias("id"), V.relation_label(x).alias("label"),
        *[F.try_variant_get("v", f"$.x{at}", typed[name]).alias(f"{name}_typed")
          for name, at in (("text", ""), ("number", ""), ("id", "[0]"), ("label", "[1]"))])
    for value, row in zip(values, rows.collect(), strict=True):
        assert row.text == row.text_typed, value
        assert row.id == row.id_typed, value
        assert row.label == (row.label_typed or ""), value
        assert row.number == row.number_typed or value == '"a"', value


def test_parse_errors_read_no_value_again(spark):
    records = spark.createDataFrame([(1, '{"id":1}')], "seq long, t string").select("seq", V.parse_record("t").alias("v"))
    plan = lines_checked(records)._jdf.queryExecution().optimizedPlan().toString()
    # One read for each of the two relations.
    assert plan.count("$[0]") == 2
