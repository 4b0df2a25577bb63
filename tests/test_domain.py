"""Caller domains and small readers, on records made up for the tests."""

import pytest
from pyspark.sql import functions as F

from keelson.functions import parse_record
from keelson.functions.values import number_error, order_date
from keelson.operators.domain import apply_domain
from keelson.operators.events import union_completion_feeds
from keelson.operators.filters import filter_active_orders
from keelson.operators.normalize import normalize_orders
from keelson.plans.reports import scan_records

RECORDS = [
    (1, '{"id": 3, "state": "sale", "amount": 50, "partner_id": [7, "A"]}'),
    (2, '{"id": 1, "amount": "150.5", "partner_id": [8, "B"]}'),
    (3, '{"id": 2, "state": "cancel", "amount": false, "partner_id": false}'),
    (4, '{"id": 4, "state": false, "amount": 200}'),
]


def parsed(spark, rows):
    return spark.createDataFrame(rows, "seq long, rec string").withColumn("v", parse_record("rec"))


@pytest.mark.parametrize(("domain", "expected"), [
    (None, {1, 2, 4}),
    ([], {1, 2, 3, 4}),
    ([("state", "!=", "cancel")], {1, 2, 4}),
    ([("state", "=", False)], {2, 4}),
    ([("amount", ">", 100)], {2, 4}),
    ([("amount", "=", 0)], {3}),
    ([("state", "in", ["sale", "cancel"])], {1, 3}),
    ([("state", "not in", ["sale", "cancel"])], {2, 4}),
    ([("partner_id.kind", "=", "company")], {2}),
    ([("partner_id.kind", "!=", "company")], {1}),
])
def test_domain(spark, domain, expected):
    partners = parsed(spark, [(1, '{"id": 7}'), (2, '{"id": 8, "kind": "company"}')])
    kept = apply_domain(parsed(spark, RECORDS), domain, filter_active_orders, {"partner_id": partners})
    assert {r.seq for r in kept.collect()} == expected


def test_limit_follows_record_ids(spark):
    rows = scan_records(parsed(spark, RECORDS), ["state"], filter_active_orders, [], limit=2)
    assert {r.seq for r in rows.collect()} == {2, 3}


def test_json_true_is_no_number(spark):
    row = parsed(spark, [(1, '{"x": true}')]).select(number_error(F.expr("try_variant_get(v, '$.x', 'variant')"))).first()
    assert row[0] is True


def test_date_with_a_final_newline_is_malformed(spark):
    rows = spark.createDataFrame([("2024-01-01\n",), ("2024-01-01",)], "d string").select(order_date(F.col("d")))
    assert [r[0] is None for r in rows.collect()] == [True, False]


def test_no_enabled_feed_gives_no_rows(spark):
    logs = spark.createDataFrame([(1, "S3A", "insert")], "seq long, feed string, op string")
    assert union_completion_feeds(logs, {}).count() == 0


def test_record_text_is_parsed_once_and_never_shuffled(spark, small):
    records = spark.read.parquet(f"{small}/order_records.parquet").select("seq", "rec").withColumn("v", parse_record("rec"))
    plan = normalize_orders(records)._jdf.queryExecution().optimizedPlan().toString()
    above, _, below = plan.partition("Aggregate")
    assert " AS v#" not in above and "rec#" not in below.split("\n")[0]
    assert below.count(" AS v#") == 1
