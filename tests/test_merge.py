"""Upsert, identities and constraint checks on small hand-built tables."""

import datetime as dt

from pyspark.sql import functions as F

from keelson.operators.constraints import check_constraints, split_rejected
from keelson.operators.identity import assign_identity, ordered_positions
from keelson.operators.merge import merge_match, upsert

T1 = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def source(spark, rows):
    return spark.createDataFrame(rows, "src_id long, seq long, val string")


def as_dict(df, key="src_id"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_upsert_into_empty_assigns_dense_ids_by_key(spark):
    src = source(spark, [(30, 1, "a"), (10, 2, "b"), (30, 3, "c")])
    out = as_dict(upsert(None, src, "src_id", ["val"], T1, identity="id"))
    assert out[10]["id"] == 1 and out[30]["id"] == 2
    assert out[30]["val"] == "c"


def test_upsert_keeps_old_rows_and_ids(spark):
    first = upsert(None, source(spark, [(1, 1, "a"), (2, 2, "b"), (5, 3, "e")]),
                   "src_id", ["val"], T1, identity="id")
    second = upsert(first, source(spark, [(2, 9, "B"), (30, 10, "x"), (10, 11, "y")]),
                    "src_id", ["val"], T2, identity="id")
    out = as_dict(second)
    assert out[1]["val"] == "a" and out[1]["synced_at"].year == 2024
    assert out[2]["val"] == "B" and out[2]["id"] == 2 and out[2]["synced_at"].year == 2025
    assert out[10]["id"] == 4 and out[30]["id"] == 5
    assert len(out) == 5


def test_upsert_twice_changes_only_audit_time(spark):
    src = source(spark, [(1, 1, "a"), (2, 2, "b")])
    once = upsert(None, src, "src_id", ["val"], T1, identity="id")
    twice = upsert(once, src, "src_id", ["val"], T2, identity="id")
    strip = lambda df: sorted(tuple(r) for r in df.drop("synced_at").collect())
    assert strip(once) == strip(twice)


def test_higher_seq_wins_whatever_the_order(spark):
    src = source(spark, [(1, 5, "new"), (1, 2, "old")])
    assert as_dict(upsert(None, src, "src_id", ["val"], T1))[1]["val"] == "new"


def test_empty_source_leaves_table(spark):
    first = upsert(None, source(spark, [(1, 1, "a")]), "src_id", ["val"], T1, identity="id")
    empty = spark.createDataFrame([], "src_id long, seq long, val string")
    assert as_dict(upsert(first, empty, "src_id", ["val"], T2, identity="id")) == as_dict(first)


def test_merge_match(spark):
    t = spark.createDataFrame([(1,), (2,), (2,)], "src_id long")
    s = spark.createDataFrame([(2,), (3,)], "src_id long")
    got = {r[0]: r[1] for r in merge_match(t, s).collect()}
    assert got == {1: "retained", 2: "updated", 3: "inserted"}


def test_identity_does_not_depend_on_partitioning(spark):
    keys = spark.range(0, 5000).select((F.col("id") * 7919 % 100003).alias("k"))
    a = sorted(tuple(r) for r in assign_identity(keys.repartition(1), "k", 10, bits=4).collect())
    b = sorted(tuple(r) for r in assign_identity(keys.repartition(13), "k", 10, bits=4).collect())
    assert a == b
    ranked = sorted(k for k, _ in a)
    assert [i for _, i in sorted(a)] == list(range(11, 11 + len(ranked)))


def test_ordered_positions_match_brute_force(spark):
    # A hot key (src_id 7) holding most rows, made up for the test.
    rows = [(7, s) for s in range(300)] + [(k, 1000 + k) for k in range(50)]
    df = spark.createDataFrame(rows, "src_id long, seq long")
    got = {r["seq"]: r["position"] for r in ordered_positions(df, ["src_id", "seq"]).collect()}
    expected = {seq: i + 1 for i, (_, seq) in enumerate(sorted(rows))}
    assert got == expected


def test_constraints_flag_width_and_range(spark):
    df = spark.createDataFrame(
        [(1, 2**31, "x" * 101, "ok", "2024", "s", 0, [])],
        "seq long, src_id long, name string, partner_name string, src_write_date string, "
        "state string, partner_id long, errors array<string>",
    ).withColumn("picking_id", F.lit(0).cast("long"))
    rows = sorted((r.column_name, r.rule) for r in check_constraints(df, "sale_order").collect())
    assert rows == [("name", "width"), ("src_id", "range")]
    accepted, rejected = split_rejected(df, "sale_order")
    assert accepted.count() == 0
    assert rejected.first()["columns"] == ["name", "src_id"]
