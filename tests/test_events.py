"""Request validation and name resolution on hand-written events."""

from pyspark.sql import functions as F

from keelson.operators import events as ev
from keelson.operators.pickings import mark_pickings_done

# Arrival request bodies made up for the test; tags and names are not real.
ARRIVALS = [
    (1, '{"order_id":"S1","rfid_tag":"T","gas_type":"LPG"}', "ok"),
    (2, '{"order_id":42,"rfid_tag":"T","gas_type":"LPG"}', "ok"),
    (3, '{"order_id":"0","rfid_tag":" ","gas_type":"LPG"}', "ok"),
    (4, '{"order_id":0,"rfid_tag":"T","gas_type":"LPG"}', "missing_fields"),
    (5, '{"order_id":false,"rfid_tag":"T","gas_type":"LPG"}', "missing_fields"),
    (6, '{"order_id":"","rfid_tag":"T","gas_type":"LPG"}', "missing_fields"),
    (7, '{"rfid_tag":"T","gas_type":"LPG"}', "missing_fields"),
    (8, '{bad', "invalid_json"),
    (9, '[1]', "invalid_json"),
    (10, '{"order_id":"a","order_id":"b","rfid_tag":"T","gas_type":"LPG"}', "invalid_json"),
    (11, None, "invalid_json"),
    (12, '{"order_id":"S1","rfid_tag":"' + "T" * 51 + '","gas_type":"LPG"}', "error"),
    (13, '{"order_id":"S1","rfid_tag":"T","gas_type":"LPG"}', "ok"),
]


def test_arrival_statuses(spark):
    df = spark.createDataFrame([(s, b) for s, b, _ in ARRIVALS], "seq long, body string")
    df = df.withColumn("received_at", F.current_timestamp())
    got = {r.seq: (r.status, r.order_id) for r in ev.validate_arrivals(df).collect()}
    assert {s: got[s][0] for s in got} == {s: st for s, _, st in ARRIVALS}
    assert got[2][1] == "42"
    assert got[4][1] is None


def orders(spark):
    rows = [(1, "S0000001", 11), (2, "s0000001 ", 12), (3, "S0000003", 0), (4, "", 5)]
    return spark.createDataFrame(rows, "src_id long, name string, picking_id long")


def test_name_lookup_ignores_case_and_trailing_spaces(spark):
    by_name = ev.orders_by_name(orders(spark))
    logs = spark.createDataFrame(
        [(1, "S3A", "insert", "s0000001 "), (2, "S3B", "insert", "S0000003"),
         (3, "S3A", "insert", "nope"), (4, "S3A", "update", "S0000001"),
         (5, "S3B", "insert", None), (6, "S3A", "insert", " S0000001")],
        "seq long, feed string, op string, order_id string")
    got = {r.seq: (r.status, r.picking_id, r.payload, r.trigger_name)
           for r in ev.resolve_completion_logs(logs, by_name).collect()}
    assert got[1] == ("ok", 11, '{"picking_id":11}', "trg_S3a_AfterInsert")
    assert got[2][0] == "no_picking" and got[2][1] == 0
    assert got[3][0] == "not_found" and got[5][0] == "not_found" and got[6][0] == "not_found"
    assert 4 not in got


def test_notify_relay_and_lookup(spark):
    # Completion requests made up for the test.
    reqs = spark.createDataFrame([
        (1, "direct", '{"order_id":"S0000001"}'),
        (2, "relay", '{"headers":{},"body":{"order_id":"s0000003"}}'),
        (3, "relay", '{"body":"x"}'),
        (4, "direct", '{"picking_id":5}'),
        (5, "direct", '{"order_id":"S9"}'),
    ], "seq long, route string, body string")
    got = {r.seq: (r.status, r.picking_id)
           for r in ev.resolve_notify(ev.validate_notify(reqs),
                                      ev.orders_by_name(orders(spark))).collect()}
    assert got == {1: ("ok", 11), 2: ("no_picking", 0), 3: ("invalid_json", None),
                   4: ("missing_fields", None), 5: ("not_found", None)}
    relayed = {r.seq: r.payload for r in ev.relay_webhook_events(reqs).collect()}
    assert relayed == {2: '{"order_id":"s0000003"}', 3: None}


def test_mark_pickings_done_is_idempotent(spark):
    pickings = spark.createDataFrame([(1, ""), (2, "<p>x</p>")], "picking_id long, note string")
    done = spark.createDataFrame([(2,), (2,)], "picking_id long")
    once = mark_pickings_done(pickings, done)
    twice = mark_pickings_done(once.select("picking_id", "note"), done)
    assert sorted(tuple(r) for r in once.collect()) == [(1, "", False), (2, "PLC_DONE", True)]
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())
