"""Stored tables and logs: creation, bucket-wise merges, sending once, short histories, re-syncs."""

import os
import uuid
from collections import Counter
from datetime import datetime, timezone

import pytest

from keelson.operators.merge import upsert
from keelson.plans import sync
from keelson.plans.incremental import sync_stock_runs
from keelson.schemas import TABLES
from keelson.session import configure
from keelson.sinks.batchlog import BatchLog
from keelson.sinks.outbox import send_once
from keelson.sinks.versioned import VersionedTable
from keelson.sinks.warehouse import Warehouse
from keelson.sources.landing import Landing
from keelson.sources.remote import read_model

T1, T2 = (datetime(2024, month, 1, tzinfo=timezone.utc) for month in (1, 2))


def test_missing_tables_are_created_once(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    assert warehouse.log("db_truck").read().count() == 0
    assert sorted(warehouse.ensure_tables()) == sorted(TABLES)
    assert warehouse.ensure_tables() == []
    told = warehouse.describe().collect()
    assert [(row.table_name, row.column_name) for row in sorted(told, key=lambda row: (list(TABLES).index(row.table_name), row.position))] == [
        (table, column) for table, schema in TABLES.items() for column in schema.names]
    assert {row.table_rows for row in told} == {0}


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, scratch):
    def batch(keys, value):
        return spark.createDataFrame([(key, seq, value) for seq, key in enumerate(keys)], "src_id long, seq long, x string")

    table = VersionedTable(spark, scratch, bucket_bits=2)
    table.merge(batch(range(16), "old"), "src_id", ["x"], T1, "id")
    before = {file for file in table.read().inputFiles()}
    table.merge(batch([5, 40], "new"), "src_id", ["x"], T2, "id")
    after = {file for file in table.read().inputFiles()}
    assert {os.path.basename(os.path.dirname(file)) for file in before - after} == {"bucket=1"}
    assert {os.path.basename(os.path.dirname(file)) for file in after - before} == {"bucket=1", "bucket=10"}
    whole = upsert(upsert(None, batch(range(16), "old"), "src_id", ["x"], T1, "id"), batch([5, 40], "new"), "src_id", ["x"], T2, "id")
    assert sorted(map(tuple, table.read().select(*whole.columns).collect())) == sorted(map(tuple, whole.collect()))


def test_a_stop_half_way_repeats_messages_only_under_their_key(spark, scratch):
    # Messages and payloads are made up for the test.
    sent, stop = f"{scratch}/sent", f"{scratch}/stop"
    os.mkdir(sent)
    open(stop, "w").close()

    def sender(payload, key):
        if os.path.exists(stop) and len(os.listdir(sent)) >= 20:
            raise SystemExit("the machine is lost")
        open(f"{sent}/{key}-{uuid.uuid4().hex}", "w").close()

    spark.range(40).selectExpr("id AS seq", "id AS picking_id", "'{}' AS payload", "concat('m', id) AS message_key").coalesce(
        1).write.parquet(f"{scratch}/outbox")
    queued, log = spark.read.parquet(f"{scratch}/outbox"), BatchLog(spark, f"{scratch}/deliveries")
    with pytest.raises(Exception, match="."):
        send_once(queued, sender, log, 3, slice_rows=5)
    stored = {row.message_key for row in log.read().collect()} if log.read() is not None else set()
    os.rename(stop, f"{stop}-over")
    assert send_once(queued, sender, log, 3, slice_rows=5).count() == 40
    counts = Counter(name.split("-")[0] for name in os.listdir(sent))
    assert counts.keys() == {f"m{i}" for i in range(40)}
    assert stored and all(counts[message] == 1 for message in stored)


def test_syncs_count_and_refuse_rejected_records(spark, small, scratch):
    configure(spark)
    land, warehouse = Landing(spark, small), Warehouse(spark, scratch)
    with pytest.raises(sync.RejectedRecords):
        sync.run_sync_orders(land, warehouse, T1)
    assert warehouse.read("sale_order").count() == 0
    orders, lines = sync.run_sync_orders(land, warehouse, T1, "quarantine").collect()
    for row, spec in ((orders, sync.ORDERS), (lines, sync.LINES)):
        assert row.fetched == row.upserted + row.rejected == sync.checked_rows(land, spec).count()
        assert row.rejected == warehouse.table(f"{spec.table}_rejects").read().count()
    assert orders.rejected > 0


def test_an_empty_domain_updates_cancelled_orders(spark, small):
    configure(spark)
    first = {row.src_id: row for row in sync.upsert_sale_orders(spark, small).collect()}
    again = {row.src_id: row for row in sync.resync_cancelled_orders(spark, small).collect()}
    every = {row.src_id: row.state for row in sync.current_rows(
        sync.order_scan_checked(Landing(spark, small), []), "sale_order").collect()}
    assert {src_id: row.state for src_id, row in again.items()} == every
    assert all(again[src_id].id == row.id for src_id, row in first.items())
    new = sorted(again.keys() - first.keys())
    assert [again[src_id].id for src_id in new] == list(range(len(first) + 1, len(again) + 1))
    assert sum(again[src_id].state != row.state for src_id, row in first.items()) > 0


def test_a_live_model_is_read_in_ranges_with_the_filter_forwarded(spark, scratch):
    # Stands in for a live source; its orders are made up for the test.
    class Orders:
        def id_bounds(self, model, domain):
            return 1, 100

        def read(self, model, domain, fields, first, last):
            open(f"{scratch}/{first}-{last}-{uuid.uuid4().hex}", "w").write(repr((model, domain, fields)))
            return [{"id": i, "state": "sale" if i % 2 else False, "total": "x" if i == 3 else i} for i in range(first, last + 1)]

    orders = read_model(spark, Orders(), "sale.order", "id long, state string, total double", [("id", ">", 0)], ids_per_task=30)
    found = orders.where("state = 'sale'").collect()
    assert [tuple(row) for row in sorted(found)][:2] == [(1, "sale", 1.0), (3, "sale", None)] and len(found) == 50
    asked = {name.rsplit("-", 1)[0]: open(f"{scratch}/{name}").read() for name in os.listdir(scratch)}
    assert asked.keys() == {"1-30", "31-60", "61-90", "91-100"}
    assert set(asked.values()) == {repr(("sale.order", [("id", ">", 0), ("state", "=", "sale")], ["id", "state", "total"]))}


def test_a_batch_stored_as_changes_writes_only_its_own_rows(spark, scratch):
    def batch(keys, value):
        return spark.createDataFrame([(key, seq, value) for seq, key in enumerate(keys)], "src_id long, seq long, x string")

    batches = [(batch(range(16), "old"), T1), (batch([5, 40, 5], "new"), T2), (batch([40, 3, 20], "newest"), T2)]
    table, expected = VersionedTable(spark, scratch), None
    for version, (rows, time) in enumerate(batches, 1):
        table.merge_as_changes(rows, "src_id", ["x"], time, "id", version=version)
        expected = upsert(expected, rows, "src_id", ["x"], time, "id")
        assert sorted(map(tuple, table.read(version).select(*expected.columns).collect())) == sorted(map(tuple, expected.collect()))
    assert dict(table.history().groupBy("_version").count().collect()) == {1: 16, 2: 2, 3: 3}
    # A merge takes them all into its buckets.
    table.merge(batch([41], "last"), "src_id", ["x"], T2, "id")
    assert table.read().count() == 19 and table.read().where("src_id = 41").first().id == 19


def test_each_run_of_a_sync_writes_only_its_own_rows(spark, small, scratch):
    configure(spark)
    land = Landing(spark, small)
    table = sync_stock_runs(land, Warehouse(spark, scratch))
    per_run = land.records("quant_records").selectExpr("run_id", "try_variant_get(v, '$.id', 'long') AS id").distinct()
    stored = sum(spark.read.parquet(table.path_of(run)).count() for run in table.versions())
    assert table.read().count() < stored <= per_run.count()
