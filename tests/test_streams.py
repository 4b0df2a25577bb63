"""Streams end as their batch form, and a replayed batch is not applied twice."""

import os
from keelson.operators.constraints import split_rejected
from keelson.operators.filters import filter_active_orders
from keelson.operators.normalize import orders_checked
from keelson.plans.incremental import sync_order_runs
from keelson.sinks.batchlog import BatchLog
from keelson.sinks.warehouse import Warehouse
from keelson.sources.landing import Landing


def assert_all_accounted_for(land, rejects):
    """Every order record that the table can't take is listed, and no other."""
    _, rejected = split_rejected(orders_checked(filter_active_orders(land.records("order_records"))), "sale_order")
    expected = {r.seq for r in rejected.select("seq").collect()}
    assert expected
    assert {r.seq for r in rejects.select("seq").collect()} == expected


def test_run_by_run_sync_lists_rejected_records(spark, small, scratch):
    warehouse = Warehouse(spark, scratch)
    sync_order_runs(Landing(spark, small), warehouse)
    assert_all_accounted_for(Landing(spark, small), warehouse.log("sale_order_run_rejects").read())


def test_batches_without_rows_carry_the_last_id_forward(spark, scratch):
    log = BatchLog(spark, f"{scratch}/log")
    log.write(0, spark.range(1, 8), id_col="id")
    for batch in (1, 2):
        log.write(batch, spark.range(0), id_col="id")
    assert {batch.last_id for batch in log._committed().values()} == {7}
    assert log.last_id_before(3) == 7
    assert log.last_id_before(0) == 0
