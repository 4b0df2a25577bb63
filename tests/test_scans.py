"""Scans take a caller's domain and limit in place of their default filter."""

from keelson.plans.scans import scan_order_lines, scan_stock_quants


def rows(df):
    return sorted(map(str, df.collect()))


def test_a_domain_can_restate_the_default_stock_filter(spark, small):
    assert rows(scan_stock_quants(spark, small, [("location_id.usage", "=", "internal")])) == rows(
        scan_stock_quants(spark, small))


def test_an_empty_domain_keeps_lines_of_cancelled_orders(spark, small):
    every = {r.seq for r in scan_order_lines(spark, small, []).collect()}
    assert every > {r.seq for r in scan_order_lines(spark, small).collect()}


def test_a_limit_keeps_the_first_lines_by_id(spark, small):
    ids = sorted(r.src_id for r in scan_order_lines(spark, small).collect())
    assert [r.src_id for r in scan_order_lines(spark, small, limit=5).collect()] == ids[:5]
