"""Each query with reference SQL equals that SQL run by DuckDB on the same tables."""

import math
import os

import duckdb
import pytest

from keelson.plans import events, reports, scans
from keelson.plans.oracle import oracle_queries
from keelson.sources.landing import table_path

QUERIES = {
    "current_order_lines": scans.current_order_lines,
    "filter_active_orders": reports.filter_active_orders,
    "unpack_many2one": reports.unpack_many2one,
    "first_related_id": reports.first_related_id,
    "coalesce_falsy": reports.coalesce_falsy,
    "last_write_wins": reports.last_write_wins,
    "build_cost_map": reports.build_cost_map,
    "union_completion_feeds": events.union_completion_feeds,
}

TABLES = ["order_records", "order_line_records", "product_records", "location_records",
          "quant_records", "picking_records", "arrival_events", "notify_requests",
          "station_logs"]


def duck_rows(folder, sql):
    con = duckdb.connect()
    for name in TABLES:
        path = table_path(folder, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def normal(rows):
    def cell(x):
        if isinstance(x, float):
            return None if math.isnan(x) else round(x, 6)
        return x
    return sorted((tuple(cell(c) for c in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_equals_reference_sql(spark, data_dir, folder, name):
    base = f"{data_dir}/{folder}"
    got = normal(QUERIES[name](spark, base).collect())
    want = normal(duck_rows(base, oracle_queries()[name]))
    assert len(got) == len(want)
    assert got == want


def test_every_sql_file_has_a_query():
    assert set(oracle_queries()) == set(QUERIES)
