"""Each audit and report against a plain Python version of its rules, on landed tables."""

import bisect
import json
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from keelson.operators import events as ev
from keelson.plans import alerts, audit, events, history, incremental, retries, stock, sync
from keelson.session import configure
from keelson.sinks.warehouse import Warehouse
from keelson.sources.landing import Landing

NUMBER = re.compile(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*")


def rows(df, *columns):
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def price(value):
    """A price as a number, 0.0 when empty; None when it can't be read."""
    if not value:
        return 0.0
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return float(value)
    return float(value) if isinstance(value, str) and NUMBER.fullmatch(value) else None


def key(name):
    return name.lower().rstrip(" ")


@pytest.fixture(scope="module")
def land(spark, small):
    configure(spark)
    return Landing(spark, small)


@pytest.fixture(scope="module")
def tables(spark, small):
    """The synced tables as dictionaries by ``src_id``."""
    made = {"orders": sync.upsert_sale_orders, "lines": sync.upsert_order_lines, "stock": sync.upsert_stock}
    return {name: {row.src_id: row for row in query(spark, small).collect()} for name, query in made.items()}


def records(land, name):
    """``{seq: (run_id, record)}`` of a record table."""
    return {row.seq: (row.run_id, json.loads(row.rec)) for row in land.table(name).collect()}


def cost_history(land):
    """``{(run, product): (cost, priced_run)}``."""
    landed, known, found = records(land, "product_records"), {}, {}
    for run in range(1, 9):
        for seq, (landed_run, record) in landed.items():
            cost = price(record.get("standard_price"))
            if landed_run == run and cost is not None and (record["id"] not in known or known[record["id"]][0] < seq):
                known[record["id"]] = (seq, cost, run)
        found |= {(run, product): (cost, priced) for product, (_, cost, priced) in known.items()}
    return found


def test_costs_are_carried_from_run_to_run(spark, small, land):
    got = rows(history.sync_line_cost_history(spark, small))
    assert {(run, product): (cost, priced) for run, product, cost, priced in got} == cost_history(land)


def test_applying_cost_runs_again_changes_nothing(land, scratch):
    warehouse = Warehouse(land.spark, scratch)
    first = sorted(rows(history.sync_cost_runs(land, warehouse, range(1, 6)).read()))
    assert sorted(rows(history.sync_cost_runs(land, warehouse, range(1, 6)).read())) == first
    later = rows(history.sync_cost_runs(land, warehouse).read())
    assert sorted(row for row in later if row[-1] <= 5) == first and len(later) > len(first)


def test_unreadable_price_keeps_the_earlier_cost(spark, scratch):
    made = [(1, 1, 7, 10.0), (2, 2, 7, "x"), (3, 3, 7, False), (4, 3, 8, "2.5"), (4, 3, 8, "2.5")]
    spark.createDataFrame([(seq, run, json.dumps({"id": product, "standard_price": cost})) for seq, run, product, cost in made],
                          "seq long, run_id int, rec string").withColumn("exported_at", F.current_timestamp()).write.parquet(
        f"{scratch}/product_records.parquet")
    warehouse = Warehouse(spark, f"{scratch}/warehouse")
    log = history.sync_cost_runs(Landing(spark, scratch), warehouse, range(1, 5))
    assert sorted(rows(log.read(), "run_id", "product_id", "cost", "priced_run")) == [
        (1, 7, 10.0, 1), (2, 7, 10.0, 1), (3, 7, 0.0, 3), (3, 8, 2.5, 3), (4, 7, 0.0, 3), (4, 8, 2.5, 3)]
    assert rows(warehouse.log("product_cost_rejects").read()) == [(2, 7, ["standard_price"])]


def test_margins(spark, small, land, tables):
    costs, first = cost_history(land), {}
    for run, record in records(land, "order_line_records").values():
        first[record["id"]] = min(run, first.get(record["id"], run))
    expected = defaultdict(lambda: [0, 0.0, 0.0, 0])
    for line in tables["lines"].values():
        order = tables["orders"].get(line.order_id)
        if order and order.state in ("sale", "done"):
            known = [costs[run, line.product_id][0] for run in range(first[line.src_id], 9) if (run, line.product_id) in costs]
            cost = known[0] if known else 0.0
            total = expected[line.product_id, order.date_order.strftime("%Y-%m")]
            for at, value in enumerate((1, line.price_subtotal, line.qty * cost, cost == 0)):
                total[at] += value
    got = {(row[0], row[1]): row[2:] for row in rows(history.product_margin_report(spark, small))}
    assert got.keys() == expected.keys()
    for group, (lines, revenue, cost, uncosted) in expected.items():
        assert got[group] == (lines, pytest.approx(revenue), pytest.approx(cost), pytest.approx(revenue - cost, abs=1e-6), uncosted)


def confirmed(tables):
    return [(line, tables["orders"][line.order_id]) for line in tables["lines"].values()
            if line.order_id in tables["orders"] and tables["orders"][line.order_id].state == "sale" and line.product_id]


def test_coverage(spark, small, tables):
    expected = defaultdict(lambda: [0.0, 0.0, 0.0])
    for quant in tables["stock"].values():
        if quant.product_id:
            expected[quant.product_id][0] += quant.quantity
            expected[quant.product_id][1] += quant.reserved_quantity
    for line, _ in confirmed(tables):
        expected[line.product_id][2] += line.qty
    got = {row[0]: row[1:] for row in rows(stock.stock_coverage(spark, small))}
    assert got == {product: pytest.approx((*total, max(0.0, total[2] - total[0])), abs=1e-6)
                   for product, total in expected.items()}


def test_allocation(spark, small, tables):
    def exact(x):
        return Decimal(repr(x)).quantize(Decimal("0.001"), ROUND_HALF_UP)

    left, expected = defaultdict(Decimal), {}
    for quant in tables["stock"].values():
        left[quant.product_id] += exact(quant.quantity)
    for line, order in sorted(confirmed(tables), key=lambda x: (x[1].date_order, x[1].src_id, x[0].src_id)):
        wanted = exact(line.qty)
        if wanted > 0:
            given = max(Decimal(0), min(wanted, left[line.product_id]))
            left[line.product_id] -= given
            expected[line.src_id] = (float(wanted), float(given), "full" if given == wanted else "part" if given else "none")
    got = {row[0]: row[3:] for row in rows(stock.allocate_stock(spark, small))}
    assert got == expected


def turnaround(arrivals, logs):
    by_name, found = defaultdict(list), {seq: (None, None, None) for seq, _, _ in arrivals}
    for seq, name, at in arrivals:
        by_name[key(name)].append((at, seq))
    for known in by_name.values():
        known.sort()
    for at, seq, name, feed in sorted((at, seq, name, feed) for seq, name, at, feed in logs if name is not None):
        known = by_name.get(key(name), [])
        place = bisect.bisect_right(known, (at, float("inf"))) - 1
        if place >= 0 and found[known[place][1]][0] is None:
            found[known[place][1]] = (seq, feed, pytest.approx((at - known[place][0]).total_seconds() / 60))
    return found


def test_turnaround(spark, small, land):
    arrivals = ev.validate_arrivals(land.events("arrival_events")).where("status = 'ok'")
    logs = land.table("station_logs").where("op = 'insert'")
    expected = turnaround(rows(arrivals, "seq", "order_id", "received_at"), rows(logs, "seq", "order_id", "logged_at", "feed"))
    assert {row[0]: row[1:] for row in rows(audit.truck_turnaround(spark, small))} == expected


def test_turnaround_with_ties_and_one_frequent_name(spark):
    from keelson.operators.yard import truck_turnaround

    arrivals = spark.range(600).selectExpr("id AS seq", "'S1' AS order_name", "timestamp_seconds(1700000000 + (id div 3) * 1700) AS at")
    logs = spark.range(400).selectExpr("id AS seq", "if(id % 7 = 0, ' S1', 's1 ') AS order_name",
                                       "timestamp_seconds(1699990000 + (id div 2) * 3400) AS at", "'S3A' AS feed")
    expected = turnaround(rows(arrivals), rows(logs, "seq", "order_name", "at", "feed"))
    assert {row[0]: row[1:] for row in rows(truck_turnaround(arrivals, logs))} == expected


def test_names_reach_orders_both_ways(spark, small, land, tables):
    used = Counter(rows(audit.names_in_use(land)))
    orders = [(row.src_id, row.name) for row in tables["orders"].values() if row.name]

    def lowest(found):
        return min(found, default=None)

    got = rows(audit.audit_order_names(spark, small))
    assert {row[:2]: row[2:] for row in got} == {
        (feed, name): (uses, lowest(i for i, other in orders if other == name),
                       lowest(i for i, other in orders if key(other) == key(name))) for (feed, name), uses in used.items()}


def test_exact_name_lookup(spark):
    orders = spark.createDataFrame([(1, "s1 ", 5), (2, "S1", 6)], "src_id long, name string, picking_id long")
    asked = spark.createDataFrame([("S1",), ("s1",)], "name string")
    found = {exact: dict(rows(ev.resolve_names(asked, "name", ev.orders_by_name(orders, exact), exact), "name", "src_id"))
             for exact in (False, True)}
    assert found == {False: {"S1": 1, "s1": 1}, True: {"S1": 2, "s1": None}}


def test_missed_deliveries(spark, small, land, tables):
    landed = records(land, "order_records")
    winners = {row.src_id: row.seq for row in sync.current_rows(audit.order_scan_checked(land), "sale_order").collect()}
    requests = rows(events.stream_notify_requests(spark, small), "order_name", "status", "picking_id")
    logs = rows(events.resolve_completion_logs(spark, small).join(land.table("station_logs"), "seq"),
                "order_id", "route", "picking_id")
    marked = {picking for _, status, picking in requests + logs if status in ("ok", "outbox")}
    reported = {key(name) for name, _, _ in requests + logs if name is not None}
    first = {}
    for order in sorted(tables["orders"].values(), key=lambda row: row.src_id):
        first.setdefault(key(order.name), order.src_id)
    states = {}
    for _, (_, record) in sorted(records(land, "picking_records").items()):
        states[record["id"]] = record.get("state") if isinstance(record.get("state"), str) else None
    expected = {}
    for order in tables["orders"].values():
        if order.name and key(order.name) in reported:
            for picking in set(landed[winners[order.src_id]][1].get("picking_ids") or []) - marked - {0}:
                reason = "shared_name" if first[key(order.name)] < order.src_id else "later_delivery"
                expected[order.src_id, picking] = (reason, states.get(picking))
    assert {row[:2]: row[2:] for row in rows(audit.missed_deliveries(spark, small))} == expected


def test_change_feed_replays_to_the_final_table(land, scratch):
    warehouse = Warehouse(land.spark, scratch)
    log = audit.sync_changes(land, warehouse, "sale_order")
    names = [name for name in sync.ORDERS.data if name != "src_write_date"]
    state = {}
    for row in log.read().orderBy("run_id").collect():
        new = {name: row[name] for name in names}
        if row.change == "insert":
            assert row.src_id not in state and row.columns == []
        else:
            assert row.columns == sorted(name for name in names if new[name] != state[row.src_id][name]) != []
        state[row.src_id] = new
    final = warehouse.table("sale_order").read().collect()
    assert state == {row.src_id: {name: row[name] for name in names} for row in final}
    before = log.read().count()
    assert audit.sync_changes(land, warehouse, "sale_order").read().count() == before


def test_reconciling_finds_all_four_issues(spark):
    columns = sync.STOCK.data
    kinds = dict.fromkeys(("product_id", "location_id"), "long") | dict.fromkeys(("quantity", "reserved_quantity"), "double")
    schema = "src_id long, " + ", ".join(f"{name} {kinds.get(name, 'string')}" for name in columns)

    def row(src_id, quantity=1.0, product=5):
        return (src_id, *[{"quantity": quantity, "product_id": product, "location_id": 8, "reserved_quantity": 0.0}.get(
            name, "t") for name in columns])

    stored = spark.createDataFrame([row(1), row(2), row(3), row(4)], schema)
    source = spark.createDataFrame([
        (*row(1), True, []), (*row(2, 2.0), True, []), (*row(3), False, []), (*row(4), True, ["quantity"]),
        (*row(5), True, []), (*row(6, product=2**40), True, []), (*row(7), False, [])],
        schema + ", passes boolean, errors array<string>")
    assert sorted(rows(audit.reconcile(stored, source, "inventory_stock"), "src_id", "issue", "columns")) == [
        (2, "outdated", ["quantity"]), (3, "withdrawn", []), (4, "rejected", []), (5, "missing", []), (6, "rejected", [])]


def test_reconciling_parses_each_record_once(land, scratch, monkeypatch):
    warehouse, parsed, read = Warehouse(land.spark, scratch), [], Landing.records
    typed = audit.typed_records(land, warehouse)
    monkeypatch.setattr(Landing, "records", lambda self, name, dedupe=True: parsed.append(name) or read(self, name, dedupe))
    stored = incremental.sync_stock_runs(land, warehouse, typed["inventory_stock"]).read()
    latest = audit.latest_from_source(land, typed, "inventory_stock")
    assert 0 < stored.count() <= latest.count()
    assert set(parsed) == {"location_records"}


def test_retries_follow_the_order_runs(land, scratch):
    warehouse = Warehouse(land.spark, scratch)
    job, last = retries.retry_runs(land, warehouse)
    got = {row[0]: row[1:] for row in rows(job.outcomes(last), "seq", "first_status", "status", "resolved_at", "picking_id")}

    times = incremental.run_times(land, "order_records")
    names = {run: {row.name_key: row.picking_id for row in ev.orders_by_name(warehouse.table("sale_order").read(run)).collect()}
             for run, _ in times}
    expected = {}
    logs = land.table("station_logs").where("op = 'insert'")
    for seq, name, logged in rows(logs, "seq", "order_id", "logged_at"):
        logged = logged.astimezone(times[0][1].tzinfo)
        done = [run for run, time in times if time <= logged]
        tries = [(done[-1] if done else None, logged), *[(run, time) for run, time in times if time > logged]]
        statuses = []
        for run, time in tries:
            picking = names[run].get(key(name)) if run is not None and name is not None else None
            statuses.append("not_found" if picking is None else "ok" if picking else "no_picking")
            if statuses[-1] == "ok":
                break
        ok = statuses[-1] == "ok"
        expected[seq] = (statuses[0], statuses[-1], time if ok else None, picking if ok else None)
    assert {seq: (*row[:2], row[2] and row[2].astimezone(times[0][1].tzinfo), row[3]) for seq, row in got.items()} == expected

    sent = rows(land.spark.read.parquet(*[f"{job.deliveries.root}/{b.folder}" for b in job.deliveries._committed().values()]), "seq")
    retries.retry_runs(land, warehouse)
    assert job.deliveries.read().count() == len(sent) == sum(row[1] == "ok" for row in expected.values())


def test_alerts_do_not_depend_on_batches_or_restarts(spark, small, land, scratch):
    def refuse(payload, key):
        raise ConnectionError("no endpoint")

    for feed in ("arrival_events", "notify_requests", "station_logs"):
        land.table(feed).repartition(3).write.parquet(f"{scratch}/landed/{feed}.parquet")
    warehouse = Warehouse(spark, f"{scratch}/warehouse")
    sync.sync_table(land, warehouse, sync.ORDERS, on_error="quarantine")
    split = Landing(spark, f"{scratch}/landed")
    alerts.run_alert_streams(split, warehouse, refuse, max_files=1)
    found = alerts.run_alert_streams(split, warehouse, refuse, max_files=1)

    expected = Counter()
    arrivals = ev.validate_arrivals(land.events("arrival_events"))
    requests = events.notify_outcomes(land, warehouse.read("sale_order"))
    logs = ev.resolve_completion_logs(land.table("station_logs"), ev.orders_by_name(warehouse.read("sale_order")))
    for source, outcomes, time in (("arrival", arrivals, "received_at"), ("notify", requests, "received_at"), ("log", logs, "logged_at")):
        for at, status in rows(outcomes, time, "status"):
            if status != "ok":
                expected[source, at.replace(minute=0, second=0, microsecond=0), status] += 1
    assert {row[:3]: row[3] for row in rows(found.totals())} == expected
    assert set(rows(found.deliveries("log").read(), "delivery", "error")) == {("failed", "ConnectionError: no endpoint")}
