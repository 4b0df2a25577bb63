"""Request and log events: parsing, validation and order-name resolution.

The same functions serve a batch DataFrame and a streaming micro-batch, so a
replayed feed and a live one give the same outcomes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions import event_text, field, is_falsy, notify_payload, parse_record

ARRIVAL_FIELDS = ["order_id", "rfid_tag", "gas_type"]
OPTIONAL_ARRIVAL_FIELDS = ["license_plate", "company"]
NOTIFY_FIELDS = ["order_id"]

OK, INVALID_JSON, MISSING_FIELDS = "ok", "invalid_json", "missing_fields"
NOT_FOUND, NO_PICKING, ERROR = "not_found", "no_picking", "error"

# Trigger name of each completion log feed.
TRIGGER_NAMES = {"S3A": "trg_S3a_AfterInsert", "S3B": "trg_S3b_AfterInsert"}

NOT_FOUND_MESSAGE = "picking_id not found in sale_order"
NO_PICKING_MESSAGE = "order has no delivery (picking_id 0)"

# Width of the stored arrival text columns, in UTF-16 code units.
ARRIVAL_TEXT_WIDTH = 50


def is_object(v: Column) -> Column:
    """True for a parsed JSON object (not an array, scalar or failed parse)."""
    return F.coalesce(F.startswith(F.to_json(v), F.lit("{")), F.lit(False))


def request_object(body: Column, relayed: Column | None = None) -> Column:
    """The request object as a variant: the body, or its ``body`` field when relayed."""
    v = parse_record(body)
    if relayed is None:
        return v
    return F.when(relayed, F.try_variant_get(v, "$.body", "variant")).otherwise(v)


def parse_json_events(events: DataFrame, body: str = "body") -> DataFrame:
    """Flag malformed bodies: ``(seq, valid, keys, order_id_json)``."""
    v = parse_record(F.col(body))
    valid = is_object(v)
    keys = F.when(valid, F.array_sort(F.json_object_keys(F.col(body))))
    order_json = F.when(valid, F.to_json(field(v, "order_id")))
    return events.select("seq", valid.alias("valid"), keys.alias("keys"),
                         order_json.alias("order_id_json"))


def validation_status(obj: Column, required: list[str]) -> Column:
    """``invalid_json``, then ``missing_fields`` for any falsy required field, else ``ok``."""
    missing = None
    for name in required:
        falsy = is_falsy(field(obj, name))
        missing = falsy if missing is None else (missing | falsy)
    return (F.when(~is_object(obj), F.lit(INVALID_JSON))
            .when(missing, F.lit(MISSING_FIELDS))
            .otherwise(F.lit(OK)))


def validate_arrivals(events: DataFrame) -> DataFrame:
    """Arrival requests with ``status`` and their text fields.

    Status is ``invalid_json``, ``missing_fields``, ``error`` (a stored text
    wider than its column) or ``ok``. Non-ok rows have null text fields.
    """
    obj = request_object(F.col("body"))
    status = validation_status(obj, ARRIVAL_FIELDS)
    texts = {name: event_text(field(obj, name)) for name in ARRIVAL_FIELDS}
    for name in OPTIONAL_ARRIVAL_FIELDS:
        x = field(obj, name)
        texts[name] = F.when(is_falsy(x), F.lit("")).otherwise(event_text(x))
    staged = events.select("seq", "received_at", status.alias("_status"),
                           *[t.alias(n) for n, t in texts.items()])
    too_wide = None
    for name in ARRIVAL_FIELDS + OPTIONAL_ARRIVAL_FIELDS:
        wide = F.octet_length(F.encode(F.col(name), "UTF-16LE")) > 2 * ARRIVAL_TEXT_WIDTH
        too_wide = wide if too_wide is None else (too_wide | wide)
    final = (F.when(F.col("_status") != OK, F.col("_status"))
             .when(F.coalesce(too_wide, F.lit(False)), F.lit(ERROR))
             .otherwise(F.lit(OK)))
    keep = final == OK
    return staged.select(
        "seq", "received_at", final.alias("status"),
        *[F.when(keep, F.col(n)).alias(n) for n in ARRIVAL_FIELDS + OPTIONAL_ARRIVAL_FIELDS],
    )


def stringify_event_fields(events: DataFrame) -> DataFrame:
    """Text of each arrival field for requests whose body is a JSON object."""
    obj = parse_record(F.col("body"))
    rows = events.select("seq", obj.alias("_v")).where(is_object(F.col("_v")))
    return rows.select("seq", *[event_text(field(F.col("_v"), n)).alias(n)
                                for n in ARRIVAL_FIELDS])


def validate_notify(requests: DataFrame) -> DataFrame:
    """Completion requests with ``status`` and ``order_name`` (text of order_id)."""
    obj = request_object(F.col("body"), F.col("route") == F.lit("relay"))
    staged = requests.select("*", obj.alias("_obj"))
    status = validation_status(F.col("_obj"), NOTIFY_FIELDS)
    name = F.when(status == OK, event_text(field(F.col("_obj"), "order_id")))
    return staged.select(*requests.columns, status.alias("status"), name.alias("order_name"))


def relay_webhook_events(requests: DataFrame) -> DataFrame:
    """Relayed envelopes reduced to ``{"order_id": ...}``; null when there is none."""
    v = parse_record(F.col("body"))
    rows = requests.where(F.col("route") == "relay").select("seq", v.alias("_v"))
    rows = rows.where(is_object(F.col("_v")))
    inner = F.try_variant_get(F.col("_v"), "$.body", "variant")
    value = field(inner, "order_id")
    payload = F.when(is_object(inner) & value.isNotNull(),
                     F.to_json(F.struct(value.alias("order_id"))))
    return rows.select("seq", payload.alias("payload"))


def name_key(name: Column, exact: bool = False) -> Column:
    """Order-name match key: lower case, trailing spaces removed; the name itself when ``exact``."""
    return name if exact else F.rtrim(F.lower(name))


def orders_by_name(sale_order: DataFrame, exact: bool = False) -> DataFrame:
    """One row per name key: the lowest src_id, its picking and the number of orders.

    A min aggregate with a map-side partial step, so a name shared by very
    many orders is reduced before the shuffle.
    """
    named = sale_order.where(F.col("name") != "").select(
        name_key(F.col("name"), exact).alias("name_key"), "src_id", "picking_id"
    )
    return named.groupBy("name_key").agg(
        F.min(F.struct("src_id", "picking_id")).alias("_first"),
        F.count(F.lit(1)).alias("n_orders"),
    ).select("name_key", F.col("_first.src_id").alias("src_id"),
             F.col("_first.picking_id").alias("picking_id"), "n_orders")


def resolve_names(rows: DataFrame, name_col: str, by_name: DataFrame, exact: bool = False) -> DataFrame:
    """Left-join rows to the name lookup; adds ``src_id`` and ``picking_id``.

    ``exact`` must be as given to :func:`orders_by_name`.
    """
    keyed = rows.withColumn("_key", name_key(F.col(name_col), exact))
    lookup = by_name.select(F.col("name_key").alias("_key"), "src_id", "picking_id")
    return keyed.join(lookup, "_key", "left").drop("_key")


def resolution_status(src_id: Column, picking_id: Column) -> Column:
    return (F.when(src_id.isNull(), F.lit(NOT_FOUND))
            .when(picking_id == 0, F.lit(NO_PICKING))
            .otherwise(F.lit(OK)))


def resolve_notify(validated: DataFrame, by_name: DataFrame, exact: bool = False) -> DataFrame:
    """Outcome of validated completion requests: ``(seq, order_name, status, picking_id, src_id)``.

    ``received_at`` comes along if the requests have it.

    Valid requests are resolved by order name; the first failing rule gives
    the status (invalid_json, missing_fields, not_found, no_picking, ok).
    """
    resolved = resolve_names(validated, "order_name", by_name, exact)
    status = F.when(F.col("status") != OK, F.col("status")).otherwise(
        resolution_status(F.col("src_id"), F.col("picking_id")))
    return resolved.select("seq", "order_name", status.alias("status"), "picking_id", "src_id",
                           *[name for name in ("received_at",) if name in validated.columns])


def union_completion_feeds(logs: DataFrame, feeds: dict[str, str] | None = None) -> DataFrame:
    """Inserted rows of the enabled log feeds, tagged with their trigger name.

    Updates and deletes are ignored; duplicates are kept. A feed left out of
    ``feeds`` contributes nothing.
    """
    feeds = TRIGGER_NAMES if feeds is None else feeds
    if not feeds:
        return logs.where(F.lit(False)).withColumn("trigger_name", F.lit(None).cast("string"))
    inserts = logs.where((F.col("op") == "insert") & F.col("feed").isin(*feeds))
    trigger = F.coalesce(*[F.when(F.col("feed") == f, F.lit(t)) for f, t in feeds.items()]) \
        if len(feeds) > 1 else F.lit(next(iter(feeds.values())))
    return inserts.withColumn("trigger_name", trigger)


def resolve_completion_logs(logs: DataFrame, by_name: DataFrame,
                            feeds: dict[str, str] | None = None, exact: bool = False) -> DataFrame:
    """Resolve inserted log rows to orders: status, picking id and payload."""
    tagged = union_completion_feeds(logs, feeds)
    resolved = resolve_names(tagged, "order_id", by_name, exact)
    status = resolution_status(F.col("src_id"), F.col("picking_id"))
    route = F.when(status == OK, F.lit("outbox")).otherwise(F.lit("error_log"))
    return resolved.withColumn("status", status).withColumn("route", route).withColumn(
        "payload", F.when(status == OK, notify_payload(F.col("picking_id")))
    )


def error_log_rows(resolved: DataFrame) -> DataFrame:
    """Failed resolutions as error-log rows ``(seq, trigger_name, picking_id, error_msg, failed_at)``."""
    failed = resolved.where(F.col("status").isin(NOT_FOUND, NO_PICKING))
    message = F.when(F.col("status") == NOT_FOUND, F.lit(NOT_FOUND_MESSAGE)).otherwise(
        F.lit(NO_PICKING_MESSAGE))
    picking = F.when(F.col("status") == NOT_FOUND, F.lit(None).cast("long")).otherwise(
        F.col("picking_id"))
    return failed.select("seq", "trigger_name", picking.alias("picking_id"),
                         message.alias("error_msg"), F.col("logged_at").alias("failed_at"))
