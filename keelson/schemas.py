"""Schemas of the stored tables."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


SALE_ORDER = _schema(
    ("id", LongType()), ("src_id", LongType()), ("name", StringType()),
    ("partner_id", LongType()), ("partner_name", StringType()), ("state", StringType()),
    ("date_order", TimestampNTZType()), ("picking_id", LongType()),
    ("amount_untaxed", DoubleType()), ("amount_tax", DoubleType()),
    ("amount_total", DoubleType()), ("src_write_date", StringType()),
    ("synced_at", TimestampType()),
)

SALE_ORDER_LINE = _schema(
    ("src_id", LongType()), ("order_id", LongType()), ("order_name", StringType()),
    ("product_id", LongType()), ("product_name", StringType()), ("product_code", StringType()),
    ("qty", DoubleType()), ("price_unit", DoubleType()), ("cost", DoubleType()),
    ("price_subtotal", DoubleType()), ("src_write_date", StringType()),
    ("synced_at", TimestampType()),
)

INVENTORY_STOCK = _schema(
    ("src_id", LongType()), ("product_id", LongType()), ("product_name", StringType()),
    ("product_code", StringType()), ("location_id", LongType()), ("location_name", StringType()),
    ("quantity", DoubleType()), ("reserved_quantity", DoubleType()),
    ("src_write_date", StringType()), ("synced_at", TimestampType()),
)

DB_TRUCK = _schema(
    ("id", LongType()), ("order_id", StringType()), ("rfid_tag", StringType()),
    ("license_plate", StringType()), ("company", StringType()),
    ("arrival_time", TimestampType()), ("gas_type", StringType()),
)

WEBHOOK_ERROR_LOG = _schema(
    ("id", LongType()), ("trigger_name", StringType()), ("picking_id", LongType()),
    ("error_msg", StringType()), ("failed_at", TimestampType()),
)

REJECTS = _schema(("seq", LongType()), ("src_id", LongType()))

# Data columns a merge overwrites, per stored table (key and audit excluded).
ORDER_DATA = [f.name for f in SALE_ORDER.fields][2:-1]
LINE_DATA = [f.name for f in SALE_ORDER_LINE.fields][1:-1]
STOCK_DATA = [f.name for f in INVENTORY_STOCK.fields][1:-1]

# The stored tables; jobs create the missing ones before they write.
TABLES = {
    "sale_order": SALE_ORDER,
    "sale_order_line": SALE_ORDER_LINE,
    "inventory_stock": INVENTORY_STOCK,
    "db_truck": DB_TRUCK,
    "webhook_error_log": WEBHOOK_ERROR_LOG,
}

# Of these, the append-only logs; the others are keyed tables.
LOGS = ("db_truck", "webhook_error_log")
