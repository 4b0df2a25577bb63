"""Scalar column expressions over loosely typed ERP values."""

from keelson.functions.values import (
    WHITESPACE,
    as_text,
    date_value,
    event_text,
    field,
    first_related_id,
    in_int32,
    is_falsy,
    json_text,
    notify_payload,
    number_error,
    number_value,
    order_date,
    parse_record,
    related_count,
    relation_id,
    relation_label,
    split_display,
    utf16_length,
)

__all__ = [
    "WHITESPACE",
    "as_text",
    "date_value",
    "event_text",
    "field",
    "first_related_id",
    "in_int32",
    "is_falsy",
    "json_text",
    "notify_payload",
    "number_error",
    "number_value",
    "order_date",
    "parse_record",
    "related_count",
    "relation_id",
    "relation_label",
    "split_display",
    "utf16_length",
]
