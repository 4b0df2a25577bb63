"""Column expressions that read loosely typed ERP values.

Records arrive as JSON objects. An empty field may be absent, ``null``,
``false``, ``0``, ``""``, ``[]`` or ``{}`` ("falsy"); relations are
``[id, "label"]`` or ``[id]``; numbers sometimes arrive as numeric text.
Every helper here is a built-in Spark expression over a variant column, so
it stays inside whole-stage code generation and runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON texts (as written by to_json, without spaces) of the falsy values.
FALSY_JSON = ["null", "false", "0", '""', "[]", "{}"]

# A JSON string holding a plain decimal number, optionally signed, with an
# optional fraction and exponent and surrounding white space ("12.5", " 3").
_NUMERIC_STRING = r'^"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"$'

# Accepted order date shape: a calendar date, optionally a time after a
# space or 'T', optionally a fraction of up to six digits.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?\z"

# JSON text of a relation: an integer id in first place, and a label without escapes after it.
_FIRST_ID = r"^\[(-?[0-9]{1,18})[,\]]"
_PLAIN_LABEL = r'^\[-?[0-9]+,"([^"\\]+)"'

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def _python_whitespace() -> str:
    """Every character for which Python's ``str.isspace`` is true.

    ``str.strip()`` removes exactly these, while Spark's ``trim`` removes
    only the ASCII space, so labels are stripped with ``btrim`` over this set.
    """
    return "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


WHITESPACE = _python_whitespace()


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_record(text: Column | str) -> Column:
    """JSON text to variant; null for malformed text, repeated keys or NaN."""
    return F.try_parse_json(col_of(text))


def field(v: Column | str, name: str) -> Column:
    """Top-level field of a variant object; SQL null when absent."""
    return F.try_variant_get(col_of(v), f"$.{name}", "variant")


def with_fields(df, names: list[str], v: str = "v"):
    """Project each named field once, as a variant ``_x_<name>`` and its JSON ``_j_<name>``.

    The readers above test one value several ways (falsy, numeric, text);
    computing the field and its text in their own projection means each is
    evaluated once per row instead of once per test.
    """
    staged = df.select("*", *[field(F.col(v), n).alias(f"_x_{n}") for n in names])
    return staged.select("*", *[json_text(F.col(f"_x_{n}")).alias(f"_j_{n}") for n in names])


def fields_of(name: str) -> tuple[Column, Column]:
    """The ``(variant, JSON text)`` columns projected by :func:`with_fields`."""
    return F.col(f"_x_{name}"), F.col(f"_j_{name}")


def json_text(x: Column) -> Column:
    """Compact JSON text of a variant value (``null`` for a JSON null)."""
    return F.to_json(x)


def _text_of(x: Column, j: Column | None) -> Column:
    return json_text(x) if j is None else j


def is_string(x: Column, j: Column | None = None) -> Column:
    return F.coalesce(F.startswith(_text_of(x, j), F.lit('"')), F.lit(False))


def _string_value(x: Column, j: Column) -> Column:
    """``try_variant_get(x, "$", "string")``, read from the JSON text ``j`` where that holds the string as it is.

    Typed reads of a variant build a cast for every value, which costs far more than cutting the text.
    """
    as_it_is = F.startswith(j, F.lit('"')) & ~F.contains(j, F.lit("\\"))
    return F.when(as_it_is, F.btrim(j, F.lit('"'))).otherwise(F.try_variant_get(x, "$", "string"))


def _starts_numeric(j: Column) -> Column:
    return F.substring(j, 1, 1).isin("-", "0", "1", "2", "3", "4", "5", "6", "7", "8", "9")


def is_json_number(x: Column, j: Column | None = None) -> Column:
    return F.coalesce(_starts_numeric(_text_of(x, j)), F.lit(False))


def is_falsy(x: Column, j: Column | None = None) -> Column:
    """True when the value is absent, null, false, 0, "", [] or {}.

    ``j`` may pass the value's JSON text when the caller computed it once.
    """
    j = _text_of(x, j)
    numeric_zero = _starts_numeric(j) & (j.try_cast("double") == F.lit(0.0))
    return x.isNull() | j.isin(*FALSY_JSON) | F.coalesce(numeric_zero, F.lit(False))


def as_text(x: Column, j: Column | None = None) -> Column:
    """Text of a value, '' when falsy; a string keeps its exact content."""
    j = _text_of(x, j)
    text = F.coalesce(_string_value(x, j), j)
    return F.when(is_falsy(x, j), F.lit("")).otherwise(text)


def number_value(x: Column, j: Column | None = None) -> Column:
    """Double of a value: falsy gives 0.0, numbers and numeric text are read.

    Anything else truthy gives null, which callers report as an error.
    """
    j = _text_of(x, j)
    value = F.when(is_json_number(x, j), j.try_cast("double")).when(
        j.rlike(_NUMERIC_STRING), F.try_variant_get(x, "$", "double"))
    return F.when(is_falsy(x, j), F.lit(0.0)).otherwise(value)


def number_error(x: Column, j: Column | None = None) -> Column:
    """True when a truthy value cannot be read as a number."""
    j = _text_of(x, j)
    return ~is_falsy(x, j) & number_value(x, j).isNull()


def relation_id(x: Column, j: Column | None = None) -> Column:
    """Id of a many2one ``[id, label]`` or ``[id]``; 0 when falsy.

    Null when truthy but without a numeric first element (an error).
    """
    j = _text_of(x, j)
    digits = F.regexp_extract(j, _FIRST_ID, 1)
    first = F.when(digits != "", digits.try_cast("long")).otherwise(F.try_variant_get(x, "$[0]", "long"))
    return F.when(is_falsy(x, j), F.lit(0).cast("long")).otherwise(first)


def relation_label(x: Column, j: Column | None = None) -> Column:
    """Label of a many2one; '' when falsy or when only ``[id]`` is given."""
    j = _text_of(x, j)
    plain = F.regexp_extract(j, _PLAIN_LABEL, 1)
    second = F.try_variant_get(x, "$[1]", "variant")
    label = F.when(plain != "", plain).otherwise(F.coalesce(F.try_variant_get(second, "$", "string"), json_text(second)))
    return F.when(is_falsy(x, j), F.lit("")).otherwise(F.coalesce(label, F.lit("")))


def first_related_id(x: Column, j: Column | None = None) -> Column:
    """First id of a list relation in list order (not the smallest); 0 when falsy."""
    return relation_id(x, j)


def related_count(x: Column, j: Column | None = None) -> Column:
    """Length of a list relation; 0 when the value is not a list."""
    return F.coalesce(F.json_array_length(_text_of(x, j)), F.lit(0)).cast("int")


def split_display(label: Column) -> tuple[Column, Column]:
    """Split ``[CODE] Name`` into (code, name), both stripped.

    Only a label that starts with '[' and contains ']' is split, at its
    first ']'. Any other label gives ('', label) with the label unchanged.
    """
    close = F.instr(label, "]")
    splits = F.startswith(label, F.lit("[")) & (close > 0)
    code = F.btrim(label.substr(F.lit(2), close - 2), F.lit(WHITESPACE))
    name = F.btrim(label.substr(close + 1, F.length(label) + 1), F.lit(WHITESPACE))
    return (
        F.when(splits, code).otherwise(F.lit("")),
        F.when(splits, name).otherwise(label),
    )


def order_date(text: Column) -> Column:
    """Timestamp without zone from an accepted date text, else null."""
    shaped = text.rlike(DATE_PATTERN)
    return F.when(shaped, F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz"))


def date_value(x: Column, j: Column | None = None) -> Column:
    """Order date of a JSON value: only a string of the accepted shape parses."""
    j = _text_of(x, j)
    return F.when(is_string(x, j), order_date(_string_value(x, j)))


def event_text(x: Column) -> Column:
    """Text of an event field: strings unchanged, other values as compact JSON.

    An absent key or a JSON null gives null.
    """
    j = json_text(x)
    text = F.when(is_string(x), F.try_variant_get(x, "$", "string")).otherwise(j)
    return F.when(x.isNull() | (j == F.lit("null")), F.lit(None).cast("string")).otherwise(text)


def notify_payload(picking_id: Column) -> Column:
    """Delivery-done message body, exactly ``{"picking_id":N}``."""
    return F.to_json(F.struct(picking_id.cast("long").alias("picking_id")))


def utf16_length(s: Column) -> Column:
    """Length in UTF-16 code units, the unit of NVARCHAR widths."""
    return (F.octet_length(F.encode(s, "UTF-16LE")) / 2).cast("long")


def in_int32(c: Column) -> Column:
    return c.between(INT32_MIN, INT32_MAX)
