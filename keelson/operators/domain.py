"""Caller domains: lists of ``(field, operator, value)`` triples, all of which hold.

A caller's domain replaces a model's default filter; ``None`` means the
default and ``[]`` means every record. A plain field compares a value of the
record; a dotted field such as ``location_id.usage`` follows the relation to
the related record's latest version, through a left join on its id, and a
record whose related record is missing fails that triple. Only the operators
the sync jobs use are supported: ``=``, ``!=``, ``<``, ``<=``, ``>``, ``>=``,
``in`` and ``not in``.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions import field, relation_id
from keelson.functions.values import is_falsy, is_string, number_value

Triple = tuple[str, str, object]

COMPARISONS = {"=": operator.eq, "!=": operator.ne, "<": operator.lt, "<=": operator.le,
               ">": operator.gt, ">=": operator.ge}


def compare(x: Column, op: str, value: object) -> Column:
    """Apply one comparison to a variant value.

    The value's type decides how the field is read: False and True test whether
    it is empty, a number compares it as a number (empty is 0), text compares
    it as text. A missing field behaves like an empty one: it equals only
    False and 0, and has no order against text.
    """
    if op in ("in", "not in"):
        found = reduce(or_, [compare(x, "=", item) for item in value], F.lit(False))
        return found if op == "in" else ~found
    if op not in COMPARISONS:
        raise ValueError(f"unsupported domain operator {op!r}")
    if isinstance(value, bool):
        left, right = ~is_falsy(x), F.lit(value)
    elif isinstance(value, (int, float)):
        left, right = number_value(x), F.lit(float(value))
    else:
        left, right = F.when(is_string(x), F.try_variant_get(x, "$", "string")), F.lit(value)
    return F.coalesce(COMPARISONS[op](left, right), F.lit(op == "!="))


def apply_domain(
    records: DataFrame,
    domain: list[Triple] | None,
    default: Callable[[DataFrame], DataFrame] | None = None,
    related: dict[str, DataFrame] | None = None,
    v: str = "v",
) -> DataFrame:
    """Filter parsed records by ``domain``; when it is None, by ``default`` if there is one.

    ``related`` maps a relation field to its records, for dotted fields.
    """
    if domain is None:
        return records if default is None else default(records)
    related = related or {}
    out = records
    for i, (name, op, value) in enumerate(domain):
        if "." not in name:
            out = out.where(compare(field(F.col(v), name), op, value))
            continue
        relation, attribute = name.split(".", 1)
        target = related[relation]
        rel_key, attr_col, found = f"_rel{i}", f"_attr{i}", f"_found{i}"
        latest = (target.select(F.try_variant_get(F.col(v), "$.id", "long").alias(rel_key),
                                compare(field(F.col(v), attribute), op, value).alias(attr_col), "seq")
                  .where(F.col(rel_key).isNotNull())
                  .groupBy(rel_key).agg(F.max_by(attr_col, "seq").alias(attr_col))
                  .withColumn(found, F.lit(True)))
        tagged = out.withColumn(rel_key, relation_id(field(F.col(v), relation)))
        joined = tagged.join(latest, rel_key, "left")
        holds = F.col(found).isNotNull() & F.col(attr_col)
        out = joined.where(holds).drop(rel_key, attr_col, found)
    return out
