"""Reads a model of a live ERP in parallel, through a transport that the user supplies.

The ids of the model are cut into ranges, one task each, so no task holds the whole
model and a lost executor's range is read again alone. Equality, ``in`` and numeric order
filters of the query are forwarded to the transport as a domain; Spark applies all
filters once more, so a source that ignores one still gives right results.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)

from keelson.session import ship_package

IDS_PER_TASK = 1 << 20
ORDERED = {GreaterThan: ">", GreaterThanOrEqual: ">=", LessThan: "<", LessThanOrEqual: "<="}


class Transport(Protocol):
    """Access to a live source; it is pickled and used in many tasks at once."""

    def id_bounds(self, model: str, domain: list) -> tuple[int, int] | None:
        """The least and greatest id of the records that match, or None if there are none."""

    def read(self, model: str, domain: list, fields: list[str], first: int, last: int) -> Iterable[Mapping]:
        """The fields of matching records whose id lies in ``first..last``."""


@dataclass
class IdRange(InputPartition):
    first: int
    last: int


def domain_triple(condition: Filter) -> tuple[str, str, object] | None:
    """A filter as a ``(field, operator, value)`` triple; None if the source can't take it."""
    if isinstance(condition, EqualTo):
        return condition.attribute[0], "=", condition.value
    if isinstance(condition, In):
        return condition.attribute[0], "in", list(condition.value)
    if type(condition) in ORDERED and isinstance(condition.value, (int, float)):
        return condition.attribute[0], ORDERED[type(condition)], condition.value
    return None


def typed(value: object, kind: T.DataType) -> object:
    """A field's value in its column's type; null if it is empty or of another type."""
    if isinstance(kind, T.StringType):
        return value if isinstance(value, str) else None
    if isinstance(kind, T.BooleanType):
        return value if isinstance(value, bool) else None
    if isinstance(value, bool) or not isinstance(value, (int, float)):
        return None
    return float(value) if isinstance(kind, (T.DoubleType, T.FloatType)) else int(value)


class ModelReader(DataSourceReader):
    def __init__(self, transport: Transport, model: str, schema: T.StructType, domain: list, ids_per_task: int):
        self.transport, self.model, self.fields = transport, model, schema
        self.domain, self.ids_per_task = list(domain), ids_per_task

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        self.domain += [triple for triple in map(domain_triple, filters) if triple]
        return filters

    def partitions(self) -> list[IdRange]:
        bounds = self.transport.id_bounds(self.model, self.domain)
        if bounds is None:
            return [IdRange(0, -1)]
        low, high = bounds
        return [IdRange(first, min(high, first + self.ids_per_task - 1))
                for first in range(low, high + 1, self.ids_per_task)]

    def read(self, partition: IdRange) -> Iterator[tuple]:
        if partition.first > partition.last:
            return
        for record in self.transport.read(self.model, self.domain, self.fields.names, partition.first, partition.last):
            yield tuple(typed(record.get(field.name), field.dataType) for field in self.fields)


def read_model(spark: SparkSession, transport: Transport, model: str, schema: str, domain: list | None = None,
               ids_per_task: int = IDS_PER_TASK) -> DataFrame:
    """A model's records as typed columns; ``schema`` names the fields to read.

    ``domain`` holds ``(field, operator, value)`` triples that are always sent; filters of the query join them.
    """
    fields = T.StructType.fromDDL(schema)
    source_name = "erp_" + model.replace(".", "_")

    class RemoteModel(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> T.StructType:
            return fields

        def reader(self, schema: T.StructType) -> ModelReader:
            return ModelReader(transport, model, schema, domain or [], ids_per_task)

    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(RemoteModel)
    return spark.read.format(source_name).load()
