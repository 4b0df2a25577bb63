"""Append-only logs written one micro-batch at a time, exactly once.

Each batch goes to its own folder ``<root>/<batch>-<token>``; a batch counts
once Spark's ``_SUCCESS`` marker is there. A replayed batch whose folder is
committed is skipped, and an unfinished attempt is ignored and written again
under a new token, so the log ends as if every batch ran once.

Markers in a batch's folder save later batches from reading it: the last id, for
logs with a dense identity, and the least and greatest ``seq``, for finding
the batches that may hold given events. Folders never change once committed, so
each is looked into only once.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keelson.sinks.files import Folder

_LAST_ID = "_LAST_ID_"
_SPAN = "_SPAN_"
_CREATED = "created"


@dataclass
class Batch:
    folder: str
    last_id: int | None = None
    span: tuple[int, int] | None = None

    def may_hold(self, span: tuple[int, int]) -> bool:
        return self.span is None or (self.span[0] <= span[1] and span[0] <= self.span[1])


class BatchLog:
    """A log; with a ``schema`` it reads as an empty table before its first batch."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._folder = Folder(spark, self.root)
        self._seen: dict[str, Batch] = {}

    def _committed(self) -> dict[int, Batch]:
        found: dict[int, Batch] = {}
        for name in sorted(self._folder.names()):
            head = name.split("-", 1)[0]
            if not head.isdigit() or int(head) in found:
                continue
            if name not in self._seen:
                files = self._folder.names(name)
                if "_SUCCESS" not in files:
                    continue
                last = [int(x[len(_LAST_ID):]) for x in files if x.startswith(_LAST_ID)]
                span = [x[len(_SPAN):].split("_") for x in files if x.startswith(_SPAN)]
                self._seen[name] = Batch(name, last[0] if last else None,
                                         (int(span[0][0]), int(span[0][1])) if span else None)
            found[int(head)] = self._seen[name]
        return found

    def ensure(self) -> bool:
        """Create the log without rows if it isn't there yet; True when created."""
        if self.exists():
            return False
        self.spark.createDataFrame([], self.schema).write.parquet(f"{self.root}/{_CREATED}-{uuid.uuid4().hex[:8]}")
        return True

    def exists(self) -> bool:
        return bool(self._committed()) or any(name.startswith(_CREATED) and "_SUCCESS" in self._folder.names(name)
                                              for name in self._folder.names())

    def is_committed(self, batch: int) -> bool:
        return batch in self._committed()

    def last_id_before(self, batch: int, id_col: str = "id") -> int:
        """Highest id written by committed batches before ``batch`` (0 when none).

        Ids grow from batch to batch, so the newest batch decides. One committed
        without its marker (a stop between the two steps) is read to recover its
        last id.
        """
        for b, found in sorted(self._committed().items(), reverse=True):
            if b >= batch:
                continue
            if found.last_id is None:
                found.last_id = self.spark.read.parquet(f"{self.root}/{found.folder}").agg(F.max(id_col)).first()[0]
            if found.last_id is not None:
                return found.last_id
        return 0

    def write(self, batch: int, df: DataFrame, id_col: str | None = None, span_col: str | None = None) -> bool:
        """Write one batch unless it is already committed; True when written.

        ``id_col`` and ``span_col`` name the columns whose last id and range are noted.
        """
        if self.is_committed(batch):
            return False
        folder = f"{batch:010d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(f"{self.root}/{folder}")
        columns = [F.max(id_col) if id_col else F.lit(None), F.min(span_col) if span_col else F.lit(None),
                   F.max(span_col) if span_col else F.lit(None)]
        if id_col or span_col:
            last, low, high = self.spark.read.parquet(f"{self.root}/{folder}").agg(F.count("*"), *columns).first()[1:]
            if id_col:
                # A batch without rows carries the last id forward.
                self._folder.write_text(f"{folder}/{_LAST_ID}{self.last_id_before(batch, id_col) if last is None else last}")
            if span_col:
                # A batch without rows holds nothing: its range is empty.
                self._folder.write_text(f"{folder}/{_SPAN}{0 if low is None else low}_{-1 if high is None else high}")
            self._seen.pop(folder, None)
        return True

    def read(self, schema: StructType | None = None, before: int | None = None, only: int | None = None,
             since: int | None = None, holding: tuple[int, int] | None = None) -> DataFrame | None:
        """Committed batches as one DataFrame (None, or empty with a schema).

        ``since`` keeps batches from that number on, ``before`` those below a number,
        ``only`` one batch, and ``holding`` those that may hold rows of a ``seq`` range.
        """
        folders = [f"{self.root}/{found.folder}" for b, found in sorted(self._committed().items())
                   if (before is None or b < before) and (since is None or b >= since)
                   and (only is None or b == only) and (holding is None or found.may_hold(holding))]
        if folders:
            return self.spark.read.parquet(*folders)
        schema = schema or self.schema
        return None if schema is None else self.spark.createDataFrame([], schema)
