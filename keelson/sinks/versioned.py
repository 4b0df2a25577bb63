"""Keyed tables stored as numbered snapshot folders.

Overwriting a Parquet path while reading it fails and can leave it empty, so
every write goes to a new folder ``<root>/<version>-<token>`` and a reader
takes the highest version that carries Spark's ``_SUCCESS`` marker. The
previous version stays readable until the new one is committed. Writers never
delete: an unfinished attempt is simply ignored, and a retried write goes to
a folder of its own. This assumes one writer per table, as a sync job is.

A merge writes only what it changes. Rows lie in buckets of neighbouring keys,
one sub-folder each. The new version's folder holds the buckets that the
merge touched, and a small file that says in which earlier folders the others
lie. Keys are 32-bit numbers, so a table has at most ``2**(32 - BUCKET_BITS)``
buckets however many rows it holds, and a bucket at most ``2**BUCKET_BITS`` rows.

A batch that touches most buckets may be stored as changes instead: its folder holds the
new rows alone, and a reader takes the newest row of each key. So a batch costs as much
as it changes, however large the table is. The next merge puts changes into buckets.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from keelson.operators.identity import assign_identity
from keelson.operators.latest import latest_per_key
from keelson.operators.merge import run_time_literal, upsert
from keelson.sinks.files import Folder

BUCKET_BITS = 20

# What a merged version says of itself: its schema and the buckets of earlier versions.
_LAYOUT = "_LAYOUT"
_LAST_ID = "_LAST_ID_"
_BUCKET = "bucket="

# The version that wrote a row, stored with changes; rows from before them have -1.
WRITTEN_BY = "_version"


@dataclass
class Layout:
    """Where the rows of a version lie: the folder of each bucket, or one folder for all, and later changes."""

    schema: StructType | None = None
    buckets: dict[int, str] = field(default_factory=dict)
    whole: str | None = None
    last_id: int | None = None
    key: str | None = None
    changes: list[str] = field(default_factory=list)


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, bucket_bits: int = BUCKET_BITS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bucket_bits = bucket_bits
        self._folder = Folder(spark, self.root)

    def _committed(self) -> dict[int, str]:
        found: dict[int, str] = {}
        for name in self._folder.names():
            head = name.split("-", 1)[0]
            if head.isdigit() and "_SUCCESS" in self._folder.names(name):
                version = int(head)
                if version not in found or name < found[version]:
                    found[version] = name
        return found

    # -- reading --------------------------------------------------------------
    def versions(self) -> list[int]:
        return sorted(self._committed())

    def latest_version(self, below: int | None = None) -> int | None:
        versions = [v for v in self.versions() if below is None or v < below]
        return versions[-1] if versions else None

    def is_committed(self, version: int) -> bool:
        return version in self._committed()

    def path_of(self, version: int) -> str:
        return f"{self.root}/{self._committed()[version]}"

    def _layout(self, folder: str) -> Layout:
        names = self._folder.names(folder)
        if _LAYOUT not in names:
            return Layout(whole=folder)
        told = json.loads(self._folder.read_text(f"{folder}/{_LAYOUT}"))
        buckets = {int(bucket): name for bucket, name in told["buckets"].items()}
        buckets |= {int(name[len(_BUCKET):]): folder for name in names if name.startswith(_BUCKET)}
        last = [int(name[len(_LAST_ID):]) for name in names if name.startswith(_LAST_ID)]
        found = Layout(StructType.fromJson(told["schema"]), buckets, last_id=last[0] if last else None)
        if "changes" in told:
            found.whole, found.key, found.changes = told["whole"], told["key"], [*told["changes"], folder]
        return found

    def _rows(self, layout: Layout, only: set[int] | None = None) -> DataFrame:
        if layout.whole:
            return self.spark.read.parquet(f"{self.root}/{layout.whole}")
        paths = [f"{self.root}/{name}/{_BUCKET}{bucket}" for bucket, name in sorted(layout.buckets.items())
                 if only is None or bucket in only]
        if not paths:
            return self.spark.createDataFrame([], layout.schema)
        return self.spark.read.schema(layout.schema).parquet(*paths)

    def _written(self, layout: Layout) -> DataFrame:
        """Every row as it was written since the last merge, with the version that wrote it."""
        parts = []
        if layout.whole or layout.buckets:
            before = self._rows(Layout(layout.schema, layout.buckets, layout.whole))
            parts.append(before.withColumn(WRITTEN_BY, F.lit(-1)))
        if layout.changes:
            schema = StructType([*layout.schema.fields]).add(WRITTEN_BY, IntegerType())
            parts.append(self.spark.read.schema(schema).parquet(*[f"{self.root}/{name}" for name in layout.changes]))
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def _current(self, layout: Layout, columns: list[str] | None = None) -> DataFrame:
        if not layout.changes:
            rows = self._rows(layout)
            return rows.select(*columns) if columns else rows
        columns = columns or layout.schema.names
        rows = self._written(layout).select(*{layout.key: 0, WRITTEN_BY: 0} | dict.fromkeys(columns))
        return latest_per_key(rows, layout.key, WRITTEN_BY).select(*columns)

    def read(self, version: int | None = None, columns: list[str] | None = None) -> DataFrame | None:
        """The given (or newest) committed version, or None when there is none; ``columns`` reads only those."""
        committed = self._committed()
        if not committed:
            return None
        return self._current(self._layout(committed[max(committed) if version is None else version]), columns)

    def history(self) -> DataFrame:
        """Each row that a version stored as changes wrote, with its version as ``_version``.

        A key has one row for each version that wrote it, and one with -1 if it is older than the changes.
        """
        committed = self._committed()
        return self._written(self._layout(committed[max(committed)]))

    # -- writing --------------------------------------------------------------
    def _new_folder(self, version: int | None) -> tuple[int, str]:
        if version is None:
            latest = self.latest_version()
            version = 0 if latest is None else latest + 1
        return version, f"{version:010d}-{uuid.uuid4().hex[:8]}"

    def write(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as a new version (next after the newest by default)."""
        version, folder = self._new_folder(version)
        df.write.mode("errorifexists").parquet(f"{self.root}/{folder}")
        return version

    def ensure(self, schema: StructType) -> bool:
        """Create the table without rows if it has no version yet; True when created."""
        if self.latest_version() is not None:
            return False
        self._write_buckets(self.spark.createDataFrame([], schema), Layout(), None, 0)
        return True

    def _write_buckets(self, rows: DataFrame, kept: Layout, key: str | None, version: int | None) -> tuple[int, str]:
        version, folder = self._new_folder(version)
        # Written before the rows: Spark's marker, which commits the version, comes last.
        self._folder.write_text(f"{folder}/{_LAYOUT}", json.dumps(
            {"schema": rows.schema.jsonValue(), "buckets": kept.buckets}))
        bucket = F.shiftright(key, self.bucket_bits) if key else F.lit(0)
        # One file for a bucket, or several for a large one, however many tasks hold its rows.
        dealt = rows.withColumn("bucket", bucket).hint("rebalance", F.col("bucket"))
        dealt.write.mode("append").partitionBy("bucket").parquet(f"{self.root}/{folder}")
        return version, folder

    def merge(self, source: DataFrame, key: str, data_columns: list[str], run_ts: datetime,
              identity: str | None = None, version: int | None = None) -> int:
        """Upsert ``source`` by ``key`` as a new version that rewrites only the touched buckets.

        The rules are those of :func:`keelson.operators.merge.upsert`. Returns the version.
        """
        committed = self._committed()
        below = [v for v in committed if version is None or v < version]
        base = self._layout(committed[max(below)]) if below else Layout()
        last_id = 0
        if base.whole or base.changes:
            # Written as one folder or as changes: every row moves to its bucket.
            target, kept = self._current(base), Layout()
        else:
            touched = {row[0] for row in source.select(F.shiftright(key, self.bucket_bits)).distinct().collect()}
            target = self._rows(base, touched) if touched & base.buckets.keys() else None
            kept = Layout(buckets={bucket: name for bucket, name in base.buckets.items() if bucket not in touched})
        if identity and below:
            last_id = self._last_id(base, identity)
        merged = upsert(target, source, key, data_columns, run_ts, identity, start_after=last_id)
        version, folder = self._write_buckets(merged, kept, key, version)
        if identity:
            layout = self._layout(folder)
            own = Layout(layout.schema, {bucket: name for bucket, name in layout.buckets.items() if name == folder})
            self._tell_last_id(folder, self._rows(own), identity, last_id)
        return version

    def merge_as_changes(self, source: DataFrame, key: str, data_columns: list[str], run_ts: datetime,
                         identity: str | None = None, version: int | None = None) -> int:
        """Upsert ``source`` by ``key`` as a new version whose folder holds only the rows that it writes.

        The rules are those of :func:`keelson.operators.merge.upsert`. Returns the version.
        """
        committed = self._committed()
        version, folder = self._new_folder(version)
        below = [v for v in committed if v < version]
        base = self._layout(committed[max(below)]) if below else Layout()
        if base.whole and base.schema is None:
            base.schema = self._rows(Layout(whole=base.whole)).schema
        rows = latest_per_key(source.select(key, "seq", *data_columns), key).withColumn("synced_at", run_time_literal(run_ts))
        last_id = 0
        if identity:
            last_id = self._last_id(base, identity) if below else 0
            new = source.select(key).distinct()
            if base.whole or base.buckets or base.changes:
                known = self._written(base).select(key, identity).distinct()
                new = new.join(known, key, "left_anti")
                ids = known.unionByName(assign_identity(new, key, last_id, identity))
            else:
                ids = assign_identity(new, key, last_id, identity)
            rows = rows.join(ids, key)
        rows = rows.select(*([identity] if identity else []), key, *data_columns, "synced_at")
        # Written before the rows: Spark's marker, which commits the version, comes last.
        self._folder.write_text(f"{folder}/{_LAYOUT}", json.dumps(
            {"schema": rows.schema.jsonValue(), "buckets": base.buckets, "whole": base.whole, "key": key, "changes": base.changes}))
        rows.withColumn(WRITTEN_BY, F.lit(version)).write.mode("append").parquet(f"{self.root}/{folder}")
        if identity:
            self._tell_last_id(folder, self.spark.read.parquet(f"{self.root}/{folder}"), identity, last_id)
        return version

    def _tell_last_id(self, folder: str, written: DataFrame, identity: str, before: int) -> None:
        newest = written.agg(F.max(identity)).first()[0] or 0
        self._folder.write_text(f"{folder}/{_LAST_ID}{max(newest, before)}")

    def _last_id(self, layout: Layout, identity: str) -> int:
        """The highest identity given so far; read from the rows if no marker tells it."""
        if layout.last_id is not None:
            return layout.last_id
        return self._current(layout, [identity]).agg(F.max(identity)).first()[0] or 0
