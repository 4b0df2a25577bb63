"""Session settings and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Largest measured join side that adaptive execution may broadcast.
ADAPTIVE_BROADCAST_BYTES = 64 * 1024 * 1024


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on.

    Timestamps are UTC instants, so the session zone is pinned to UTC.
    Adaptive execution stays on: it coalesces small shuffle partitions,
    turns joins whose measured side is small into broadcast joins at run
    time and splits skewed partitions (hot products, locations, customers).
    Broadcasts chosen from file-size estimates are switched off: a Parquet
    size says little about a joined side after parsing and aggregation, so
    only a side whose shuffle output was measured small is broadcast.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Record readers build wide CASE trees; inferring constraints over them
    # costs far more planning time than the filters it could add save.
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
    # Java never compiles methods of over 8,000 bytes. The readers' generated code is longer, and is
    # split into smaller methods only where Spark doesn't fuse a whole stage.
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", str(ADAPTIVE_BROADCAST_BYTES))
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, table versions and stream state.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).
    Only a local-mode session without one gets a fresh folder of its own;
    a cluster must name a shared folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        master = sc.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a cluster needs a shared folder"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="keelson-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per context).

    Operators that run Python on the executors (the notification sender, the
    live ERP reader) need it; on a cluster this is what ``--py-files`` does.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="keelson-py-"), "keelson.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
