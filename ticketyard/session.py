"""Session settings every job relies on, and where jobs keep their files.

Calendar attributes and timestamp parsing are defined in UTC, so jobs pin the
session time zone. Intermediate results that must not be recomputed (keyed
rows, merge results) are written under the checkpoint folder the cluster names
in ``spark.checkpoint.dir``; the warehouse tables live under the session's SQL
warehouse folder unless ``spark.ticketyard.warehouse.dir`` names another one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Texts and sets pass between Spark and Python in batches of about this size. A larger value is handed over alone.
BATCH_BYTES = 8 << 20
WAREHOUSE_CONF = "spark.ticketyard.warehouse.dir"
#: Rows in memory to bytes in a Parquet file, for what Spark expects of a join side. Millions of date members take a few
#: MB on disk and hundreds in a broadcast, which the driver has to hold.
FILE_GROWTH = 20


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs depend on: UTC time, adaptive execution, broadcasts of small tables only."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.sources.fileCompressionFactor", FILE_GROWTH)
    return spark


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Bound what a task holds outside the heap, whose default is eight times as much; jobs must end within."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])


def warehouse_root(spark: SparkSession) -> str:
    """Folder holding the warehouse tables of this session."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    return _join(spark.conf.get("spark.sql.warehouse.dir"), "ticketyard")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set beside the warehouse only when the session names none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = _join(warehouse_root(spark), "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


# Names the folders this process writes; no other process uses them.
RUN_ID = uuid.uuid4().hex[:12]


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the checkpoint folder for one materialised result."""
    return _join(checkpoint_root(spark), f"materialised-{RUN_ID}", f"{label}-{uuid.uuid4().hex[:12]}")
