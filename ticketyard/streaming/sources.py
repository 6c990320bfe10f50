"""Streaming reads of arriving exports and the sinks the streaming jobs share.

Exports land as Parquet files in a folder; a stream picks them up in up to
``MICRO_BATCHES`` parts, binds them to the declared 32 columns and hands
micro-batches to a sink. Every query keeps its progress in a checkpoint
folder, so a restart resumes where it stopped. Sinks are either Spark's file
sink (exactly-once through its own commit log) or ``foreachBatch`` writers
whose output for a micro-batch replaces itself when that micro-batch is
replayed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..sources.exports import bind_by_position, table_path
from ..sources.versions import VersionFiles

#: Most micro-batches for the files present at the start. Each one goes through stored tables, so their number is bounded.
MICRO_BATCHES = 2

ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) unless the session chose a store."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_STATE)


def export_stream(spark: SparkSession, data_dir: str, names: Sequence[str],
                  files_per_trigger: int | None = None) -> DataFrame:
    """Rows of the named exports in ``data_dir`` as a stream, typed by position."""
    if files_per_trigger is None:
        files = VersionFiles(spark, data_dir)
        present = sum(len([f for f in files.names(table_path(data_dir, n)) if f[0] not in "._"]) for n in names)
        files_per_trigger = max(1, -(-present // MICRO_BATCHES))
    schema = spark.read.parquet(table_path(data_dir, names[0])).schema
    # an export is one file or a folder of part files; the path pattern matches both
    pattern = "{" + ",".join(f"{n}.parquet" for n in names) + "}"
    stream = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", files_per_trigger)
              .parquet(f"{data_dir.rstrip('/')}/{pattern}"))
    return bind_by_position(stream)


def run_to_completion(writer) -> None:
    """Process everything available now, in as many micro-batches as the source makes, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
