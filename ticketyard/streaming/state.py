"""State kept by the streaming loads between micro-batches, as warehouse tables.

``merge_micro_batch`` applies one micro-batch of silver rows to the star:
dimensions first, then the transaction fact. Members first seen in this
stream may be refined by later micro-batches (their attribute tuple moves to
the one that sorts first), and fact rows this stream already wrote keep the
greatest source tuple, so the final star does not depend on how the rows were
split into micro-batches or in which order they arrived.

``sessions_for_buyers`` stores a micro-batch's rows and recomputes the
sessions of the buyers it touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import facts as fx
from ..operators.dimensions import (DIMENSIONS, STAMP, DimensionSpec, candidate_members, new_members,
                                    nulls_last_key, timestamp_literal)
from ..operators.keys import materialise
from ..operators.reports import buyer_sessions
from ..plans.star import in_parallel, merge_fact_partitions, read_star
from ..sources.warehouse import Warehouse

STREAM_DIMENSIONS = [spec.name for spec in fx.TRANSACTION_LOOKUPS]


def _null_safe(left: DataFrame, right: DataFrame, cols, prefix: str = ""):
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[prefix + c])
        cond = term if cond is None else cond & term
    return cond


def refine_members(dim: DataFrame, batch: DataFrame, spec: DimensionSpec, load_ts) -> DataFrame | None:
    """The dimension with members stamped ``load_ts`` moved to smaller attribute tuples seen in ``batch``.

    Returns None when no member changes.
    """
    attrs = list(spec.attributes)
    cands = candidate_members(batch, spec).select(F.col(spec.natural).alias("_c_nk"),
                                                  *[F.col(a).alias("_c_" + a) for a in attrs])
    mine = dim.filter(F.col(STAMP) == timestamp_literal(load_ts))
    pair = mine.join(cands, mine[spec.natural].eqNullSafe(cands["_c_nk"]), "inner")
    better = pair.filter(nulls_last_key(*["_c_" + a for a in attrs]) < nulls_last_key(*attrs))
    changes = better.select(spec.key, spec.natural, *[F.col("_c_" + a).alias(a) for a in attrs], STAMP)
    if changes.limit(1).count() == 0:
        return None
    kept = dim.join(changes.select(F.col(spec.key).alias("_k")), dim[spec.key] == F.col("_k"), "left_anti")
    return kept.select(*spec.columns).unionByName(changes.select(*spec.columns))


def merge_micro_batch(wh: Warehouse, batch: DataFrame, load_ts, batch_id: int) -> None:
    batch = batch.persist()
    try:
        tables = read_star(wh)

        def merge_dimension_of(name: str) -> DataFrame:
            spec = DIMENSIONS[name]
            current = tables[name]
            if spec.from_rows and spec.attributes:
                refined = refine_members(current, batch, spec, load_ts)
                if refined is not None:
                    current = wh.overwrite(name, refined)
            return wh.append(name, new_members(batch, current, spec, load_ts))

        tables.update(in_parallel({name: (lambda n=name: merge_dimension_of(n)) for name in STREAM_DIMENSIONS}))
        fact = tables["fact_order_transaction"]
        source = fx.star_lookup(batch, tables)
        written = (fact.filter(F.col(STAMP) == timestamp_literal(load_ts))
                       .select(*fx.FACT_KEYS, *fx.FACT_VALUES))
        touched = source.select(*[F.col(k).alias("_s_" + k) for k in fx.FACT_KEYS])
        written = written.join(touched, _null_safe(written, touched, fx.FACT_KEYS, "_s_"), "left_semi")
        combined = fx.reduce_transaction_source(source.unionByName(written))
        merge_fact_partitions(wh, batch, tables, load_ts, source=combined)
    finally:
        batch.unpersist()


def sessions_for_buyers(wh: Warehouse, batch: DataFrame, batch_id: int, gap_minutes: int) -> None:
    spark = wh.spark
    rows_path = wh.path("session_rows")
    (batch.withColumn("_batch", F.lit(int(batch_id)).cast("bigint"))
          .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_batch")
          .parquet(rows_path))
    stored = spark.read.parquet(rows_path).drop("_batch")
    touched = batch.select(F.col("buyer").alias("_b")).distinct()
    # sessions read these rows several times over, so they are picked out once
    rows = materialise(stored.join(touched, stored["buyer"].eqNullSafe(touched["_b"]), "left_semi"), "session-rows")
    fresh = buyer_sessions(rows, gap_minutes)
    if wh.exists("sessions"):
        current = wh.read("sessions")
        kept = current.join(touched, current["buyer"].eqNullSafe(touched["_b"]), "left_anti")
        fresh = kept.unionByName(fresh)
    wh.overwrite("sessions", fresh)


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Store a micro-batch's output under its batch number; a replayed batch replaces its own output."""
    (df.withColumn("_batch", F.lit(int(batch_id)).cast("bigint"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_batch").parquet(path))


def hourly_sums(rows: DataFrame) -> DataFrame:
    """Rows, tickets and revenue per event night and hour of order time."""
    hourly = rows.groupBy("event_id", F.window("order_date", "1 hour").alias("w")).agg(
        F.count("*").alias("rows"), F.coalesce(F.sum(F.col("quantity").cast("bigint")), F.lit(0)).alias("tickets"),
        F.sum(F.col("total_paid").cast("decimal(18,2)")).alias("revenue"))
    return hourly.select("event_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "rows", "tickets", "revenue")


def read_batches(wh: Warehouse, name: str, schema: T.StructType) -> DataFrame:
    """All that micro-batches have stored under a name; no rows if none has stored any."""
    if not wh.versions.names(wh.path(name)):
        return wh.spark.createDataFrame([], schema)
    return wh.spark.read.schema(schema).parquet(wh.path(name)).select(*schema.names)


def route_late_rows(wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Quarantine rows whose order time is before the stored watermark, and add the others to the hourly totals.

    A row without an order time is never late, and without a watermark none is.
    """
    watermark = wh.read("watermark").first()["watermark"]
    late = F.coalesce(F.col("order_date") < F.lit(watermark).cast("timestamp"), F.lit(False))
    routed = batch.withColumn("_late", late).persist()
    try:
        write_batch_partition(routed.filter("_late").drop("_late"), wh.path("late_quarantine"), batch_id)
        write_batch_partition(hourly_sums(routed.filter("NOT _late")), wh.path("hourly_partials"), batch_id)
    finally:
        routed.unpersist()
