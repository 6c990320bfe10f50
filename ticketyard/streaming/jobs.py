"""Streaming versions of the loads: exports arrive as files and are processed as they come.

Each job reads arriving exports with Structured Streaming, runs until the
files present now are processed (``availableNow``), and returns the table it
maintains. Checkpoints and tables live in the warehouse, so calling a job
again resumes from its checkpoint: rows already processed are not processed
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import MONEY, money, row_digest
from ..operators import cleaning as cl
from ..operators import facts as fx
from ..operators import quality as qa
from ..operators import reports as rp
from ..plans.layers import WarehouseBuild
from ..plans.star import INITIAL_LOAD, STAR_ORDER, initial_load, read_star
from ..schema import NO_AFFILIATE, RAW_COLUMNS, RAW_SCHEMA
from ..sources.exports import FIRST_EXPORT, LATER_EXPORT
from . import sources as ss
from .state import hourly_sums, merge_micro_batch, read_batches, route_late_rows, sessions_for_buyers, write_batch_partition


def _warehouse(spark, data_dir, name: str):
    return WarehouseBuild(spark, data_dir).state(f"stream-{name}")


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append arriving rows of the later export to bronze, exactly once, through the file sink."""
    wh = _warehouse(spark, data_dir, "bronze")
    rows = cl.to_bronze(ss.export_stream(spark, data_dir, [LATER_EXPORT]))
    ss.run_to_completion(rows.writeStream.format("parquet").outputMode("append")
                         .option("checkpointLocation", wh.path("_checkpoint"))
                         .option("path", wh.path("bronze")))
    return spark.read.parquet(wh.path("bronze"))


def stream_dedupe_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass each distinct full row of both exports once; replays and repeats are dropped by keyed state.

    The state holds a digest of every row that has passed, not the row.
    """
    ss.use_disk_state(spark)
    wh = _warehouse(spark, data_dir, "dedupe")
    rows = ss.export_stream(spark, data_dir, [FIRST_EXPORT, LATER_EXPORT])
    rows = rows.withColumn("_row", row_digest(RAW_COLUMNS, ["total_paid"])).dropDuplicates(["_row"]).drop("_row")
    ss.run_to_completion(rows.writeStream.format("parquet").outputMode("append")
                         .option("checkpointLocation", wh.path("_checkpoint"))
                         .option("path", wh.path("distinct_rows")))
    return spark.read.parquet(wh.path("distinct_rows")).select(*RAW_COLUMNS)


def _clean_stream(spark, data_dir, names) -> DataFrame:
    bronze = cl.to_bronze(ss.export_stream(spark, data_dir, names))
    return cl.clean_rows(bronze)


def stream_affiliate_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """A live revenue total per affiliate: partial sums stored per micro-batch, added up on reading.

    A replayed micro-batch replaces its own partial sums, so a crash at any
    point loses no total and counts no row twice.
    """
    wh = _warehouse(spark, data_dir, "affiliate-revenue")
    clean = _clean_stream(spark, data_dir, [LATER_EXPORT])

    def sums(rows: DataFrame) -> DataFrame:
        return rows.groupBy(F.coalesce(F.col("affiliate"), F.lit(NO_AFFILIATE)).alias("affiliate")).agg(
            F.count("*").alias("rows"), F.sum(money("total_paid")).alias("revenue"))

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(sums(batch), wh.path("partials"), batch_id)

    ss.run_to_completion(clean.writeStream.foreachBatch(store)
                         .option("checkpointLocation", wh.path("_checkpoint")))
    schema = sums(spark.createDataFrame([], RAW_SCHEMA)).schema
    return read_batches(wh, "partials", schema).groupBy("affiliate").agg(
        F.sum("rows").alias("rows"), F.round(F.sum("revenue"), 2).cast("double").alias("revenue"))


def stream_hourly_event_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets and revenue per event night and hour of order time, maintained as rows arrive.

    Each micro-batch stores its own hourly sums and the reader adds them up.
    No watermark is involved, so no sale is dropped however late it arrives
    and however far in the future another row's order time lies.
    """
    wh = _warehouse(spark, data_dir, "hourly-event-sales")
    clean = _clean_stream(spark, data_dir, [LATER_EXPORT]).filter(F.col("order_date").isNotNull())

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(hourly_sums(batch), wh.path("hourly_partials"), batch_id)

    ss.run_to_completion(clean.writeStream.foreachBatch(store)
                         .option("checkpointLocation", wh.path("_checkpoint")))
    return _summed_hours(wh)


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the later export into the star micro-batch by micro-batch: dimensions first, then the fact."""
    build = WarehouseBuild(spark, data_dir)
    wh = build.state("stream-star")
    if wh.tables_loaded(INITIAL_LOAD, STAR_ORDER) != set(STAR_ORDER):  # an interrupted first load starts again
        initial_load(wh, build.silver("first"), build.load_ts)
    silver = cl.project_silver(_clean_stream(spark, data_dir, [LATER_EXPORT]))

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_micro_batch(wh, batch, build.load_ts2, batch_id)

    ss.run_to_completion(silver.writeStream.foreachBatch(merge)
                         .option("checkpointLocation", wh.path("_checkpoint_stream")))
    tables = read_star(wh)
    return fx.show_transaction_fact(tables["fact_order_transaction"], tables)


def stream_buyer_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each purchaser's orders grouped into sessions split by gaps over ``gap_minutes``.

    Arriving rows are stored per micro-batch; after each micro-batch the
    sessions of the buyers it touched are recomputed from their stored rows,
    so rows arriving in any order and any split give the same sessions.
    """
    wh = _warehouse(spark, data_dir, "buyer-sessions")
    clean = (_clean_stream(spark, data_dir, [FIRST_EXPORT, LATER_EXPORT])
             .filter(F.col("order_date").isNotNull())
             .select(rp.buyer().alias("buyer"), "order_date", "order_id"))

    def update(batch: DataFrame, batch_id: int) -> None:
        sessions_for_buyers(wh, batch, batch_id, gap_minutes)

    ss.run_to_completion(clean.writeStream.foreachBatch(update)
                         .option("checkpointLocation", wh.path("_checkpoint")))
    return wh.read("sessions").select("buyer", "session_start", "session_end", "orders", "rows")



def stream_late_ticket_quarantine(spark: SparkSession, data_dir: str, allowed_lateness_hours: int = 72) -> DataFrame:
    """Route arriving rows of the later export that fall behind the event-time watermark to a quarantine.

    The watermark is the latest valid order time of the first export minus the
    allowed lateness. It is stored before the stream starts and stays, so
    neither the order nor the split of arriving rows changes what is late. All
    other rows feed hourly totals per event night.
    """
    build = WarehouseBuild(spark, data_dir)
    wh = build.state("stream-late-quarantine")
    if not wh.exists("watermark"):
        latest = build.clean("first").filter(qa.valid_timestamp("order_date")).agg(F.max("order_date").alias("latest"))
        wh.overwrite("watermark", latest.select(
            (F.col("latest") - F.make_interval(hours=F.lit(allowed_lateness_hours))).alias("watermark")))
    clean = _clean_stream(spark, data_dir, [LATER_EXPORT])

    def route(batch: DataFrame, batch_id: int) -> None:
        route_late_rows(wh, batch, batch_id)

    ss.run_to_completion(clean.writeStream.foreachBatch(route)
                         .option("checkpointLocation", wh.path("_checkpoint")))
    return read_batches(wh, "late_quarantine", RAW_SCHEMA)


def stream_on_time_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly totals per event night of the rows that the late-ticket stream did not put in quarantine.

    Runs the stream first, so the totals include every arrived file.
    """
    stream_late_ticket_quarantine(spark, data_dir)
    wh = WarehouseBuild(spark, data_dir).state("stream-late-quarantine")
    return _summed_hours(wh)


def _summed_hours(wh) -> DataFrame:
    """The hourly sums of all micro-batches, added up."""
    schema = hourly_sums(wh.spark.createDataFrame([], RAW_SCHEMA)).schema
    return read_batches(wh, "hourly_partials", schema).groupBy("event_id", "window_start", "window_end").agg(
        F.sum("rows").alias("rows"), F.sum("tickets").alias("tickets"),
        F.sum("revenue").cast(MONEY).cast("double").alias("revenue"))
