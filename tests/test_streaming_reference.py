"""Streaming jobs end with the same tables as their DuckDB statements, also when run again."""

from __future__ import annotations

import pytest

from ticketyard.plans.reference_sql import REFERENCE_SQL
from ticketyard.streaming import jobs as streaming

from .oracle import assert_same, duck

STREAM_JOBS = ["stream_bronze_ingest", "stream_dedupe_tickets", "stream_affiliate_revenue",
               "stream_hourly_event_sales", "stream_buyer_sessions", "stream_fact_upsert",
               "stream_late_ticket_quarantine", "stream_on_time_hourly_sales"]


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_stream_matches_sql_and_resumes(spark, small_dir, name):
    job = getattr(streaming, name)
    con = duck(small_dir)
    assert_same(job(spark, small_dir), con, REFERENCE_SQL[name])
    # a second run resumes from the checkpoint and must not add or change rows
    assert_same(job(spark, small_dir), con, REFERENCE_SQL[name])


def test_dedupe_passes_each_row_once_when_the_later_export_arrives_after_a_restart(spark, small_dir, tmp_path):
    import shutil
    arrivals = tmp_path / "exports"
    arrivals.mkdir()
    shutil.copy(f"{small_dir}/ticket_rows.parquet", arrivals / "ticket_rows.parquet")
    first = streaming.stream_dedupe_tickets(spark, str(arrivals)).count()
    shutil.copy(f"{small_dir}/ticket_rows_next.parquet", arrivals / "ticket_rows_next.parquet")
    final = streaming.stream_dedupe_tickets(spark, str(arrivals))
    con = duck(small_dir)
    assert first == con.execute(f"SELECT count(*) FROM (SELECT DISTINCT * FROM read_parquet("
                                f"'{small_dir}/ticket_rows.parquet'))").fetchall()[0][0]
    assert_same(final, con, REFERENCE_SQL["stream_dedupe_tickets"])


@pytest.mark.parametrize("order", ["odd_first", "even_first"])
def test_micro_batch_merges_end_as_one_merge_whatever_the_split(spark, small_dir, order):
    from pyspark.sql import functions as F

    from ticketyard.operators import facts as fx
    from ticketyard.plans import star
    from ticketyard.plans.layers import WarehouseBuild
    from ticketyard.streaming.state import STREAM_DIMENSIONS, merge_micro_batch

    build = WarehouseBuild(spark, small_dir)
    complete = build.merged_star()
    wh = build.warehouse(f"split-test-{order}")
    star.initial_load(wh, build.silver("first"), build.load_ts)
    second = build.silver("second")
    odd = second.filter(F.pmod(F.xxhash64(*second.columns), F.lit(2)) == 1)
    even = second.filter(F.pmod(F.xxhash64(*second.columns), F.lit(2)) == 0)
    parts = [odd, even] if order == "odd_first" else [even, odd]
    for i, part in enumerate(parts):
        merge_micro_batch(wh, part, build.load_ts2, i)
    merged = star.read_star(wh)

    def natural(df, drop):
        return sorted(map(repr, df.drop(*drop).collect()))
    view_drop = ["order_transaction_id", "last_updated_on"]
    assert natural(fx.show_transaction_fact(merged["fact_order_transaction"], merged), view_drop) == \
        natural(fx.show_transaction_fact(complete["fact_order_transaction"], complete), view_drop)
    from ticketyard.operators.dimensions import DIMENSIONS
    for name in STREAM_DIMENSIONS:
        drop = [DIMENSIONS[name].key, "last_updated_on"]
        assert natural(merged[name], drop) == natural(complete[name], drop), name


def test_many_waiting_files_are_taken_in_few_micro_batches(spark, small_dir, tmp_path):
    from ticketyard.plans.layers import WarehouseBuild
    for name in ("ticket_rows", "ticket_rows_next"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(5).write.parquet(f"{tmp_path}/{name}.parquet")
    assert_same(streaming.stream_buyer_sessions(spark, str(tmp_path)), duck(small_dir), REFERENCE_SQL["stream_buyer_sessions"])
    sessions = WarehouseBuild(spark, str(tmp_path)).state("stream-buyer-sessions")
    assert len(sessions.versions.numbers("sessions")) <= 2


def test_dedupe_keeps_a_digest_of_each_row_in_its_state(spark, small_dir):
    from ticketyard.plans.layers import WarehouseBuild
    streaming.stream_dedupe_tickets(spark, small_dir)
    checkpoint = WarehouseBuild(spark, small_dir).state("stream-dedupe").path("_checkpoint")
    assert spark.read.format("statestore").load(checkpoint).select("key.*").columns == ["_row"]


def test_digests_tell_rows_apart_as_distinct_does(spark):
    from ticketyard.functions.columns import row_digest
    rows = spark.createDataFrame([("a", "b", 0.0), ("a", "b", -0.0), ("ab", "", 0.0), ("", "ab", 0.0), (None, "ab", 0.0), ("-", "ab", 0.0),
                                  ("1:a", None, None), ("1:a", None, None), ("a", "b", float("nan"))], "x string, y string, z double")
    assert rows.select(row_digest(["x", "y", "z"], ["z"])).distinct().count() == rows.distinct().count() == 7
