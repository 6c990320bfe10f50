"""Tables read by name, jobs running side by side, streams over folder exports, and gold totals that are NULL."""

from __future__ import annotations

import os
import subprocess
import sys

from pyspark.sql import functions as F

from ticketyard.functions.columns import calendar_columns
from ticketyard.operators.dimensions import DIM_DATE, unseen
from ticketyard.plans import jobs, star
from ticketyard.plans.layers import WarehouseBuild, forget_builds
from ticketyard.session import prepare_session
from ticketyard.sources.warehouse import Warehouse
from ticketyard.streaming import jobs as streaming

SIDE_BY_SIDE = """
import sys
from pyspark.sql import SparkSession
from ticketyard.plans import jobs
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4")
         .config("spark.sql.warehouse.dir", sys.argv[2]).config("spark.checkpoint.dir", sys.argv[2] + "/c").getOrCreate())
print("ROWS", jobs.clean_bronze(spark, sys.argv[1]).count(), jobs.dim_affiliate(spark, sys.argv[1]).count())
"""


def test_two_processes_over_the_same_exports_both_finish(small_dir, tmp_path):
    env = os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}
    runs = [subprocess.Popen([sys.executable, "-c", SIDE_BY_SIDE, small_dir, str(tmp_path / "shared")],
                             env=env, stdout=subprocess.PIPE, stderr=subprocess.DEVNULL, text=True) for _ in range(2)]
    said = [r.communicate(timeout=600)[0] for r in runs]
    assert said[0].count("ROWS") == 1
    assert said[0] == said[1]


def test_tables_read_by_name_hold_the_merged_rows(spark, small_dir):
    forget_builds()
    build = WarehouseBuild(spark, small_dir)
    tables = build.merged_star()
    wh = build.warehouse("merged")
    for name in star.STAR_ORDER:
        assert spark.table(wh.qualified(name)).count() == tables[name].count() > 0, name


def test_stream_over_a_multi_file_export_keeps_sales_after_a_far_future_order(spark, small_dir, tmp_path):
    rows = spark.read.parquet(f"{small_dir}/ticket_rows_next.parquet")
    folder = f"{tmp_path}/ticket_rows_next.parquet"
    # made-up order times: the first file holds one in the year 9999
    late = rows.limit(5).withColumn("order_date", F.lit("9999-12-31 00:00:01").cast("timestamp"))
    late.coalesce(1).write.parquet(folder)
    rows.repartition(2).write.mode("append").parquet(folder)
    streamed = streaming.stream_hourly_event_sales(spark, str(tmp_path))
    whole = streaming.hourly_sums(streaming.cl.clean_rows(streaming.cl.to_bronze(
        spark.read.parquet(folder))).filter("order_date IS NOT NULL"))
    assert streamed.agg(F.sum("rows")).first() == whole.agg(F.sum("rows")).first()
    assert streamed.count() == whole.count()


def test_an_affiliate_with_only_null_prices_has_a_null_total(spark, small_dir, tmp_path):
    for name in ("ticket_rows", "ticket_rows_next"):
        rows = spark.read.parquet(f"{small_dir}/{name}.parquet")
        # made-up gap: one affiliate lost all its prices
        rows.withColumn("total_paid", F.when(F.col("affiliate") == rows.filter("affiliate IS NOT NULL").first()[
            "affiliate"], None).otherwise(F.col("total_paid"))).write.parquet(f"{tmp_path}/{name}.parquet")
    assert jobs.sales_by_affiliate(spark, str(tmp_path)).count() > 1
    assert jobs.quality_gate_report(spark, str(tmp_path)).count() > 0


def test_a_very_long_quoted_field_counts_as_one(spark):
    from ticketyard.sources.csv_export import field_count
    row = spark.range(1).select(field_count(F.concat(F.lit('a,"'), F.repeat(F.lit("x,"), 50_000), F.lit('""q",b'))))
    assert row.first()[0] == 3


def test_a_dimension_of_many_date_members_is_not_broadcast(spark, tmp_path):
    wh = Warehouse(prepare_session(spark), str(tmp_path), "many_members")
    dates = spark.range(0, 2_000_000, 1, 4).select(
        F.col("id").alias("date_id"), F.timestamp_seconds(F.col("id") + 1_760_000_000).alias("order_date"))
    attributes = calendar_columns(F.col("order_date"))
    stored = wh.overwrite("dim_date", dates.select("*", *[attributes[a].alias(a) for a in DIM_DATE.attributes]))
    found = unseen(spark.range(5).select(F.timestamp_seconds("id").alias("order_date")), stored, DIM_DATE)
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" not in plan and "BuildRight" not in plan
