"""Whole loads: a full refresh is repeatable, a stopped merge finishes as one merge, plans stay on the JVM."""

from __future__ import annotations

import pytest

from ticketyard.plans import jobs, star
from ticketyard.plans.layers import WarehouseBuild


def _contents(df):
    return sorted(map(repr, df.collect()))


def test_full_refresh_twice_gives_identical_tables(spark, small_dir):
    first = {name: _contents(df) for name, df in jobs.rebuild(spark, small_dir).items()}
    second = {name: _contents(df) for name, df in jobs.rebuild(spark, small_dir).items()}
    assert first.keys() == second.keys()
    for name in first:
        assert first[name] == second[name], name


@pytest.mark.parametrize("stop_after", [0, 1, 6, 7, 10])
def test_stopped_merge_finishes_as_one_complete_merge(spark, small_dir, stop_after):
    build = WarehouseBuild(spark, small_dir)
    complete = {name: _contents(df) for name, df in build.merged_star().items()}
    wh = build.warehouse(f"resume-test-{stop_after}")
    star.initial_load(wh, build.silver("first"), build.load_ts)
    star.incremental_load(wh, build.silver("second"), build.load_ts2, "second", stop_after=stop_after)
    assert len(wh.tables_loaded("second", star.STAR_ORDER)) == stop_after
    finished = star.incremental_load(wh, build.silver("second"), build.load_ts2, "second")
    for name in star.STAR_ORDER:
        assert _contents(finished[name]) == complete[name], name
    again = star.incremental_load(wh, build.silver("second"), build.load_ts2, "second")
    assert all(_contents(again[n]) == complete[n] for n in star.STAR_ORDER)


PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("name", ["sales_over_time", "running_tickets_by_event", "assign_surrogate_keys",
                                  "merge_fact_order_transaction", "revenue_by_event_night", "repeat_buyers",
                                  "read_export_typed", "buyer_identity_links", "price_outliers",
                                  "column_null_profile", "key_violation_rows"])
def test_plans_have_no_python_code_and_no_single_task_windows(spark, small_dir, name):
    plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not any(op in plan for op in PYTHON_OPERATORS), plan
    # no step gathers every row into one task
    assert "SinglePartition" not in plan, plan


def test_partition_overwrite_keeps_untouched_partitions(spark, tmp_path):
    from ticketyard.sources.warehouse import Warehouse
    wh = Warehouse(spark, str(tmp_path / "wh"))
    rows = [(1, 10, "a"), (2, 10, "b"), (3, 20, "c"), (4, None, "d")]
    df = spark.createDataFrame(rows, "order_transaction_id bigint, event_id bigint, v string")
    wh.overwrite("fact_order_transaction", df)
    before = {r[0] for r in wh.read("fact_order_transaction").filter("event_id = 20").select("order_transaction_id")
              .collect()}
    current = wh.read("fact_order_transaction")
    changed = current.filter("event_id = 10").selectExpr("order_transaction_id", "event_id", "upper(v) AS v")
    wh.overwrite_partitions("fact_order_transaction", changed)
    after = {r["order_transaction_id"]: (r["event_id"], r["v"]) for r in wh.read("fact_order_transaction").collect()}
    assert after == {1: (10, "A"), 2: (10, "B"), 3: (20, "c"), 4: (None, "d")}
    assert before == {3}
    assert wh.read("fact_order_transaction").columns == ["order_transaction_id", "event_id", "v"]


def test_cleaning_reports_rows_before_and_after(spark, small_dir, caplog):
    with caplog.at_level("INFO", logger="ticketyard"):
        clean = jobs.clean_bronze(spark, small_dir).count()
    raw = spark.read.parquet(f"{small_dir}/ticket_rows.parquet").count()
    assert f"cleaning: {raw} rows before, {clean} after" in caplog.messages


def test_reports_and_star_store_no_layers_they_do_not_need(spark, small_dir, tmp_path):
    for name in ("ticket_rows", "ticket_rows_next"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    build = WarehouseBuild(spark, str(tmp_path))
    stored = build.warehouse("layers")
    assert jobs.restated_tickets(spark, str(tmp_path)).count() == jobs.restated_tickets(spark, small_dir).count()
    assert not stored.exists("silver_first")
    assert build.silver("first").count() == build.clean("first").count()
    assert stored.exists("silver_first") and not stored.exists("bronze_first")
