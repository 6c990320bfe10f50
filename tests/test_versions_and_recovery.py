"""Loads that are taken back, repaired or interrupted, and what is published without personal data."""

from __future__ import annotations

import hmac
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ticketyard.operators import facts as fx
from ticketyard.plans import jobs, star
from ticketyard.plans.layers import WarehouseBuild
from ticketyard.sources.warehouse import FOLDERS, Warehouse
from ticketyard.streaming import jobs as streaming


def contents(df):
    return sorted(map(repr, df.collect()))


def test_a_rolled_back_star_equals_the_old_one_and_takes_the_batch_again(spark, small_dir):
    build = WarehouseBuild(spark, small_dir)
    initial, merged = build.initial_star(), build.merged_star()
    wh = build.warehouse("roll-back-test")
    for name in star.STAR_ORDER:
        wh.branch(name, build.warehouse("merged"))
        assert contents(wh.roll_back(name, "second")) == contents(initial[name]), name
    again = star.incremental_load(wh, build.silver("second"), build.load_ts2, "second")
    for name in star.STAR_ORDER:
        assert contents(again[name]) == contents(merged[name]), name


def test_an_audit_finds_its_own_stamps_on_every_row(spark, small_dir):
    rows = jobs.load_audit(spark, small_dir, "2026-03-01T00:00:00Z", "2026-03-02T00:00:00Z").collect()
    before = {r["table_name"]: r["row_count"] for r in jobs.initial_star_load(spark, small_dir).collect()}
    after = {r["table_name"]: r["row_count"] for r in jobs.incremental_star_load(spark, small_dir).collect()}
    assert len(rows) == 11
    for r in rows:
        assert r["updated"] + r["untouched"] == before[r["table_name"]]
        assert r["inserted"] + r["updated"] + r["untouched"] == after[r["table_name"]]
        assert r["first_stamp"].isoformat()[:10] == "2026-03-01" and r["last_stamp"].month == 3


def natural_rows(fact, tables):
    shown = fx.show_transaction_fact(fact, tables).select(
        "event_number", "attendee_number", "affiliate", "order_location", "ticket_type", "order_date", *fx.FACT_VALUES)
    return [(tuple(r[:6]), tuple(r[6:])) for r in shown.collect()]


def test_recovered_sales_are_merged_once_and_leave_the_quarantine(spark, small_dir):
    build = WarehouseBuild(spark, small_dir)
    merged = build.merged_star()
    fact = natural_rows(merged["fact_order_transaction"], merged)
    low = lambda v: (v is not None, v if v is not None else 0)
    for which in ("first", "second"):
        source = {}
        for r in build.layers(which)[f"quarantine_{which}"].collect():
            if r["reason"] == "no_location" and "*" not in (r["email"] or ""):
                place = ", ".join(p for p in (r["order_city"], r["order_state"], r["order_country"]) if p is not None)
                key = (r["event_id"], r["attendee_id"], r["affiliate"] or "No Affiliate", place or "No Location",
                       r["ticket_type"], r["order_date"])
                values = (r["order_id"], r["discount"] or "No Discount", r["total_paid"], r["quantity"])
                rank = lambda v: (low(v[2]), low(v[3]), low(v[0]), v[1])
                source[key] = max(source.get(key, values), values, key=rank)
        known = {key for key, _ in fact}
        fact = [(key, source.get(key, values)) for key, values in fact]
        fact += [(key, values) for key, values in source.items() if key not in known]
    expected = defaultdict(lambda: [0, 0, 0])
    for key, (_, _, paid, quantity) in fact:
        total = expected[key[3]]
        total[0], total[1], total[2] = total[0] + 1, total[1] + (quantity or 0), total[2] + round(100 * (paid or 0))
    for _ in range(2):
        found = jobs.recover_unlocated_sales(spark, small_dir).collect()
        assert {r[0]: [r[1], r[2], round(100 * r[3])] for r in found} == dict(expected)
    left = build.warehouse("recovered").read("quarantine_first")
    assert left.filter("reason = 'no_location' AND NOT coalesce(contains(email, '*'), false)").count() == 0
    assert left.count() == build.layers("first")["quarantine_first"].filter("contains(email, '*')").count()


def test_unlocated_sales_are_recovered_before_any_layer_is_built(spark, small_dir, tmp_path):
    for name in ("ticket_rows", "ticket_rows_next"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    assert sorted(map(repr, jobs.recover_unlocated_sales(spark, str(tmp_path)).collect())) == sorted(
        map(repr, jobs.recover_unlocated_sales(spark, small_dir).collect()))


def test_pseudonyms_are_keyed_hashes_and_hide_the_secret(spark, small_dir, tmp_path):
    secret = "made up for this test"
    build = WarehouseBuild(spark, small_dir)
    rows = build.clean("first").unionByName(build.clean("second"))
    published = jobs.publish_pseudonymous_tickets(spark, small_dir, secret)
    name = lambda x: None if x is None else hmac.digest(secret.encode(), x.strip(" ").lower().encode(), "sha256").hex()
    assert sorted(map(repr, ((r[0], r[1], name(r[2]), name(r[3])) for r in rows.select(
        "attendee_id", "total_paid", "email", "buyer_email").collect()))) == sorted(map(repr, map(tuple, published.select(
            "attendee_id", "total_paid", "attendee", "buyer").collect())))
    assert not {"email", "buyer_email", "home_zip", "zip", "home_city", "billing_city"} & set(published.columns)
    from ticketyard.operators.privacy import pseudonymous
    assert secret not in pseudonymous(rows, secret.encode())._jdf.queryExecution().toString()


def test_a_replaced_export_is_picked_up(spark, small_dir, tmp_path):
    later = spark.read.parquet(f"{small_dir}/ticket_rows_next.parquet")
    later.limit(5).write.parquet(f"{tmp_path}/ticket_rows_next.parquet")
    rows = spark.read.parquet(f"{small_dir}/ticket_rows.parquet")
    rows.limit(50).write.parquet(f"{tmp_path}/ticket_rows.parquet")
    assert jobs.ingest_raw_to_bronze(spark, str(tmp_path)).count() == 50
    rows.limit(20).write.mode("append").parquet(f"{tmp_path}/ticket_rows.parquet")
    assert jobs.ingest_raw_to_bronze(spark, str(tmp_path)).count() == 70


def test_streams_without_late_rows_or_without_rows_return_nothing(spark, small_dir, tmp_path):
    rows = spark.read.parquet(f"{small_dir}/ticket_rows.parquet")
    rows.withColumn("order_date", F.lit(None).cast("timestamp")).write.parquet(f"{tmp_path}/ticket_rows.parquet")
    rows.limit(0).write.parquet(f"{tmp_path}/ticket_rows_next.parquet")
    for job in (streaming.stream_late_ticket_quarantine, streaming.stream_affiliate_revenue,
                streaming.stream_hourly_event_sales):
        assert job(spark, str(tmp_path)).count() == 0, job.__name__
    rows.write.mode("append").parquet(f"{tmp_path}/ticket_rows_next.parquet")
    assert streaming.stream_late_ticket_quarantine(spark, str(tmp_path)).count() == 0  # no valid time, no watermark


def test_sessions_survive_a_stop_before_they_are_stored(spark, small_dir, tmp_path, monkeypatch):
    for name in ("ticket_rows", "ticket_rows_next"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    commit, calls = Warehouse._commit, []

    def stopped(self, name, version):
        calls.append(name)
        if calls.count("sessions") == 2:
            raise RuntimeError("stopped for this test")
        return commit(self, name, version)
    monkeypatch.setattr(Warehouse, "_commit", stopped)
    with pytest.raises(Exception, match="stopped for this test"):
        streaming.stream_buyer_sessions(spark, str(tmp_path))
    monkeypatch.undo()
    assert contents(streaming.stream_buyer_sessions(spark, str(tmp_path))) == contents(
        streaming.stream_buyer_sessions(spark, small_dir))


def test_settled_tickets_count_once_and_their_old_rows_are_kept_apart(spark, small_dir):
    build = WarehouseBuild(spark, small_dir)
    before = build.merged_star()["fact_order_transaction"]
    settled = contents(jobs.settle_restated_tickets(spark, small_dir))
    assert contents(jobs.settle_restated_tickets(spark, small_dir)) == settled
    wh = build.warehouse("settled")
    after, outdated = wh.read("fact_order_transaction"), wh.read("outdated_tickets")
    assert outdated.count() > 0
    assert contents(after.unionByName(outdated)) == contents(before)
    assert fx.outdated_rows(after, star.read_star(wh)).count() == 0


def test_a_partition_that_loses_all_rows_goes(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path), "ticket_partition_test")
    rows = spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, None)], "k int, event_id int")
    wh.overwrite("fact_order_transaction", rows)
    left = wh.overwrite_partitions("fact_order_transaction", rows.filter("k = 1"), values=[1, None])
    assert sorted(r["k"] for r in left.collect()) == [1, 3]


def test_many_keys_share_few_partitions(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path), "ticket_many_keys_test")
    rows = spark.range(1000).selectExpr("id AS k", "id AS event_id")
    wh.overwrite("fact_order_transaction", rows)
    merged = wh.overwrite_partitions("fact_order_transaction", rows.filter(f"event_id % {FOLDERS} = 1"))
    assert sum(len(live or [1]) for live in wh.versions.current("fact_order_transaction").folders.values()) <= FOLDERS
    assert contents(merged) == contents(spark.table("ticket_many_keys_test.fact_order_transaction")) == contents(rows)
