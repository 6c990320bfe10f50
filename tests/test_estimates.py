"""Estimates stay within their stated error of exact answers computed by brute force."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ticketyard.plans import jobs


@pytest.fixture(scope="module")
def clean_rows(spark, medium_dir):
    return jobs._both_clean(spark, medium_dir)


def test_distinct_attendees_within_five_percent(spark, medium_dir, clean_rows):
    exact = {r["event_id"]: r for r in clean_rows.groupBy("event_id").agg(
        F.count("*").alias("rows"), F.count_distinct("attendee_id").alias("a"),
        F.count_distinct("buyer_email").alias("b")).collect()}
    got = jobs.approx_distinct_attendees(spark, medium_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[r["event_id"]]
        assert r["rows"] == e["rows"]
        assert abs(r["attendees"] - e["a"]) <= max(0.05 * e["a"], 2)
        assert abs(r["buyers"] - e["b"]) <= max(0.05 * e["b"], 2)


def test_price_quantiles_are_prices_of_the_type_near_the_exact_rank(spark, medium_dir, clean_rows):
    prices = defaultdict(list)
    for r in clean_rows.filter(F.col("total_paid").isNotNull() & (F.col("quantity") > 0)).select(
            "ticket_type", "total_paid", "quantity").collect():
        prices[r["ticket_type"]].append(r["total_paid"] / r["quantity"])
    for r in jobs.approx_price_quantiles(spark, medium_dir).collect():
        values = sorted(prices[r["ticket_type"]])
        n = len(values)
        assert r["rows"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert got in values
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_stratified_sample_keeps_whole_orders_and_quota(spark, medium_dir, clean_rows):
    sample = jobs.stratified_order_sample(spark, medium_dir, fraction=0.05, seed=7)
    again = jobs.stratified_order_sample(spark, medium_dir, fraction=0.05, seed=7)
    assert sorted(map(repr, sample.collect())) == sorted(map(repr, again.collect()))
    kept = {r["order_id"] for r in sample.select("order_id").distinct().collect()}
    assert None not in kept
    rows_of_kept = clean_rows.filter(F.col("order_id").isin(list(kept))).count()
    assert sample.count() == rows_of_kept
    orders = clean_rows.filter(F.col("order_id").isNotNull()).groupBy("event_id").agg(
        F.count_distinct("order_id").alias("n"), F.collect_set("order_id").alias("ids")).collect()
    for r in orders:
        got = len(kept & set(r["ids"]))
        assert abs(got - 0.05 * r["n"]) <= 0.1 * 0.05 * r["n"] + 2


def _components(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_identity_links_match_union_find(spark, medium_dir, clean_rows):
    rows = clean_rows.select("email", "buyer_email").collect()

    def norm(v):
        return v.strip().lower() if v is not None else None
    nodes = {norm(v) for r in rows for v in r if v is not None}
    pairs = [(norm(r[0]), norm(r[1])) for r in rows if r[0] is not None and r[1] is not None]
    want = _components(pairs, nodes)
    got = {r["email"]: (r["identity"], r["members"]) for r in jobs.buyer_identity_links(spark, medium_dir).collect()}
    assert got == want
    assert any(size > 1 for _, size in want.values())


def test_long_chains_of_addresses_end_in_one_identity(spark):
    from ticketyard.operators.identity import connected_labels
    n = 1000  # made-up addresses, each linked to the next
    nodes = spark.range(n).selectExpr("format_string('%04d@x', id) AS node")
    edges = spark.range(n - 1).selectExpr("format_string('%04d@x', id) AS a", "format_string('%04d@x', id + 1) AS b")
    labels = connected_labels(nodes, edges)
    assert labels.select("label").distinct().collect() == [("0000@x",)]
    assert labels.count() == n
