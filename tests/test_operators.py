"""Operators on small hand-made tables, including the awkward rows real exports contain.

Every row, e-mail address and amount in this file is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

from ticketyard.functions.columns import calendar_columns, location_label
from ticketyard.operators import reports
from ticketyard.operators import cleaning as cl
from ticketyard.operators import facts as fx
from ticketyard.operators.dimensions import (DIM_AFFILIATE, DIM_ATTENDEE, DIM_EVENT, build_dimension,
                                             merge_dimension, new_members)
from ticketyard.operators.keys import assign_keys, running_total
from ticketyard.operators.merge import upsert
from ticketyard.schema import RAW_COLUMNS, RAW_SCHEMA, SILVER_COLUMNS

UTC = dt.timezone.utc
TS1 = "2026-01-01T00:00:00Z"
TS2 = "2026-01-02T00:00:00Z"


def raw_rows(spark, rows: list[dict]):
    """Raw export rows; unspecified columns are NULL."""
    full = [tuple(r.get(c) for c in RAW_COLUMNS) for r in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


def ts(*parts):
    return dt.datetime(*parts, tzinfo=UTC)


# -- keys -------------------------------------------------------------------------

@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_keys_are_dense_ordered_and_independent_of_partitioning(spark, partitions):
    values = [None, 5, -2, 40, 7, 0, 13, 99, 1, 8]
    df = spark.createDataFrame([(v,) for v in values], "v bigint").repartition(partitions)
    got = {r["v"]: r["k"] for r in assign_keys(df, "k", ["v"], start=10).collect()}
    expected_order = [None] + sorted(v for v in values if v is not None)
    assert got == {v: 10 + i for i, v in enumerate(expected_order)}


def test_keys_of_empty_input(spark):
    df = spark.createDataFrame([], "v bigint")
    out = assign_keys(df, "k", ["v"])
    assert out.columns == ["k", "v"] and out.count() == 0


@pytest.mark.parametrize("partitions", [1, 4])
def test_running_total_matches_prefix_sums(spark, partitions):
    rows = [(i, (i * 7) % 5 if i % 4 else None) for i in range(1, 200)]
    df = spark.createDataFrame(rows, "t int, v bigint").repartition(partitions)
    got = {r["t"]: (r["key"], r["acc"]) for r in running_total(df, ["t"], "v", "acc", key="key").collect()}
    acc = 0
    for i, (t, v) in enumerate(sorted(rows)):
        acc += v or 0
        assert got[t] == (i + 1, acc)


# -- cleaning ----------------------------------------------------------------------

def test_location_label_keeps_spaces_and_is_null_when_a_part_is_missing(spark):
    df = spark.createDataFrame([("Alder Bay", " OR", " United States"), ("United States", None, None)],
                               "order_city string, order_state string, order_country string")
    got = [r[0] for r in df.select(location_label()).collect()]
    assert got == ["Alder Bay,  OR,  United States", None]


def test_clean_rows_keep_null_emails_and_drop_masked_and_unlocated(spark):
    raw = raw_rows(spark, [
        {"attendee_id": 1, "email": "a@x.test", "order_city": "C", "order_state": " S", "order_country": " N"},
        {"attendee_id": 2, "email": None, "order_city": "C", "order_state": " S", "order_country": " N"},
        {"attendee_id": 3, "email": "b***@x.test", "order_city": "C", "order_state": " S", "order_country": " N"},
        {"attendee_id": 4, "email": "c@x.test", "order_city": "N", "order_state": None, "order_country": None},
        {"attendee_id": 5, "email": "d***@x.test", "order_city": "N"},
    ])
    bronze = cl.to_bronze(raw)
    assert sorted(r["attendee_id"] for r in cl.clean_rows(bronze).collect()) == [1, 2]
    reasons = {r["attendee_id"]: r["reason"] for r in cl.quarantined_rows(bronze).collect()}
    assert reasons == {3: "masked_email", 4: "no_location", 5: "no_location"}


def test_split_batches_is_complete_when_repeats_straddle_the_cut(spark):
    rows = [dict(attendee_id=i, order_id=100, order_city="C", order_state=" S", order_country=" N")
            for i in (3, 1, 2, 2, 2, 4)]
    silver = cl.project_silver(cl.clean_rows(cl.to_bronze(raw_rows(spark, rows))))
    first, rest = cl.split_batches(silver, n=3)
    assert sorted(r["attendee_id"] for r in first.collect()) == [1, 2, 2]
    assert sorted(r["attendee_id"] for r in rest.collect()) == [2, 3, 4]
    assert first.columns == SILVER_COLUMNS


def test_split_batches_equals_a_sorted_list_at_every_cut(spark):
    rows = [dict(attendee_id=i, order_id=o, order_city="C", order_state=" S", order_country=" N")
            for i, o in [(None, 1), (None, None), (2, None), (2, None), (2, 7), (2, 7), (2, 7), (9, 1)]]
    silver = cl.project_silver(cl.clean_rows(cl.to_bronze(raw_rows(spark, rows)))).cache()
    nulls_first = lambda row: [(v is not None, v or 0) for v in row]
    want = sorted([(r["attendee_id"], r["order_id"]) for r in rows], key=nulls_first)
    for n in (0, 1, 3, 5, 6, 8, 20):
        got = [sorted([(r["attendee_id"], r["order_id"]) for r in part.collect()], key=nulls_first)
               for part in cl.split_batches(silver, n)]
        assert got == [want[:n], want[n:]], n


# -- calendar ----------------------------------------------------------------------------

def test_calendar_attributes_at_the_edges(spark):
    stamps = [ts(2023, 1, 1, 12), ts(2025, 12, 29, 0, 30), ts(2024, 2, 29, 23, 59, 59), ts(2025, 11, 7), ts(2025, 11, 8)]
    df = spark.createDataFrame([(s,) for s in stamps], "order_date timestamp")
    cols = calendar_columns("order_date")
    rows = df.select("order_date", *[v.alias(k) for k, v in cols.items()]).orderBy("order_date").collect()
    by_day = {r["order_date"].date(): r for r in rows}
    sunday = by_day[dt.date(2023, 1, 1)]
    assert (sunday.day_name, sunday.week_of_year, sunday.year, sunday.is_weekend) == ("Sunday", 52, 2023, True)
    iso = by_day[dt.date(2025, 12, 29)]
    assert (iso.week_of_year, iso.year, iso.month_name, iso.shortdate) == (1, 2025, "December", "12-29-2025")
    leap = by_day[dt.date(2024, 2, 29)]
    assert (leap.day, leap.week_of_month, leap.quarter_number, leap.is_weekend) == (29, 5, 1, False)
    assert by_day[dt.date(2025, 11, 7)].week_of_month == 1 and by_day[dt.date(2025, 11, 8)].week_of_month == 2


# -- dimensions -----------------------------------------------------------------------

def _silver(spark, rows):
    base = dict(order_city="C", order_state=" S", order_country=" N")
    return cl.project_silver(cl.clean_rows(cl.to_bronze(raw_rows(spark, [{**base, **r} for r in rows]))))


def test_conflicting_rows_give_one_member_with_the_first_tuple_null_last(spark):
    silver = _silver(spark, [
        dict(event_id=7, event_date=ts(2025, 12, 20, 17)),
        dict(event_id=7, event_date=None),
        dict(event_id=7, event_date=ts(2025, 12, 19, 17)),
        dict(event_id=None, event_date=None),
        dict(attendee_id=9, email="z@x.test", zip=None),
        dict(attendee_id=9, email="a@x.test", zip=12),
        dict(attendee_id=9, email="a@x.test", zip=None),
    ])
    events = {r["event_number"]: r["event_date"] for r in build_dimension(silver, DIM_EVENT, TS1).collect()}
    assert events[7] == dt.datetime(2025, 12, 19, 17) and None in events
    people = {r["attendee_number"]: (r["email"], r["zip"]) for r in build_dimension(silver, DIM_ATTENDEE, TS1).collect()}
    assert people[9] == ("a@x.test", 12)


def test_affiliate_dimension_always_has_the_default_member(spark):
    silver = _silver(spark, [dict(affiliate="Sunwave"), dict(affiliate="sunwave")])
    names = sorted(r["affiliate"] for r in build_dimension(silver, DIM_AFFILIATE, TS1).collect())
    assert names == ["No Affiliate", "Sunwave", "sunwave"]


def test_merge_adds_only_unseen_keys_and_replay_adds_nothing(spark):
    first = _silver(spark, [dict(event_id=1, event_date=ts(2025, 11, 1)), dict(event_id=None)])
    second = _silver(spark, [dict(event_id=1, event_date=ts(2025, 1, 1)), dict(event_id=None),
                             dict(event_id=2, event_date=ts(2025, 12, 2))])
    dim = build_dimension(first, DIM_EVENT, TS1)
    merged = merge_dimension(dim, second, DIM_EVENT, TS2)
    rows = {r["event_number"]: r for r in merged.collect()}
    assert rows[1]["event_date"] == dt.datetime(2025, 11, 1)          # existing member unchanged
    assert rows[2]["event_id"] == 3 and rows[2]["last_updated_on"] == dt.datetime(2026, 1, 2)
    assert {r["event_id"] for r in dim.collect()} == {rows[None]["event_id"], rows[1]["event_id"]}
    assert new_members(second, merged, DIM_EVENT, TS2).count() == 0


# -- upserts and facts -----------------------------------------------------------------------

def test_upsert_updates_matches_null_safely_and_appends_new_rows(spark):
    target = spark.createDataFrame(
        [Row(k=1, a=None, v=10.0, last_updated_on=dt.datetime(2026, 1, 1)),
         Row(k=2, a=5, v=20.0, last_updated_on=dt.datetime(2026, 1, 1))],
        "k bigint, a bigint, v double, last_updated_on timestamp")
    source = spark.createDataFrame([Row(a=None, v=None), Row(a=6, v=1.5)], "a bigint, v double")
    out = {r["k"]: r for r in upsert(target, source, "k", ["a"], ["v"], TS2).collect()}
    assert out[1]["v"] is None and out[1]["last_updated_on"] == dt.datetime(2026, 1, 2)   # a NULL overwrites
    assert out[2]["v"] == 20.0 and out[2]["last_updated_on"] == dt.datetime(2026, 1, 1)
    assert out[3]["a"] == 6 and out[3]["v"] == 1.5


def test_fact_merge_takes_the_greatest_source_tuple_and_keeps_keys(spark):
    first = _silver(spark, [dict(attendee_id=1, event_id=5, order_id=10, total_paid=10.0, quantity=1)])
    second = _silver(spark, [dict(attendee_id=1, event_id=5, order_id=11, total_paid=0.0, quantity=1),
                             dict(attendee_id=1, event_id=5, order_id=12, total_paid=None, quantity=3),
                             dict(attendee_id=1, event_id=5, order_id=13, total_paid=4.5, quantity=1)])
    dims = {s.name: build_dimension(first, s, TS1) for s in fx.TRANSACTION_LOOKUPS}
    fact = fx.build_transaction_fact(first, dims, TS1)
    merged_dims = {s.name: merge_dimension(dims[s.name], second, s, TS2) for s in fx.TRANSACTION_LOOKUPS}
    merged = fx.merge_transaction_fact(fact, second, merged_dims, TS2).collect()
    assert len(merged) == 1
    row = merged[0]
    assert (row["order_transaction_id"], row["order_id"], row["total_paid"]) == (1, 13, 4.5)
    assert row["discount"] == "No Discount"


def test_replaying_a_batch_changes_only_stamps(spark):
    first = _silver(spark, [dict(attendee_id=i, event_id=5, order_id=i, total_paid=float(i), quantity=1)
                            for i in range(1, 6)])
    second = _silver(spark, [dict(attendee_id=i, event_id=6, order_id=i, total_paid=2.0 * i, quantity=1)
                             for i in range(4, 9)])
    dims = {s.name: build_dimension(first, s, TS1) for s in fx.TRANSACTION_LOOKUPS}
    fact = fx.build_transaction_fact(first, dims, TS1)
    once_dims = {s.name: merge_dimension(dims[s.name], second, s, TS2) for s in fx.TRANSACTION_LOOKUPS}
    once = fx.merge_transaction_fact(fact, second, once_dims, TS2)
    twice_dims = {s.name: merge_dimension(once_dims[s.name], second, s, "2026-01-03T00:00:00Z")
                  for s in fx.TRANSACTION_LOOKUPS}
    twice = fx.merge_transaction_fact(once, second, twice_dims, "2026-01-03T00:00:00Z")

    def without_stamp(df):
        return sorted(tuple(r)[:-1] for r in df.collect())
    assert without_stamp(once) == without_stamp(twice)
    assert all(once_dims[n].count() == twice_dims[n].count() for n in once_dims)


# -- ordered computations split by day ---------------------------------------------------------

def _brute_sessions(stamps, gap):
    out, start, last = [], None, None
    for t in sorted(set(stamps)):
        if last is None or (t - last) > gap:
            start = t
        out.append((t, start))
        last = t
    return dict(out)


def test_sessions_cross_midnight_and_keep_an_exact_gap_together(spark):
    from ticketyard.operators.reports import buyer_sessions
    base = dt.datetime(2025, 12, 20, 23, 20)
    offsets = [0, 30, 50, 80, 111, 111, 200, 24 * 60 * 3, 24 * 60 * 3 + 29]    # minutes after base
    rows = [("door@x.test", base + dt.timedelta(minutes=m), 1000 + i) for i, m in enumerate(offsets)]
    rows += [("solo@x.test", base, 1), ("solo@x.test", base + dt.timedelta(minutes=30, seconds=1), 2)]
    df = spark.createDataFrame(rows, "buyer string, order_date timestamp, order_id bigint")
    got = {(r["buyer"], r["session_start"]): (r["session_end"], r["orders"], r["rows"])
           for r in buyer_sessions(df, 30).collect()}
    want = {}
    for who in ("door@x.test", "solo@x.test"):
        mine = [(t, o) for b, t, o in rows if b == who]
        starts = _brute_sessions([t for t, _ in mine], dt.timedelta(minutes=30))
        for start in set(starts.values()):
            members = [(t, o) for t, o in mine if starts[t] == start]
            want[(who, start)] = (max(t for t, _ in members) + dt.timedelta(minutes=30),
                                  len({o for _, o in members}), len(members))
    assert got == want


def test_running_sum_by_group_carries_across_days(spark):
    from ticketyard.operators.ordered import running_sum_by
    rows = []
    for g in (None, 1, 2):
        for d in range(4):
            for h in (1, 12, 23):
                rows.append((g, dt.datetime(2025, 11, 1 + 2 * d, h), (d + h + (g or 0)) % 4 or None))
    df = spark.createDataFrame(rows, "g bigint, t timestamp, v bigint")
    got = {(r["g"], r["t"]): r["acc"] for r in running_sum_by(df, ["g"], "t", "v", "acc").collect()}
    for g in (None, 1, 2):
        acc = 0
        for _, t, v in sorted((r for r in rows if r[0] == g), key=lambda r: r[1]):
            acc += v or 0
            assert got[(g, t)] == acc


# -- key probes --------------------------------------------------------------------------------

def test_key_probes_find_each_planted_defect(spark):
    from ticketyard.operators import quality as qa
    good = dict(event_id=38871000011, order_id=100000017, attendee_id=800000043,
                order_date=ts(2025, 11, 12, 14), event_date=ts(2025, 11, 14, 17),
                order_city="C", order_state=" S", order_country=" N")
    rows = [good,
            {**good, "event_id": 0}, {**good, "order_id": None}, {**good, "attendee_id": 80000004300},
            {**good, "order_date": ts(9999, 12, 31, 0, 0, 1)}, {**good, "event_date": ts(999, 6, 1)},
            {**good, "order_date": ts(9999, 12, 31)}, {**good, "order_city": " 0"}, {**good, "order_country": None}]
    bronze = cl.to_bronze(raw_rows(spark, rows))
    assert qa.probe_zero(bronze, "event_id").count() == 1
    assert qa.probe_null(bronze, "order_id").count() == 1
    assert qa.probe_length(bronze, "attendee_id", 10).count() == 1
    assert qa.probe_range(bronze, "order_date").count() == 1        # the upper bound itself is allowed
    assert qa.probe_range(bronze, "event_date").count() == 1
    assert qa.probe_padding(bronze, "order_location").count() == 1
    assert qa.probe_null(bronze, "order_location").count() == 1
    assert qa.probe_padding(bronze, "order_id").count() == 0
    profile = {(r["column_name"], r["rule"]): r["violations"] for r in qa.profile_keys(bronze).collect()}
    assert len(profile) == 19 and sum(profile.values()) == 7
    assert qa.key_violations(bronze).count() == 7
    assert qa.check_not_null(bronze, ["event_id", "missing"]) == {"event_id": True, "missing": False}
    assert qa.check_row_bound(bronze, 9) and not qa.check_row_bound(bronze, 8)


# -- alternative semantics offered by parameters --------------------------------------------------

def test_alternative_semantics(spark):
    from ticketyard.operators import gold as gx
    from ticketyard.operators.dimensions import DIM_DATE
    first = _silver(spark, [dict(attendee_id=i, event_id=5, order_id=i // 2, order_date=ts(2025, 11, 1 + i % 3, 10),
                                 event_date=ts(2025, 12, 1), total_paid=10.0, quantity=1) for i in range(1, 9)])
    second = _silver(spark, [dict(attendee_id=20, event_id=6, event_date=ts(2025, 12, 2), order_id=99,
                                  order_date=ts(2025, 12, 1, 9), total_paid=5.0, quantity=2)])
    dims = {s.name: build_dimension(first, s, TS1) for s in [*fx.TRANSACTION_LOOKUPS, fx.DIM_MONTH]}
    # members added with keys only carry no attributes
    bare = merge_dimension(dims["dim_event"], second, DIM_EVENT, TS2, keys_only=True)
    assert {r["event_number"]: r["event_date"] for r in bare.collect()}[6] is None
    # distinct tuples collapse equal tickets; totals add them up
    distinct = fx.build_period_fact(first, dims["dim_month"], fx.FACT_MONTHLY, TS1)
    fact = fx.build_transaction_fact(first, dims, TS1)
    totals = fx.period_totals(fact, dims["dim_date"], dims["dim_month"], fx.FACT_MONTHLY)
    summed = fx.build_period_fact(first, dims["dim_month"], fx.FACT_MONTHLY, TS1, totals=totals)
    assert distinct.count() == 3 and sum(r["total_paid"] for r in distinct.collect()) == 30.0
    assert sum(r["total_paid"] for r in summed.collect()) == 80.0 and sum(r["quantity"] for r in summed.collect()) == 8
    # matching the stamp makes every merge insert again
    again = fx.merge_period_fact(distinct, first, dims["dim_month"], fx.FACT_MONTHLY, TS2, match_stamp=True)
    kept = fx.merge_period_fact(distinct, first, dims["dim_month"], fx.FACT_MONTHLY, TS2)
    assert again.count() == 6 and kept.count() == 3
    # the running total can follow member keys instead of time
    by_key = gx.sales_over_time(fact, dims["dim_date"], order_by="date_id").collect()
    totals_in_key_order = [r["tickets_sold"] for r in sorted(by_key, key=lambda r: r["date_id"])]
    assert totals_in_key_order == sorted(totals_in_key_order) and totals_in_key_order[-1] == 8
    assert DIM_DATE.key == "date_id"


def test_an_order_just_after_the_start_counts_as_a_day_late(spark):
    fact = spark.createDataFrame([(1, 1, 2), (1, 2, 3), (1, 3, None)], "event_id long, date_id long, quantity int")
    dates = spark.sql("SELECT * FROM VALUES (1L, TIMESTAMP'2025-05-01 20:00:00.5'), (2L, TIMESTAMP'2025-05-01 20:00:00'), "
                      "(3L, TIMESTAMP'2025-04-30 19:59:59.999999') AS d(date_id, order_date)")
    events = spark.sql("SELECT 1L AS event_id, 7L AS event_number, TIMESTAMP'2025-05-01 20:00:00' AS event_date")
    out = reports.purchase_lead_time(fact, {"dim_date": dates, "dim_event": events}).collect()
    assert sorted(map(tuple, out)) == [(7, -1, 1, 2), (7, 0, 1, 3), (7, 1, 1, 0)]
