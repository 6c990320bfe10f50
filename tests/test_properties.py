"""Properties of the ordering operators over random inputs and partitionings."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ticketyard.operators.keys import assign_keys, running_total
from ticketyard.operators.ordered import running_sum_by

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.integers(-10**12, 10**12)), max_size=60, unique=True),
       partitions=st.integers(1, 9), start=st.integers(1, 1000))
def test_keys_follow_the_order_densely(spark, values, partitions, start):
    df = spark.createDataFrame([(v,) for v in values], "v bigint").repartition(partitions)
    got = {r["v"]: r["k"] for r in assign_keys(df, "k", ["v"], start=start).collect()}
    order = ([None] if None in values else []) + sorted(v for v in values if v is not None)
    assert got == {v: start + i for i, v in enumerate(order)}


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 10**6), st.one_of(st.none(), st.integers(-50, 50))), max_size=80,
                     unique_by=lambda r: r[0]),
       partitions=st.integers(1, 7))
def test_running_total_is_the_prefix_sum(spark, rows, partitions):
    df = spark.createDataFrame(rows, "t bigint, v bigint").repartition(partitions)
    got = {r["t"]: r["acc"] for r in running_total(df, ["t"], "v", "acc").collect()}
    acc = 0
    for t, v in sorted(rows):
        acc += v or 0
        assert got[t] == acc


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from([None, 1, 2]), st.integers(0, 20 * 86400),
                               st.one_of(st.none(), st.integers(0, 9))), max_size=80,
                     unique_by=lambda r: (r[0], r[1])))
def test_grouped_running_sum_is_the_prefix_sum_per_group(spark, rows):
    import datetime as dt
    base = dt.datetime(2025, 11, 1)
    data = [(g, base + dt.timedelta(seconds=s), v) for g, s, v in rows]
    df = spark.createDataFrame(data, "g bigint, t timestamp, v bigint")
    got = {(r["g"], r["t"]): r["acc"] for r in running_sum_by(df, ["g"], "t", "v", "acc").collect()}
    for g in {r[0] for r in data}:
        acc = 0
        for _, t, v in sorted((r for r in data if r[0] == g), key=lambda r: r[1]):
            acc += v or 0
            assert got[(g, t)] == acc
