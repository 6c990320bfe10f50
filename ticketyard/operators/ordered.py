"""Ordered computations within groups that stay bounded when one group is huge.

A window partitioned by a group key puts the whole group into one task; a
box-office e-mail or a busy event night can hold a large share of all rows.
These operators split each group by calendar day instead: the row-level
window runs within (group, day), so one task sees at most the distinct
timestamps of one day, and what carries over from earlier days is computed on
one aggregated row per (group, day).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_DAY = "_day"


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]):
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[f"_r_{c}"])
        cond = term if cond is None else cond & term
    return cond


def _carry_join(rows: DataFrame, per_day: DataFrame, group: Sequence[str], carried: Sequence[str]) -> DataFrame:
    right = per_day.select(*[F.col(c).alias(f"_r_{c}") for c in (*group, _DAY)], *carried)
    joined = rows.join(right, _null_safe_on(rows, right, [*group, _DAY]), "left")
    return joined.drop(*[f"_r_{c}" for c in (*group, _DAY)])


def running_sum_by(df: DataFrame, group: Sequence[str], ts: str, value: str, out: str) -> DataFrame:
    """Add, for rows unique per (group, ts), the sum of ``value`` over the group's rows at or before ts."""
    rows = df.withColumn(_DAY, F.date_trunc("day", F.col(ts)))
    within = Window.partitionBy(*group, _DAY).orderBy(ts).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_in_day", F.coalesce(F.sum(value).over(within), F.lit(0)))
    earlier_days = Window.partitionBy(*group).orderBy(_DAY).rowsBetween(Window.unboundedPreceding, -1)
    per_day = (rows.groupBy(*group, _DAY).agg(F.coalesce(F.sum(value), F.lit(0)).alias("_day_total"))
                   .withColumn("_carry", F.coalesce(F.sum("_day_total").over(earlier_days), F.lit(0))))
    joined = _carry_join(rows, per_day, group, ["_carry"])
    return joined.withColumn(out, (F.col("_carry") + F.col("_in_day")).cast("bigint")).drop(
        _DAY, "_in_day", "_carry")


def session_starts(moments: DataFrame, group: str, ts: str, gap_minutes: int) -> DataFrame:
    """For rows unique per (group, ts): the start of the session each belongs to.

    A session continues while consecutive timestamps of the group are at most
    ``gap_minutes`` apart. The previous timestamp comes from the same day, or
    else from the last timestamp of the group's previous day with rows.
    """
    rows = moments.withColumn(_DAY, F.date_trunc("day", F.col(ts)))
    in_day = Window.partitionBy(group, _DAY).orderBy(ts)
    rows = rows.withColumn("_prev_in_day", F.lag(ts).over(in_day))
    days = Window.partitionBy(group).orderBy(_DAY)
    bounds = (rows.groupBy(group, _DAY).agg(F.max(ts).alias("_day_last"))
                  .withColumn("_prev_day_last", F.lag("_day_last").over(days)))
    rows = _carry_join(rows, bounds, [group], ["_prev_day_last"])
    previous = F.coalesce(F.col("_prev_in_day"), F.col("_prev_day_last"))
    gap = F.unix_micros(F.col(ts)) - F.unix_micros(previous)
    rows = rows.withColumn("_mark", F.when(previous.isNull() | (gap > gap_minutes * 60 * 1_000_000), F.col(ts)))
    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_start_in_day", F.max("_mark").over(so_far))
    earlier_days = days.rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy(group, _DAY).agg(F.max("_mark").alias("_day_start"))
                   .withColumn("_carry_start", F.max("_day_start").over(earlier_days)))
    rows = _carry_join(rows, carried, [group], ["_carry_start"])
    return rows.withColumn("session_start", F.coalesce(F.col("_start_in_day"), F.col("_carry_start"))).drop(
        _DAY, "_prev_in_day", "_prev_day_last", "_mark", "_start_in_day", "_carry_start")
