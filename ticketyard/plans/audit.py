"""What a load changed in the star, told from the tables before and after it."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.dimensions import STAMP, timestamp_literal
from .star import STAR_ORDER


def now(after: str | None = None) -> str:
    """The current second in UTC, and at least one second past ``after``, so that two loads never share a stamp."""
    moment = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    if after is not None:
        moment = max(moment, dt.datetime.fromisoformat(after) + dt.timedelta(seconds=1))
    return moment.strftime("%Y-%m-%dT%H:%M:%SZ")


def change_counts(before: dict[str, DataFrame], after: dict[str, DataFrame], load_ts: str) -> DataFrame:
    """Per star table: rows before the load stamped ``load_ts``, and those it inserted, updated or left untouched.

    A load never deletes rows, so what a table gained was inserted. Each table is counted in one pass.
    """
    tables = []
    for name in STAR_ORDER:
        earlier = before[name].agg(F.count("*").alias("before"))
        later = after[name].agg(F.count("*").alias("n"), F.count_if(F.col(STAMP) == timestamp_literal(load_ts)).alias("stamped"),
                                F.min(STAMP).alias("first_stamp"), F.max(STAMP).alias("last_stamp"))
        tables.append(earlier.crossJoin(later).select(  # one row each
            F.lit(name).alias("table_name"), "before", (F.col("n") - F.col("before")).alias("inserted"),
            (F.col("stamped") - F.col("n") + F.col("before")).alias("updated"),
            (F.col("n") - F.col("stamped")).alias("untouched"), "first_stamp", "last_stamp"))
    return reduce(DataFrame.unionByName, tables)
