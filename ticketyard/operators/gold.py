"""Gold aggregates over the merged transaction fact, and the chart data read from them.

Each aggregate groups the fact by a surrogate key first (a partial aggregate
before the shuffle, so a hot affiliate or location is combined map-side) and
only then joins the small aggregated result to its dimension for the label.
Money is summed as an exact decimal and rounded half up to 2 places.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import money_sum, ticket_sum
from .keys import assign_keys, running_total

SALES_BY_AFFILIATE = ["sales_by_affiliate_id", "affiliate_id", "affiliate", "total_sales"]
SALES_BY_LOCATION = ["sales_by_location_id", "order_location_id", "order_location", "total_paid", "total_sales"]
SALES_OVER_TIME = ["sales_over_time_id", "date_id", "order_date", "shortdate", "tickets_sold"]
GOLD_MEASURES = {
    "sales_by_affiliate": ["total_sales"],
    "sales_by_location": ["total_paid", "total_sales"],
    "sales_over_time": ["tickets_sold"],
}
GOLD_COLUMNS = {
    "sales_by_affiliate": SALES_BY_AFFILIATE,
    "sales_by_location": SALES_BY_LOCATION,
    "sales_over_time": SALES_OVER_TIME,
}


def sales_by_affiliate(fact: DataFrame, dim_affiliate: DataFrame) -> DataFrame:
    """Revenue per affiliate member that has fact rows."""
    per_key = fact.groupBy("affiliate_id").agg(money_sum("total_paid").alias("total_sales"))
    named = per_key.join(dim_affiliate.select("affiliate_id", "affiliate"), "affiliate_id", "left")
    keyed = assign_keys(named, "sales_by_affiliate_id", [F.col("affiliate").asc_nulls_first()])
    return keyed.select(*SALES_BY_AFFILIATE)


def sales_by_location(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Revenue and tickets per order-location member that has fact rows."""
    per_key = fact.groupBy("order_location_id").agg(money_sum("total_paid").alias("total_paid"),
                                                     ticket_sum("quantity").alias("total_sales"))
    named = per_key.join(dim_location.select("order_location_id", "order_location"), "order_location_id", "left")
    keyed = assign_keys(named, "sales_by_location_id", [F.col("order_location").asc_nulls_first()])
    return keyed.select(*SALES_BY_LOCATION)


def sales_over_time(fact: DataFrame, dim_date: DataFrame, order_by: str = "order_date") -> DataFrame:
    """Cumulative tickets along order time, one row per date member with a timestamp.

    Tickets are summed per date key first; the running total is computed
    range-partition by range-partition with carried offsets. ``order_by``
    may name ``date_id`` to accumulate in member-key order instead of time.
    """
    per_key = fact.filter(F.col("quantity").isNotNull()).groupBy("date_id").agg(
        F.sum(F.col("quantity").cast("bigint")).alias("tickets"))
    members = dim_date.filter(F.col("order_date").isNotNull()).select("date_id", "order_date", "shortdate")
    per_member = members.join(per_key, "date_id", "left")
    return running_total(per_member, [F.col(order_by).asc()], "tickets", "tickets_sold",
                         key="sales_over_time_id").select(*SALES_OVER_TIME)


def top_affiliates(gold: DataFrame, k: int = 10) -> DataFrame:
    """The k affiliates with most revenue, ties by code; ranks 1..k."""
    top = gold.select("affiliate", "total_sales").orderBy(
        F.col("total_sales").desc_nulls_last(), F.col("affiliate").asc_nulls_first()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("total_sales").desc_nulls_last(),
                                              F.col("affiliate").asc_nulls_first()))
    return top.select(rank.cast("int").alias("rank"), "affiliate", "total_sales")


def affiliate_names(fact: DataFrame, dim_affiliate: DataFrame, ids: Sequence[int]) -> DataFrame:
    """Chosen affiliate keys that the fact references, with their codes."""
    used = fact.filter(F.col("affiliate_id").isin(list(ids))).select("affiliate_id").distinct()
    return used.join(dim_affiliate.select("affiliate_id", "affiliate"), "affiliate_id", "left")


def affiliate_sales_slice(gold: DataFrame, lo: int = 1, hi: int = 5) -> DataFrame:
    return gold.filter(F.col("affiliate_id").between(lo, hi)).select("affiliate_id", "affiliate", "total_sales")


def location_sales_slice(gold: DataFrame, lo: int = 1, hi: int = 20) -> DataFrame:
    return gold.filter(F.col("order_location_id").between(lo, hi)).select(
        "order_location_id", "order_location", "total_paid", "total_sales")


def location_sales_named(gold: DataFrame, dim_location: DataFrame, ids: Sequence[int]) -> DataFrame:
    chosen = gold.filter(F.col("order_location_id").isin(list(ids)))
    members = dim_location.select("order_location_id", F.col("order_location").alias("_label"), "order_city")
    return chosen.join(members, "order_location_id", "inner").select(
        "order_location_id", F.col("_label").alias("order_location"), "order_city", "total_paid", "total_sales")
