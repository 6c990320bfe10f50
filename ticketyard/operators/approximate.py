"""Cheap estimates over clean rows, and a reproducible stratified sample of whole orders.

Estimates use Spark's mergeable sketches (HyperLogLog++ for distinct counts,
the Greenwald-Khanna summary behind ``percentile_approx`` for quantiles); each
task builds a small sketch per group and only sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import NO_AFFILIATE, RAW_COLUMNS
from .keys import assign_keys

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: rank error at most rows / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_attendees(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per event night: exact rows, estimated distinct ticket numbers and distinct buyer e-mails."""
    return clean.groupBy("event_id").agg(
        F.count("*").alias("rows"),
        F.approx_count_distinct("attendee_id", rsd).cast("bigint").alias("attendees"),
        F.approx_count_distinct("buyer_email", rsd).cast("bigint").alias("buyers"))


def unit_prices(clean: DataFrame, paid_only: bool = False) -> DataFrame:
    """Rows with a price and a positive quantity, with the price per ticket."""
    priced = clean.filter(F.col("total_paid").isNotNull() & (F.col("quantity") > 0))
    if paid_only:
        priced = priced.filter(F.col("total_paid") > 0)
    return priced.withColumn("unit_price", F.col("total_paid") / F.col("quantity"))


def approx_price_quantiles(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per ticket type: exact row count, estimated median and 90th percentile of the unit price."""
    q = F.percentile_approx("unit_price", [0.5, 0.9], accuracy)
    return (unit_prices(clean).groupBy("ticket_type")
            .agg(F.count("*").alias("rows"), q.alias("_q"))
            .select("ticket_type", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def heavy_affiliates(clean: DataFrame, share: float = 0.05) -> DataFrame:
    """Affiliates bringing at least ``share`` of the rows, with their share.

    Rows are counted per affiliate with a partial aggregate (one small hash
    map per task); the total is the sum of those counts, so the data is read
    once.
    """
    per_code = clean.groupBy(F.coalesce(F.col("affiliate"), F.lit(NO_AFFILIATE)).alias("affiliate")).agg(
        F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return (per_code.withColumn("share_estimate", F.col("n") / total)
                    .filter(F.col("share_estimate") >= share)
                    .select("affiliate", "share_estimate"))


def stratified_order_sample(clean: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of whole orders: in each event night, round(fraction * orders) orders.

    Each order belongs to the stratum of its smallest event number and gets a
    seeded hash; orders are ranked by (stratum, hash) through the dense-key
    operator, which range-partitions the work, and the first
    round(fraction * n) of each stratum are kept with all their rows.
    """
    orders = (clean.filter(F.col("order_id").isNotNull())
                   .groupBy("order_id").agg(F.min("event_id").alias("stratum"))
                   .withColumn("_h", F.xxhash64(F.col("order_id"), F.lit(seed))))
    ranked = assign_keys(orders, "_rank", [F.col("stratum").asc_nulls_first(), F.col("_h").asc(),
                                           F.col("order_id").asc()])
    sizes = ranked.groupBy("stratum").agg(F.min("_rank").alias("_first"), F.count("*").alias("_n"))
    quota = F.round(F.col("_n") * F.lit(fraction))
    chosen = (ranked.join(sizes, ranked["stratum"].eqNullSafe(sizes["stratum"]))
                    .filter(F.col("_rank") - F.col("_first") < quota)
                    .select("order_id"))
    return clean.join(chosen, "order_id", "left_semi").select(*RAW_COLUMNS)


def price_outliers(clean: DataFrame, high: float = 2.0, low: float = 0.5) -> DataFrame:
    """Rows whose unit price is above ``high`` or below ``low`` times their ticket type's lower median.

    The median is exact: ``percentile_disc`` keeps one count per distinct
    price of a type, and prices take few distinct values.
    """
    prices = unit_prices(clean, paid_only=True)
    medians = prices.groupBy("ticket_type").agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY unit_price)").alias("median"))
    joined = prices.join(medians, prices["ticket_type"].eqNullSafe(medians["ticket_type"])).drop(
        medians["ticket_type"])
    return (joined.filter((F.col("unit_price") > F.lit(high) * F.col("median"))
                          | (F.col("unit_price") < F.lit(low) * F.col("median")))
                  .select("attendee_id", "ticket_type", "unit_price", "median"))
