"""The three facts of the star and their merges.

The transaction fact holds one row per distinct ticket tuple: six member keys,
order id, discount, price and quantity. The monthly and weekly facts keep the
distinct (period member, discount, price, quantity) tuples: equal tickets
collapse and nothing is summed (true period totals are reports that group the
transaction fact by calendar parts).

Lookups join the small dimensions first and the attendee dimension, about as
large as the fact, last. No join is forced to broadcast: adaptive execution
broadcasts a side only when its measured size is under the broadcast
threshold, and otherwise sort-merge joins it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import fill_default
from ..schema import NO_AFFILIATE, NO_DISCOUNT
from .dimensions import (DIM_AFFILIATE, DIM_ATTENDEE, DIM_DATE, DIM_EVENT, DIM_MONTH, DIM_ORDER_LOCATION,
                         DIM_TICKET_TYPE, DIM_WEEK, STAMP, DimensionSpec, timestamp_literal)
from .keys import assign_keys
from .merge import upsert

# Lookup order: small dimensions first, the attendee dimension last.
TRANSACTION_LOOKUPS: list[DimensionSpec] = [DIM_AFFILIATE, DIM_TICKET_TYPE, DIM_EVENT, DIM_ORDER_LOCATION,
                                            DIM_DATE, DIM_ATTENDEE]
FACT_KEYS = ["event_id", "attendee_id", "affiliate_id", "order_location_id", "ticket_type_id", "date_id"]
FACT_VALUES = ["order_id", "discount", "total_paid", "quantity"]
TRANSACTION_KEY = "order_transaction_id"
TRANSACTION_COLUMNS = [TRANSACTION_KEY, *FACT_KEYS, *FACT_VALUES, STAMP]
# How the transaction fact is shown: each member through its natural key.
TRANSACTION_VIEW = [TRANSACTION_KEY, "event_number", "attendee_number", "affiliate", "order_location",
                    "ticket_type", "order_date", *FACT_VALUES, STAMP]


@dataclass(frozen=True)
class PeriodFactSpec:
    name: str
    key: str
    dimension: DimensionSpec

    @property
    def foreign_key(self) -> str:
        return self.dimension.key

    @property
    def columns(self) -> list[str]:
        return [self.key, self.foreign_key, "discount", "total_paid", "quantity", STAMP]


FACT_MONTHLY = PeriodFactSpec("fact_monthly_sales", "monthly_sales_id", DIM_MONTH)
FACT_WEEKLY = PeriodFactSpec("fact_weekly_sales", "weekly_sales_id", DIM_WEEK)
PERIOD_VALUES = ["discount", "total_paid", "quantity"]


def natural_rows(batch: DataFrame) -> DataFrame:
    """Silver rows with natural keys named as the dimensions name them and defaults filled."""
    return batch.select(
        F.col("event_id").alias("event_number"),
        F.col("attendee_id").alias("attendee_number"),
        fill_default("affiliate", NO_AFFILIATE).alias("affiliate"),
        "order_location", "ticket_type", "order_date", "order_id",
        fill_default("discount", NO_DISCOUNT).alias("discount"),
        "total_paid", "quantity",
    )


def lookup(rows: DataFrame, dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Swap a natural key for the member's surrogate key (left join, NULL matches NULL)."""
    members = dim.select(F.col(spec.natural).alias("_nk"), F.col(spec.key).alias("_sk"))
    joined = rows.join(members, rows[spec.natural].eqNullSafe(members["_nk"]), "left")
    return joined.drop("_nk", spec.natural).withColumnRenamed("_sk", spec.key)


def star_lookup(batch: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Transaction tuples of a batch: six member keys and the four values, distinct."""
    rows = natural_rows(batch)
    for spec in TRANSACTION_LOOKUPS:
        rows = lookup(rows, dims[spec.name], spec)
    return rows.select(*FACT_KEYS, *FACT_VALUES).distinct()


def _fact_order(columns: list[str]):
    return [F.col(c).asc_nulls_first() for c in columns]


def build_transaction_fact(batch: DataFrame, dims: dict[str, DataFrame], load_ts: str | dt.datetime) -> DataFrame:
    tuples = star_lookup(batch, dims).withColumn(STAMP, timestamp_literal(load_ts))
    keyed = assign_keys(tuples, TRANSACTION_KEY, _fact_order(FACT_KEYS + FACT_VALUES))
    return keyed.select(*TRANSACTION_COLUMNS)


def reduce_transaction_source(tuples: DataFrame) -> DataFrame:
    """One source tuple per six member keys: greatest total_paid (NULL lowest), then quantity, order_id, discount."""
    best = F.max(F.struct("total_paid", "quantity", "order_id", "discount")).alias("_best")
    return (tuples.groupBy(*FACT_KEYS).agg(best)
                  .select(*FACT_KEYS, *[F.col("_best").getField(c).alias(c) for c in FACT_VALUES]))


def merge_transaction_fact(fact: DataFrame, batch: DataFrame, dims: dict[str, DataFrame],
                           load_ts: str | dt.datetime) -> DataFrame:
    """Upsert a batch on the six member keys; matched rows take the batch's values and stamp."""
    source = reduce_transaction_source(star_lookup(batch, dims))
    return upsert(fact, source, TRANSACTION_KEY, FACT_KEYS, FACT_VALUES, load_ts).select(*TRANSACTION_COLUMNS)


def touched_values(source: DataFrame, column: str | Column) -> list:
    """Distinct values of a column of which there are few, such as the partition number."""
    return [r[0] for r in source.select(column).distinct().collect()]


def in_values(column: str, values: list):
    """TRUE for rows whose column holds one of ``values``; a None in the list matches NULL."""
    known = [v for v in values if v is not None]
    cond = F.col(column).isin(known) if known else F.lit(False)
    return cond | F.col(column).isNull() if None in values else cond


def merge_transaction_partitions(fact_with_partitions: DataFrame, partition: str, touched: list, source: DataFrame,
                                 load_ts: str | dt.datetime, start: int) -> DataFrame:
    """The merged rows of just the partitions ``touched``, those that the source has rows of.

    ``fact_with_partitions`` carries the partition folder column, so the filter
    on it prunes the scan to the touched folders. A source tuple can only
    match target rows with the same event key, which live in those folders.
    """
    part = fact_with_partitions.filter(in_values(partition, touched)).select(*TRANSACTION_COLUMNS)
    return upsert(part, source, TRANSACTION_KEY, FACT_KEYS, FACT_VALUES, load_ts, start=start).select(
        *TRANSACTION_COLUMNS)


def period_tuples(batch: DataFrame, dim: DataFrame, spec: PeriodFactSpec) -> DataFrame:
    rows = batch.select("order_date", fill_default("discount", NO_DISCOUNT).alias("discount"),
                        "total_paid", "quantity")
    return lookup(rows, dim, spec.dimension).select(spec.foreign_key, *PERIOD_VALUES).distinct()


def period_totals(transactions: DataFrame, dim_date: DataFrame, dim: DataFrame, spec: PeriodFactSpec) -> DataFrame:
    """Summed revenue and tickets per period member and discount, from the transaction fact.

    Unlike the distinct tuples, equal tickets add up here. Sums are exact
    (decimal) and NULLs are ignored.
    """
    per_date = transactions.groupBy("date_id", "discount").agg(
        F.sum(F.col("total_paid").cast("decimal(18,2)")).alias("total_paid"),
        F.sum(F.col("quantity").cast("bigint")).alias("quantity"))
    dated = per_date.join(dim_date.select("date_id", "order_date"), "date_id", "left").drop("date_id")
    located = lookup(dated, dim, spec.dimension)
    return located.groupBy(spec.foreign_key, "discount").agg(
        F.sum("total_paid").cast("double").alias("total_paid"), F.sum("quantity").cast("bigint").alias("quantity"))


def build_period_fact(batch: DataFrame, dim: DataFrame, spec: PeriodFactSpec, load_ts: str | dt.datetime,
                      totals: DataFrame | None = None) -> DataFrame:
    """Distinct (member, discount, price, quantity) tuples of a batch, or, given ``totals``, those sums."""
    tuples = totals if totals is not None else period_tuples(batch, dim, spec)
    tuples = tuples.withColumn(STAMP, timestamp_literal(load_ts))
    keyed = assign_keys(tuples, spec.key, _fact_order([spec.foreign_key, *PERIOD_VALUES]))
    return keyed.select(*spec.columns)


def merge_period_fact(fact: DataFrame, batch: DataFrame, dim: DataFrame, spec: PeriodFactSpec,
                      load_ts: str | dt.datetime, match_stamp: bool = False) -> DataFrame:
    """Match on every value column but not the stamp: matches are re-stamped, the rest inserted.

    With ``match_stamp`` the stamp is part of the match; a new load's stamp
    never equals an old one, so every source tuple is inserted again.
    """
    source = period_tuples(batch, dim, spec)
    if match_stamp:
        source = source.withColumn(STAMP, timestamp_literal(load_ts))
        return upsert(fact, source, spec.key, [spec.foreign_key, *PERIOD_VALUES, STAMP], [], load_ts).select(
            *spec.columns)
    return upsert(fact, source, spec.key, [spec.foreign_key, *PERIOD_VALUES], [], load_ts).select(*spec.columns)


def show_transaction_fact(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The transaction fact with every member shown through its natural key."""
    out = fact
    for spec in TRANSACTION_LOOKUPS:
        members = dims[spec.name].select(F.col(spec.key).alias("_sk"), F.col(spec.natural).alias("_nat"))
        out = out.join(members, out[spec.key] == members["_sk"], "left").drop("_sk", spec.key) \
                 .withColumnRenamed("_nat", spec.natural)
    return out.select(*TRANSACTION_VIEW)


def show_period_fact(fact: DataFrame, dim: DataFrame, spec: PeriodFactSpec) -> DataFrame:
    members = dim.select(F.col(spec.foreign_key).alias("_sk"), "order_date")
    out = fact.join(members, fact[spec.foreign_key] == members["_sk"], "left")
    return out.select(spec.key, "order_date", *PERIOD_VALUES, STAMP)


# What decides between fact rows of one ticket, after their stamp: the greatest values stay.
RESTATED_ORDER = ["total_paid", "quantity", "event_number", "order_id", "order_date", "ticket_type", "affiliate", "discount",
                  "order_location"]


def outdated_rows(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows that a later row of the same ticket replaces: all but its latest one.

    A merge matches on all six members, so a ticket restated with another affiliate or type leaves its old row
    behind. Of rows equal in every value the first stays. Rows without a ticket number, or with 0, are no ticket's.
    Only tickets with several rows are looked up.
    """
    tickets = dims["dim_attendee"].filter("attendee_number != 0").select("attendee_id")
    repeated = fact.groupBy("attendee_id").count().filter("count > 1").join(tickets, "attendee_id", "left_semi")
    rows = fact.join(repeated, "attendee_id", "left_semi")
    latest = show_transaction_fact(rows, dims).groupBy("attendee_number").agg(
        F.max(F.struct(STAMP, *RESTATED_ORDER, (-F.col(TRANSACTION_KEY)).alias("_first"))).alias("_best"))
    return rows.join(latest.select((-F.col("_best._first")).alias(TRANSACTION_KEY)), TRANSACTION_KEY, "left_anti").select(
        *TRANSACTION_COLUMNS)
