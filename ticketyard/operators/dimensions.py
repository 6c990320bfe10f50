"""The eight dimensions of the star, described by one spec each.

An initial load is a merge into an empty dimension, so both paths share one
definition of a member:

* entity dimensions keep one member per natural key; when rows of a key
  disagree, the member takes the attribute tuple that sorts first, NULL last;
* calendar dimensions have one member per distinct order timestamp, with
  attributes computed from it in UTC;
* the affiliate dimension reads a NULL code as ``No Affiliate`` and always has
  that member.

Merges only add members whose natural key is new (NULL equals NULL); existing
members keep their key, attributes and stamp. New members are numbered after
the current largest key in natural-key order, NULL first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import calendar_columns, fill_default, nulls_last_key, unpack_nulls_last
from ..schema import NO_AFFILIATE
from .keys import assign_keys

STAMP = "last_updated_on"


def timestamp_literal(ts: str | dt.datetime) -> Column:
    """A UTC instant as a TIMESTAMP literal, whatever the session zone."""
    if isinstance(ts, dt.datetime):
        if ts.tzinfo is None:
            ts = ts.replace(tzinfo=dt.timezone.utc)
        ts = ts.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return F.lit(ts).cast("timestamp")


@dataclass(frozen=True)
class DimensionSpec:
    name: str
    key: str
    natural: str
    natural_expr: Callable[[], Column]
    attributes: tuple[str, ...] = ()
    # attributes read from batch rows (entity members), else computed from the natural key
    from_rows: bool = True
    defaults: tuple = field(default=())

    @property
    def columns(self) -> list[str]:
        return [self.key, self.natural, *self.attributes, STAMP]


DIM_AFFILIATE = DimensionSpec("dim_affiliate", "affiliate_id", "affiliate",
                              lambda: fill_default("affiliate", NO_AFFILIATE),
                              defaults=(NO_AFFILIATE,))
DIM_TICKET_TYPE = DimensionSpec("dim_ticket_type", "ticket_type_id", "ticket_type", lambda: F.col("ticket_type"))
DIM_EVENT = DimensionSpec("dim_event", "event_id", "event_number", lambda: F.col("event_id"),
                          ("event_date",))
DIM_ORDER_LOCATION = DimensionSpec("dim_order_location", "order_location_id", "order_location",
                                   lambda: F.col("order_location"),
                                   ("order_city", "order_state", "order_country"))
DIM_ATTENDEE = DimensionSpec("dim_attendee", "attendee_id", "attendee_number", lambda: F.col("attendee_id"),
                             ("email", "home_address_1", "home_address_2", "home_city", "home_state",
                              "home_country", "zip"))
DIM_DATE = DimensionSpec("dim_date", "date_id", "order_date", lambda: F.col("order_date"),
                         ("shortdate", "day", "day_name", "month", "month_name", "week_of_month", "year",
                          "week_of_year", "quarter_number", "is_weekend"), from_rows=False)
DIM_MONTH = DimensionSpec("dim_month", "month_id", "order_date", lambda: F.col("order_date"),
                          ("month", "month_name", "week_of_month", "year", "quarter_number"), from_rows=False)
DIM_WEEK = DimensionSpec("dim_week", "week_id", "order_date", lambda: F.col("order_date"),
                         ("week_of_month", "year", "quarter_number"), from_rows=False)

DIMENSIONS: dict[str, DimensionSpec] = {s.name: s for s in (
    DIM_AFFILIATE, DIM_TICKET_TYPE, DIM_EVENT, DIM_ORDER_LOCATION, DIM_ATTENDEE, DIM_DATE, DIM_MONTH, DIM_WEEK)}


def natural_keys(batch: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Distinct natural keys of a batch (plus the spec's default members)."""
    keys = batch.select(spec.natural_expr().alias(spec.natural))
    if spec.defaults:
        spark = batch.sparkSession
        extra = spark.createDataFrame([(d,) for d in spec.defaults], keys.schema)
        keys = keys.unionByName(extra)
    return keys.distinct()


def candidate_members(batch: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One member per natural key of the batch, with its attributes, without key or stamp."""
    if not spec.attributes:
        return natural_keys(batch, spec)
    if not spec.from_rows:
        keys = batch.select(spec.natural_expr().alias(spec.natural)).distinct()
        attrs = calendar_columns(F.col(spec.natural))
        return keys.select(spec.natural, *[attrs[a].alias(a) for a in spec.attributes])
    rows = batch.select(spec.natural_expr().alias(spec.natural), *spec.attributes)
    chosen = rows.groupBy(spec.natural).agg(F.min(nulls_last_key(*spec.attributes)).alias("_m"))
    members = chosen.select(spec.natural, *unpack_nulls_last("_m", list(spec.attributes)))
    if spec.defaults:
        spark = batch.sparkSession
        extra = spark.createDataFrame([(d,) for d in spec.defaults], [spec.natural])
        missing = extra.join(members, extra[spec.natural].eqNullSafe(members[spec.natural]), "left_anti")
        members = members.unionByName(missing, allowMissingColumns=True)
    return members


def unseen(candidates: DataFrame, existing: DataFrame | None, spec: DimensionSpec) -> DataFrame:
    """Candidates whose natural key the dimension lacks; NULL equals NULL."""
    if existing is None:
        return candidates
    have = existing.select(F.col(spec.natural).alias("_have"))
    return candidates.join(have, candidates[spec.natural].eqNullSafe(have["_have"]), "left_anti")


def max_key(existing: DataFrame | None, key: str) -> int:
    if existing is None:
        return 0
    value = existing.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def new_members(batch: DataFrame, existing: DataFrame | None, spec: DimensionSpec,
                load_ts: str | dt.datetime, keys_only: bool = False) -> DataFrame:
    """Keyed, stamped members for the natural keys of ``batch`` that ``existing`` lacks.

    With ``keys_only`` a new member gets its key, natural key and stamp but no
    attributes (they stay NULL), for callers that fill attributes elsewhere.
    """
    candidates = candidate_members(batch, spec)
    if keys_only:
        candidates = candidates.select(spec.natural, *[F.lit(None).cast(candidates.schema[a].dataType).alias(a)
                                                       for a in spec.attributes])
    fresh = unseen(candidates, existing, spec).withColumn(STAMP, timestamp_literal(load_ts))
    start = max_key(existing, spec.key) + 1
    keyed = assign_keys(fresh, spec.key, [F.col(spec.natural).asc_nulls_first()], start=start)
    return keyed.select(*spec.columns)


def build_dimension(batch: DataFrame, spec: DimensionSpec, load_ts: str | dt.datetime) -> DataFrame:
    """A dimension built from one batch: every member new, keys 1..n in natural-key order."""
    return new_members(batch, None, spec, load_ts)


def merge_dimension(existing: DataFrame, batch: DataFrame, spec: DimensionSpec,
                    load_ts: str | dt.datetime, keys_only: bool = False) -> DataFrame:
    """The whole merged dimension: existing members unchanged, unseen keys added."""
    return existing.select(*spec.columns).unionByName(new_members(batch, existing, spec, load_ts, keys_only))
