"""Sales reports over the merged transaction fact and over clean export rows.

Fact reports aggregate on the fact's surrogate keys (a partial aggregate
before the shuffle) and only then attach labels from the small dimensions, so
the fact-sized attendee dimension is never joined. Distinct counts are planned
by Spark as a two-level aggregate, so a hot event night or a box-office
e-mail that carries a large share of rows is combined before the final step.
Ranked reports apply their window to aggregated rows; cumulative ones run
their window within (group, day) and carry earlier days' totals, so a hot
group never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import MONEY, is_weekend, money, money_sum, row_digest, ticket_sum, week_of_month
from ..schema import NO_DISCOUNT, RAW_COLUMNS
from .ordered import running_sum_by, session_starts


def _members(dim: DataFrame, key: str, *columns: str) -> DataFrame:
    return dim.select(F.col(key).alias("_sk"), *columns)


def _label(aggregated: DataFrame, key: str, dim: DataFrame, *columns: str) -> DataFrame:
    """Attach member columns to rows already aggregated by a surrogate key."""
    members = _members(dim, key, *columns)
    return aggregated.join(members, aggregated[key] == members["_sk"], "left").drop("_sk")


def _with_order_dates(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Fact rows with their order timestamp, read from the date dimension (one lookup, no other join)."""
    return _label(fact, "date_id", dim_date, "order_date")


def _measures() -> list:
    return [ticket_sum("quantity").alias("tickets"), money_sum("total_paid").alias("revenue")]


def _known_members(dim: DataFrame, key: str, natural: str) -> F.Column:
    """The surrogate key column, NULL where it stands for the member whose natural key is NULL.

    At most one member has a NULL natural key; its key is read once (one value
    reaches the driver) so distinct counts of keys can skip it.
    """
    found = dim.filter(F.col(natural).isNull()).select(key).limit(1).collect()
    if not found:
        return F.col(key)
    return F.when(F.col(key) != F.lit(found[0][0]), F.col(key))


# Reports over the transaction fact aggregate on surrogate keys first and attach
# natural keys and attributes afterwards; a surrogate key stands for exactly one
# member, so counting distinct keys counts distinct members. The fact-sized
# attendee dimension is never joined.

def revenue_by_event_night(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    attendees = _known_members(dims["dim_attendee"], "attendee_id", "attendee_number")
    per_event = fact.groupBy("event_id").agg(
        *_measures(),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.count_distinct(attendees).cast("bigint").alias("attendees"))
    return _label(per_event, "event_id", dims["dim_event"], "event_number", "event_date").select(
        "event_number", "event_date", "tickets", "revenue", "orders", "attendees")


def tickets_by_ticket_type(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    per_type = fact.groupBy("ticket_type_id").agg(
        ticket_sum("quantity").alias("tickets"),
        F.round(F.sum(money("total_paid")), 2).alias("_revenue"))
    avg = F.when(F.col("tickets") != 0, F.round(F.col("_revenue") / F.col("tickets"), 2)).cast("double")
    named = _label(per_type, "ticket_type_id", dims["dim_ticket_type"], "ticket_type")
    return named.select("ticket_type", "tickets", F.col("_revenue").cast("double").alias("revenue"),
                        avg.alias("avg_price"))


def _per_moment(fact: DataFrame, dims: dict[str, DataFrame], *keys: str) -> DataFrame:
    """Rows, tickets and exact revenue per date member (and extra keys), with the member's timestamp."""
    partial = fact.groupBy("date_id", *keys).agg(
        F.count("*").alias("_rows"), F.sum(F.col("quantity").cast("bigint")).alias("_tickets"),
        F.sum(money("total_paid")).alias("_revenue"))
    return _label(partial, "date_id", dims["dim_date"], "order_date")


def _rollup(per_moment: DataFrame, *groups) -> DataFrame:
    return per_moment.groupBy(*groups).agg(
        F.sum("_rows").cast("bigint").alias("fact_rows"),
        F.coalesce(F.sum("_tickets"), F.lit(0)).cast("bigint").alias("tickets"),
        F.round(F.sum("_revenue"), 2).cast("double").alias("revenue"))


def monthly_sales_totals(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    return _rollup(_per_moment(fact, dims), F.year("order_date").alias("year"), F.month("order_date").alias("month"))


def weekly_sales_totals(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    return _rollup(_per_moment(fact, dims), F.year("order_date").alias("year"), F.month("order_date").alias("month"),
                   week_of_month("order_date").alias("week_of_month"))


def weekend_weekday_sales(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    dated = _with_order_dates(fact, dims["dim_date"])
    return dated.groupBy(is_weekend("order_date").alias("is_weekend")).agg(
        F.count("*").alias("fact_rows"), F.count_distinct("order_id").cast("bigint").alias("orders"), *_measures())


def discount_code_usage(fact: DataFrame, dims: dict[str, DataFrame] | None = None) -> DataFrame:
    used = fact.filter(F.col("discount") != NO_DISCOUNT)
    return used.groupBy("discount").agg(
        F.count("*").alias("fact_rows"), F.count_distinct("order_id").cast("bigint").alias("orders"), *_measures())


def order_summary(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    events = _known_members(dims["dim_event"], "event_id", "event_number")
    dated = _with_order_dates(fact.filter(F.col("order_id").isNotNull()), dims["dim_date"])
    return dated.groupBy("order_id").agg(
        F.count("*").alias("fact_rows"), *_measures(),
        F.count_distinct(events).cast("bigint").alias("events"),
        F.min("order_date").alias("order_date"))


def purchase_lead_time(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Rows and tickets per event and whole days from order to event night; below 0 from the moment it has begun."""
    per_pair = fact.groupBy("event_id", "date_id").agg(
        F.count("*").alias("_rows"), F.sum(F.col("quantity").cast("bigint")).alias("_tickets"))
    dated = _label(_label(per_pair, "date_id", dims["dim_date"], "order_date"),
                   "event_id", dims["dim_event"], "event_number", "event_date")
    dated = dated.filter(F.col("order_date").isNotNull() & F.col("event_date").isNotNull())
    day = F.lit(86_400_000_000)
    apart = F.unix_micros("event_date") - F.unix_micros("order_date")
    lead = ((apart - F.pmod(apart, day)) / day).cast("int")
    return dated.groupBy("event_number", lead.alias("lead_days")).agg(
        F.sum("_rows").cast("bigint").alias("fact_rows"),
        F.coalesce(F.sum("_tickets"), F.lit(0)).cast("bigint").alias("tickets"))


def running_tickets_by_event(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Tickets per event and order timestamp, and the event's running total along order time."""
    per_pair = fact.groupBy("event_id", "date_id").agg(F.sum(F.col("quantity").cast("bigint")).alias("_tickets"))
    named = _label(_label(per_pair, "date_id", dims["dim_date"], "order_date"),
                   "event_id", dims["dim_event"], "event_number")
    per_moment = (named.filter(F.col("order_date").isNotNull())
                  .groupBy("event_number", "order_date")
                  .agg(F.coalesce(F.sum("_tickets"), F.lit(0)).cast("bigint").alias("tickets")))
    return running_sum_by(per_moment, ["event_number"], "order_date", "tickets", "cumulative").select(
        "event_number", "order_date", "tickets", "cumulative")


def top_ticket_types_per_event(fact: DataFrame, dims: dict[str, DataFrame], k: int = 3) -> DataFrame:
    per_pair = fact.groupBy("event_id", "ticket_type_id").agg(ticket_sum("quantity").alias("tickets"))
    named = _label(_label(per_pair, "ticket_type_id", dims["dim_ticket_type"], "ticket_type"),
                   "event_id", dims["dim_event"], "event_number")
    ranked = Window.partitionBy("event_number").orderBy(F.col("tickets").desc(),
                                                        F.col("ticket_type").asc_nulls_first())
    return (named.withColumn("rank", F.row_number().over(ranked).cast("int"))
                 .filter(F.col("rank") <= k)
                 .select("event_number", "rank", "ticket_type", "tickets"))


def buyer(c: str = "buyer_email") -> F.Column:
    """A purchaser: the buyer e-mail trimmed and lower-cased."""
    return F.lower(F.trim(F.col(c)))


def survey_interest_counts(clean: DataFrame) -> DataFrame:
    """Orders and rows naming each attraction of the multi-choice survey answer."""
    choices = F.array_distinct(F.filter(F.transform(F.split("survey_excited_for", r"\|"), lambda x: F.trim(x)),
                                        lambda x: x != ""))
    named = clean.select("order_id", F.explode(choices).alias("choice"))
    return named.groupBy("choice").agg(F.count_distinct("order_id").cast("bigint").alias("orders"),
                                       F.count("*").alias("rows"))


def survey_channel_counts(clean: DataFrame) -> DataFrame:
    return clean.groupBy("survey_heard_from").agg(
        F.count_distinct("order_id").cast("bigint").alias("orders"), F.count("*").alias("rows"),
        F.count_if(F.col("survey_attended_last_year") == "Yes").alias("yes_last_year"),
        F.count("survey_attended_last_year").alias("answered_last_year"))


def repeat_buyers(clean: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    distinct_rows = clean.select(*columns).distinct()
    per_buyer = distinct_rows.groupBy(buyer().alias("buyer")).agg(
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.count_distinct("event_id").cast("bigint").alias("events"),
        ticket_sum("quantity").alias("tickets"))
    return per_buyer.filter(F.col("orders") >= 2)


def restated_tickets(first_clean: DataFrame, second_clean: DataFrame,
                     columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Tickets whose later export holds a row the first export lacks, with each export's revenue.

    Both exports are reduced to distinct full rows in one aggregate (a row in
    both gets both flags), then grouped per ticket number; no join is needed.
    Digests stand for the rows, so that whole rows are not shuffled.
    """
    row = row_digest(columns, ["total_paid"]).alias("_row")
    flagged = (first_clean.select("attendee_id", "total_paid", row, F.lit(1).alias("_a"), F.lit(0).alias("_b"))
               .unionByName(second_clean.select("attendee_id", "total_paid", row, F.lit(0).alias("_a"), F.lit(1).alias("_b")))
               .filter(F.col("attendee_id").isNotNull())
               .groupBy("attendee_id", "_row").agg(F.max("total_paid").alias("total_paid"), F.max("_a").alias("_a"),
                                                   F.max("_b").alias("_b")))
    in_a, in_b = F.col("_a") == 1, F.col("_b") == 1
    per_ticket = flagged.groupBy("attendee_id").agg(
        F.count_if(in_a).cast("bigint").alias("first_rows"), F.count_if(in_b).cast("bigint").alias("second_rows"),
        F.count_if(in_b & ~in_a).alias("_new"),
        F.sum(F.when(in_a, F.col("total_paid").cast(MONEY))).cast("double").alias("first_paid"),
        F.sum(F.when(in_b, F.col("total_paid").cast(MONEY))).cast("double").alias("second_paid"))
    return (per_ticket.filter((F.col("first_rows") > 0) & (F.col("second_rows") > 0) & (F.col("_new") > 0))
                      .select("attendee_id", "first_rows", "second_rows", "first_paid", "second_paid"))


def buyer_sessions(rows: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each buyer: consecutive order times at most ``gap_minutes`` apart.

    Rows are first reduced to distinct (buyer, order time) moments; session
    starts are found day by day (see ``ordered.session_starts``), so a buyer
    with a very large share of rows never lands in a single task. Rows then
    join their session on (buyer, order time), which spreads a busy buyer over
    many keys.
    """
    moments = rows.groupBy("buyer", "order_date").agg(F.count("*").alias("_n"))
    marked = session_starts(moments, "buyer", "order_date", gap_minutes)
    located = rows.join(marked.select("buyer", "order_date", "session_start"), ["buyer", "order_date"])
    return located.groupBy("buyer", "session_start").agg(
        (F.max("order_date") + F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")).alias("session_end"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.count("*").alias("rows"))


def sales_per_location(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Fact rows, tickets and revenue per order location."""
    per_key = fact.groupBy("order_location_id").agg(
        F.count("*").alias("fact_rows"), F.coalesce(F.sum(F.col("quantity").cast("bigint")), F.lit(0)).alias("tickets"),
        F.coalesce(F.sum(F.col("total_paid").cast("decimal(18,2)")), F.lit(0)).cast("double").alias("revenue"))
    return per_key.join(dim_location.select("order_location_id", "order_location"), "order_location_id", "left").select(
        "order_location", "fact_rows", "tickets", "revenue")


def sales_cube(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Totals for every subset of event, ticket type and order location, down to the grand total.

    ``by_event``, ``by_type`` and ``by_location`` tell which columns a row is split by; the others are NULL in it.
    Fact rows are first added up per order, so only those sums are repeated for the eight subsets.
    """
    sides = {"by_event": ("event_id", "dim_event", "event_number"),
             "by_type": ("ticket_type_id", "dim_ticket_type", "ticket_type"),
             "by_location": ("order_location_id", "dim_order_location", "order_location")}
    keys = [key for key, _, _ in sides.values()]
    per_order = fact.groupBy(*keys, "order_id").agg(
        F.count("*").alias("fact_rows"), ticket_sum("quantity").alias("tickets"), F.sum(money("total_paid")).alias("revenue"))
    out = per_order.cube(*keys).agg(
        *[(F.grouping(key) == 0).alias(flag) for flag, (key, _, _) in sides.items()], F.sum("fact_rows").alias("fact_rows"),
        F.sum("tickets").alias("tickets"), F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"),
        F.count_distinct("order_id").alias("orders"))
    for key, dim, natural in sides.values():
        out = _label(out, key, dims[dim], natural)
    return out.select(*sides, *[natural for _, _, natural in sides.values()], "fact_rows", "tickets", "revenue", "orders")
