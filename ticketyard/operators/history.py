"""Every state a ticket has had, with the loads that began and ended it, and reports on the latest states."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import MONEY, money
from ..schema import NO_AFFILIATE

# What makes up a ticket's state, in the order in which rival states of one load are compared: the greatest counts.
STATE = ["total_paid", "quantity", "event_id", "order_id", "order_date", "ticket_type", "affiliate", "discount"]
HISTORY = ["attendee_id", "version", "from_load", "to_load", "is_current", "event_id", "order_id", "order_date",
           "ticket_type", "affiliate", "discount", "total_paid", "quantity"]


def ticket_states(rows: DataFrame) -> DataFrame:
    """One state per ticket of a load; rows without a ticket number have none. NULL is the lowest value."""
    known = rows.filter(F.col("attendee_id").isNotNull() & (F.col("attendee_id") != 0))
    return known.groupBy("attendee_id").agg(F.max(F.struct(*STATE)).alias("_s")).select("attendee_id", "_s.*")


def record_load(history: DataFrame | None, states: DataFrame, load: int) -> DataFrame:
    """The history after a load: changed tickets get a new current version, the others stay as they are."""
    begun = [F.lit(load).alias("from_load"), F.lit(None).cast("int").alias("to_load"), F.lit(True).alias("is_current")]
    if history is None:
        return states.select("*", F.lit(1).alias("version"), *begun).select(*HISTORY)
    current = history.filter("is_current").select(F.col("attendee_id").alias("_ticket"), F.col("version").alias("_before"),
                                                  F.struct(*STATE).alias("_state"))
    fresh = (states.join(current, F.col("attendee_id") == F.col("_ticket"), "left")
             .filter(~F.struct(*STATE).eqNullSafe(F.col("_state")))
             .select("attendee_id", *STATE, (F.coalesce("_before", F.lit(0)) + 1).alias("version"), *begun))
    replaced = fresh.select(F.col("attendee_id").alias("_ticket"))
    ends = F.col("is_current") & F.col("_ticket").isNotNull()
    kept = history.join(replaced, F.col("attendee_id") == F.col("_ticket"), "left").withColumns({
        "to_load": F.when(ends, F.lit(load)).otherwise(F.col("to_load")), "is_current": F.col("is_current") & ~ends})
    return kept.select(*HISTORY).unionByName(fresh.select(*HISTORY))


def types_bought_together(history: DataFrame) -> DataFrame:
    """Pairs of ticket types held by one order, with how much more often than by chance they meet.

    Orders count by the types they hold, so an order of many equal tickets makes no more pairs than one of each.
    """
    held = (history.filter("is_current AND order_id IS NOT NULL AND order_id != 0 AND ticket_type IS NOT NULL")
            .select("order_id", "ticket_type").distinct())
    per_type = held.groupBy("ticket_type").agg(F.count("*").alias("orders"))
    orders = held.agg(F.count_distinct("order_id").alias("n"))
    a, b = (held.select("order_id", F.col("ticket_type").alias(f"type_{side}")) for side in "ab")
    pairs = a.join(b, "order_id").filter("type_a < type_b").groupBy("type_a", "type_b").agg(
        F.count("*").alias("orders_both"))
    for side in "ab":
        pairs = pairs.join(per_type.select(F.col("ticket_type").alias(f"type_{side}"),
                                           F.col("orders").alias(f"orders_{side}")), f"type_{side}")
    lift = F.col("orders_both") * F.col("n") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.crossJoin(F.broadcast(orders)).select(  # one row
        "type_a", "type_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))


def revenue_change(history: DataFrame, load: int) -> DataFrame:
    """Per event, how a load changed revenue: new sales, refunds and other corrections, which add up to the change.

    A refund is a ticket that stayed on its event and whose price went to 0. NULL prices count as 0. A ticket
    moved to another event is a loss there and a gain here, both among the other changes.
    """
    state = F.struct("event_id", F.coalesce(money("total_paid"), F.lit(0).cast(MONEY)).alias("paid"))
    before = (F.col("from_load") < load) & (F.coalesce("to_load", F.lit(load)) >= load)
    after = (F.col("from_load") <= load) & (F.coalesce("to_load", F.lit(load + 1)) > load)
    tickets = history.filter(F.col("from_load") <= load).groupBy("attendee_id").agg(
        F.max(F.when(before, state)).alias("old"), F.max(F.when(after, state)).alias("new"))
    refunded = (F.col("old.event_id").eqNullSafe(F.col("new.event_id")) & (F.col("old.paid") != 0)
                & (F.col("new.paid") == 0) & F.col("old").isNotNull())
    nothing = F.lit(0).cast(MONEY)

    def share(side: str, opening, closing, fresh, refund):
        return F.when(F.col(side).isNotNull(), F.struct(
            F.col(f"{side}.event_id").alias("event_id"), opening.alias("opening"), closing.alias("closing"),
            fresh.alias("new_sales"), F.coalesce(refund, F.lit(False)).alias("refunded")))
    shares = tickets.select(F.explode(F.array(
        share("old", F.col("old.paid"), nothing, nothing, refunded),
        share("new", nothing, F.col("new.paid"), F.when(F.col("old").isNull(), F.col("new.paid")).otherwise(nothing),
              F.lit(False)))).alias("_s")).filter("_s IS NOT NULL").select("_s.*")
    sums = shares.groupBy("event_id").agg(
        *[F.sum(c).alias(c) for c in ("opening", "closing", "new_sales")], F.count_if("refunded").alias("refunded_tickets"),
        F.coalesce(-F.sum(F.when(F.col("refunded"), F.col("opening"))), nothing).alias("refunds"))
    other = F.col("closing") - F.col("opening") - F.col("new_sales") - F.col("refunds")
    return sums.select("event_id", F.col("opening").cast("double"), F.col("new_sales").cast("double"), "refunded_tickets",
                       F.col("refunds").cast("double"), other.cast("double").alias("other_changes"),
                       F.col("closing").cast("double"))


def buyers_by_first_affiliate(history: DataFrame, rows: DataFrame) -> DataFrame:
    """Buyers per affiliate of their first order, with what they spent on it and on all their orders.

    ``rows`` are the clean rows, which name the buyer of each order. Orders without a time come last, ties go to
    the smaller order number. Of several affiliates or buyers of one order the smallest by code point counts.
    """
    numbered = F.col("order_id").isNotNull() & (F.col("order_id") != 0)
    orders = history.filter(F.col("is_current") & numbered).groupBy("order_id").agg(
        F.coalesce(F.min("affiliate"), F.lit(NO_AFFILIATE)).alias("affiliate"), F.min("order_date").alias("at"),
        F.coalesce(F.sum(money("total_paid")), F.lit(0)).alias("revenue"))
    buyers = rows.filter(numbered).groupBy("order_id").agg(F.min(F.lower(F.trim("buyer_email"))).alias("buyer"))
    first = F.min(F.struct(F.col("at").isNull().alias("timeless"), "at", "order_id", "affiliate", "revenue"))
    per_buyer = orders.join(buyers, "order_id").filter("buyer IS NOT NULL").groupBy("buyer").agg(
        first.alias("first"), F.count("*").alias("orders"), F.sum("revenue").alias("revenue"))
    return per_buyer.groupBy(F.col("first.affiliate").alias("affiliate")).agg(
        F.count("*").alias("buyers"), F.count_if(F.col("orders") >= 2).alias("repeat_buyers"),
        F.sum("first.revenue").cast("double").alias("first_revenue"), F.sum("revenue").cast("double").alias("all_revenue"))
