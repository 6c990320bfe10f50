"""Runnable jobs over a folder of exports: each takes (spark, data_dir) and returns a DataFrame.

These are the entry points a scheduler or a notebook calls. Each job builds
(or reuses) the warehouse layers it needs from the exports and returns its
result lazily; nothing is collected to the driver.
"""

from __future__ import annotations

import logging
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import approximate as ax
from ..operators import cleaning as cl
from ..operators import identity
from ..operators import facts as fx
from ..operators import gold as gx
from ..operators import history as hs
from ..operators import quality as qa
from ..operators import reports as rp
from ..functions.columns import repaired_location, timestamp_text
from ..operators.dimensions import DIMENSIONS, natural_keys, unseen
from ..operators.keys import assign_keys
from ..operators.privacy import pseudonymous
from ..schema import BRONZE_COLUMNS, SILVER_COLUMNS
from ..sources import csv_export as csvx
from ..sources.exports import CSV_LINES, FIRST_EXPORT, LATER_EXPORT, read_csv_inferred, table_path
from . import audit as ld
from . import star
from .layers import LOAD_TS, LOAD_TS2, WarehouseBuild

LOG = logging.getLogger(__name__)

# Parameters the chart queries use by default.
TOP_K = 10
AFFILIATE_SLICE = (1, 5)
LOCATION_SLICE = (1, 20)
CHOSEN_AFFILIATE_IDS = (1, 2, 3, 4, 5)
CHOSEN_LOCATION_IDS = (1, 2, 3, 4, 5, 6, 7, 8, 9, 10)


# -- raw to silver ---------------------------------------------------------------

def ingest_raw_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first export as bronze: raw columns unchanged plus the order location (full overwrite)."""
    return WarehouseBuild(spark, data_dir).layers("first")["bronze_first"].select(*BRONZE_COLUMNS)


def clean_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows of the first export; deleted rows are kept apart in a quarantine with their reason.

    The numbers of rows before and after are logged; stored tables know theirs without a scan.
    """
    layers = WarehouseBuild(spark, data_dir).layers("first")
    before, clean = layers["bronze_first"], layers["clean_first"]
    LOG.info("cleaning: %d rows before, %d after", before.count(), clean.count())
    return clean.select(*BRONZE_COLUMNS)


def split_silver_batches(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Silver rows cut into a first batch of ``n`` rows in silver order and the remainder."""
    build = WarehouseBuild(spark, data_dir)
    wh = build.warehouse("layers")
    first, rest = cl.split_batches(build.silver("first"), n)
    batch1 = wh.overwrite("silver_batch_1", first)
    batch2 = wh.overwrite("silver_batch_2", rest)
    for table in (batch1, batch2):
        if table.columns != SILVER_COLUMNS:
            raise ValueError(f"silver columns out of order: {table.columns}")
    return cl.tag_batches(batch1, batch2)


# -- initial star ----------------------------------------------------------------

def _initial(spark, data_dir):
    return WarehouseBuild(spark, data_dir).initial_star()


def _dimension(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return _initial(spark, data_dir)[name].select(*DIMENSIONS[name].columns)
    job.__name__ = name
    job.__doc__ = f"The {name} dimension built from the clean rows of the first export."
    return job


dim_affiliate = _dimension("dim_affiliate")
dim_ticket_type = _dimension("dim_ticket_type")
dim_event = _dimension("dim_event")
dim_order_location = _dimension("dim_order_location")
dim_attendee = _dimension("dim_attendee")
dim_date = _dimension("dim_date")
dim_month = _dimension("dim_month")
dim_week = _dimension("dim_week")


def fact_order_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction fact of the first export, shown through natural keys."""
    tables = _initial(spark, data_dir)
    return fx.show_transaction_fact(tables["fact_order_transaction"], tables)


def fact_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _initial(spark, data_dir)
    return fx.show_period_fact(tables["fact_monthly_sales"], tables["dim_month"], fx.FACT_MONTHLY)


def fact_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _initial(spark, data_dir)
    return fx.show_period_fact(tables["fact_weekly_sales"], tables["dim_week"], fx.FACT_WEEKLY)


def initial_star_load(spark: SparkSession, data_dir: str, load_ts: str = LOAD_TS) -> DataFrame:
    """Row count of every star table after the initial load, whose rows are stamped ``load_ts``."""
    return star.table_counts(spark, WarehouseBuild(spark, data_dir, load_ts=load_ts).initial_star(), star.STAR_ORDER)


# -- merged star -------------------------------------------------------------------

def _merged(spark, data_dir):
    return WarehouseBuild(spark, data_dir).merged_star()


def _merged_dimension(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return _merged(spark, data_dir)[name].select(*DIMENSIONS[name].columns)
    job.__name__ = f"merge_{name}"
    job.__doc__ = f"The {name} dimension after merging the later export: unseen members added."
    return job


merge_dim_affiliate = _merged_dimension("dim_affiliate")
merge_dim_ticket_type = _merged_dimension("dim_ticket_type")
merge_dim_event = _merged_dimension("dim_event")
merge_dim_order_location = _merged_dimension("dim_order_location")
merge_dim_attendee = _merged_dimension("dim_attendee")
merge_dim_date = _merged_dimension("dim_date")
merge_dim_month = _merged_dimension("dim_month")
merge_dim_week = _merged_dimension("dim_week")


def merge_fact_order_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _merged(spark, data_dir)
    return fx.show_transaction_fact(tables["fact_order_transaction"], tables)


def merge_fact_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _merged(spark, data_dir)
    return fx.show_period_fact(tables["fact_monthly_sales"], tables["dim_month"], fx.FACT_MONTHLY)


def merge_fact_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _merged(spark, data_dir)
    return fx.show_period_fact(tables["fact_weekly_sales"], tables["dim_week"], fx.FACT_WEEKLY)


def incremental_star_load(spark: SparkSession, data_dir: str, load_ts: str = LOAD_TS,
                          load_ts2: str = LOAD_TS2) -> DataFrame:
    """Row count of every star table after merging the later export, whose changes are stamped ``load_ts2``."""
    build = WarehouseBuild(spark, data_dir, load_ts=load_ts, load_ts2=load_ts2)
    return star.table_counts(spark, build.merged_star(), star.STAR_ORDER)


def roll_back_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the merge of the later export back, in a branch of the merged star, and rebuild gold from the result.

    Reports per table how many rows the merge had inserted and how many earlier rows it had stamped anew.
    """
    build = WarehouseBuild(spark, data_dir)
    build.merged_star()
    wh = build.warehouse("rolled_back")
    merged = {name: wh.branch(name, build.warehouse("merged")) for name in star.STAR_ORDER}
    restored = {name: wh.roll_back(name, "second") for name in star.STAR_ORDER}
    star.publish_gold(wh, restored, fail_on_error=False)
    return ld.change_counts(restored, merged, build.load_ts2).select(
        "table_name", F.col("inserted").alias("removed"), F.col("updated").alias("reverted"),
        F.col("before").alias("row_count"))


def recover_unlocated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge quarantined sales without a whole location into a branch of the star, and report sales per location.

    Per export, the recovered rows are stored, merged like any batch, and then
    leave the quarantine; rows with a masked e-mail stay there. Every step
    that has happened is on record, so a run that stopped half-way goes on
    where it was, and another one changes nothing.
    """
    build = WarehouseBuild(spark, data_dir)
    wh = build.warehouse("recovered")
    build.merged_star()
    for name in star.STAR_ORDER:
        if not wh.exists(name):
            wh.branch(name, build.warehouse("merged"))
    for which in ("first", "second"):
        quarantine, recovered = f"quarantine_{which}", f"recovered_{which}"
        if not wh.exists(quarantine):
            wh.overwrite(quarantine, build.quarantine(which))
        masked = F.coalesce(F.contains("email", F.lit("*")), F.lit(False))
        if not wh.exists(recovered):
            rows = wh.read(quarantine).filter((F.col("reason") == "no_location") & ~masked)
            wh.overwrite(recovered, rows.withColumn(
                "order_location", repaired_location("order_city", "order_state", "order_country")))
        star.incremental_load(wh, cl.project_silver(wh.read(recovered)), build.load_ts2, batch_id=recovered)
        if not wh.tables_loaded(recovered, [quarantine]):
            wh.merge(quarantine, wh.read(quarantine).filter((F.col("reason") != "no_location") | masked), recovered)
    return rp.sales_per_location(wh.read("fact_order_transaction"), wh.read("dim_order_location"))


def settle_restated_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction fact with one row per ticket, in a branch of the merged star whose gold tables follow from it."""
    build = WarehouseBuild(spark, data_dir)
    wh = build.warehouse("settled")
    build.merged_star()
    for name in star.STAR_ORDER:
        if not wh.exists(name):
            wh.branch(name, build.warehouse("merged"))
    tables = star.settle_tickets(wh, "second")
    star.publish_gold(wh, tables, fail_on_error=False)
    return fx.show_transaction_fact(tables["fact_order_transaction"], tables)


PSEUDONYM_SECRET = "TICKETYARD_PSEUDONYM_SECRET"


def publish_pseudonymous_tickets(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Clean tickets of both exports without personal data, stored apart from the warehouse's tables.

    The secret comes from the environment unless given. Without one, a random
    secret is used once, and the pseudonyms of two runs can't be compared.
    """
    key = (secret or os.environ.get(PSEUDONYM_SECRET) or secrets.token_hex(32)).encode()
    published = WarehouseBuild(spark, data_dir).warehouse("published")
    return published.overwrite("tickets", pseudonymous(_both_clean(spark, data_dir), key))


def table_row_bounds(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Whether each table of the refreshed warehouse, read by its name, holds no more rows than its source allows."""
    build = WarehouseBuild(spark, data_dir)
    wh = build.warehouse("rebuild")
    if _refreshed[-1:] != [wh.root]:
        rebuild(spark, data_dir, fail_on_error=False)
    first, rest = cl.split_batches(wh.read("silver_first"), n)
    wh.overwrite("silver_batch_1", first)
    wh.overwrite("silver_batch_2", rest)
    clean = {which: wh.read(f"clean_{which}").count() for which in ("first", "second")}
    bounds = {"silver_batch_1": n, "silver_batch_2": max(0, clean["first"] - n)}
    bounds |= dict.fromkeys([*star.FACTS, *star.GOLD_ORDER], sum(clean.values()))
    found = {name: spark.table(wh.qualified(name)).count() if spark.catalog.tableExists(wh.qualified(name)) else None
             for name in bounds}
    return spark.createDataFrame([(name, found[name], most, found[name] is not None and found[name] <= most)
                                  for name, most in bounds.items()],
                                 "table_name string, row_count bigint, max_rows bigint, passed boolean")


def load_audit(spark: SparkSession, data_dir: str, load_ts: str | None = None, load_ts2: str | None = None) -> DataFrame:
    """Rows the latest load inserted, updated and left alone in every star table, and the stamps found there.

    Both loads are run for it. A load without a given time is stamped with the time at which it begins.
    """
    build = WarehouseBuild(spark, data_dir, load_ts=load_ts or ld.now())
    before = build.initial_star()
    build.load_ts2 = load_ts2 or ld.now(after=build.load_ts)
    return ld.change_counts(before, build.merged_star(), build.load_ts2).select(
        "table_name", "inserted", "updated", "untouched", "first_stamp", "last_stamp")


def ticket_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state each ticket had over both exports; a load that is in the stored history is not applied again."""
    build = WarehouseBuild(spark, data_dir)
    wh = build.warehouse("history")
    build.both_layers()
    for number, which in enumerate(("first", "second"), 1):
        if not wh.tables_loaded(which, ["ticket_history"]):
            stored = wh.read("ticket_history") if wh.exists("ticket_history") else None
            wh.merge("ticket_history", hs.record_load(stored, hs.ticket_states(build.clean(which)), number), which)
    return wh.read("ticket_history")


def ticket_types_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket types bought in one order, by the latest state of every ticket."""
    return hs.types_bought_together(ticket_history(spark, data_dir))


def explain_revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event night, what the later export changed: new sales, refunds and other corrections."""
    return hs.revenue_change(ticket_history(spark, data_dir), 2)


def new_buyers_by_affiliate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which partners bring new buyers, and what those buyers spend over the whole season."""
    return hs.buyers_by_first_affiliate(ticket_history(spark, data_dir), _both_clean(spark, data_dir))


# -- gold ------------------------------------------------------------------------------

def _gold(spark, data_dir):
    return WarehouseBuild(spark, data_dir).gold()


def sales_by_affiliate(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gold(spark, data_dir)["sales_by_affiliate"]


def sales_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gold(spark, data_dir)["sales_by_location"]


def sales_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gold(spark, data_dir)["sales_over_time"]


def sales_over_time_by_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative tickets in the order in which date members were numbered, members of later loads last."""
    fact, dims = _star(spark, data_dir)
    return gx.sales_over_time(fact, dims["dim_date"], order_by="date_id")


def top_affiliates(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    return gx.top_affiliates(_gold(spark, data_dir)["sales_by_affiliate"], k)


def affiliate_names(spark: SparkSession, data_dir: str, ids=CHOSEN_AFFILIATE_IDS) -> DataFrame:
    tables = _merged(spark, data_dir)
    return gx.affiliate_names(tables["fact_order_transaction"], tables["dim_affiliate"], ids)


def affiliate_sales_slice(spark: SparkSession, data_dir: str, lo: int = AFFILIATE_SLICE[0],
                          hi: int = AFFILIATE_SLICE[1]) -> DataFrame:
    return gx.affiliate_sales_slice(_gold(spark, data_dir)["sales_by_affiliate"], lo, hi)


def location_sales_slice(spark: SparkSession, data_dir: str, lo: int = LOCATION_SLICE[0],
                         hi: int = LOCATION_SLICE[1]) -> DataFrame:
    return gx.location_sales_slice(_gold(spark, data_dir)["sales_by_location"], lo, hi)


def location_sales_named(spark: SparkSession, data_dir: str, ids=CHOSEN_LOCATION_IDS) -> DataFrame:
    tables = _merged(spark, data_dir)
    return gx.location_sales_named(_gold(spark, data_dir)["sales_by_location"], tables["dim_order_location"], ids)


def publish_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the gold tables over the merged star and return the publication report."""
    return WarehouseBuild(spark, data_dir).publish_gold()


# -- keys and new members --------------------------------------------------------------

def assign_surrogate_keys(spark: SparkSession, data_dir: str, start: int = 1) -> DataFrame:
    """Dense keys start, start+1, ... for every distinct ticket number of the clean first export, NULL first."""
    tickets = WarehouseBuild(spark, data_dir).clean("first").select("attendee_id").distinct()
    return assign_keys(tickets, "attendee_key", [F.col("attendee_id").asc_nulls_first()], start=start).select(
        "attendee_id", "attendee_key")


def new_member_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dimension, the natural keys of the later export that the first export's dimensions lack."""
    build = WarehouseBuild(spark, data_dir)
    first, second = build.silver("first"), build.silver("second")
    parts = []
    for name, spec in DIMENSIONS.items():
        have = natural_keys(first, spec)
        fresh = unseen(natural_keys(second, spec), have, spec)
        value = F.col(spec.natural)
        text = timestamp_text(value) if spec.natural == "order_date" else value.cast("string")
        parts.append(fresh.select(F.lit(name).alias("dimension"), text.alias("natural_key")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- whole-warehouse runs --------------------------------------------------------------------

# Warehouses that full refreshes have rebuilt in this process; the names of tables mean the last one.
_refreshed: list[str] = []


def rebuild(spark: SparkSession, data_dir: str, stage: str = "rebuild",
            fail_on_error: bool = True) -> dict[str, DataFrame]:
    """Full refresh from both exports to gold in its own warehouse; returns every table written."""
    build = WarehouseBuild(spark, data_dir)
    wh = build.warehouse(stage)
    tables: dict[str, DataFrame] = {}
    for layers in star.in_parallel({w: (lambda w=w: build.write_layers(wh, w)) for w in ("first", "second")}).values():
        tables.update(layers)
    tables["silver_batch_1"] = wh.overwrite("silver_batch_1", tables["silver_first"])
    tables["silver_batch_2"] = wh.overwrite("silver_batch_2", tables["silver_second"])
    star.initial_load(wh, tables["silver_batch_1"], build.load_ts)
    tables.update(star.incremental_load(wh, tables["silver_batch_2"], build.load_ts2, batch_id="second"))
    star.publish_gold(wh, tables, fail_on_error)
    tables.update({name: wh.read(name) for name in star.GOLD_ORDER})
    _refreshed.append(wh.root)
    return tables


REBUILD_TABLES = ["bronze_first", "bronze_second", "clean_first", "clean_second", *star.STAR_ORDER,
                  *star.GOLD_ORDER]


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of every table a full refresh writes (18 tables)."""
    return star.table_counts(spark, rebuild(spark, data_dir), REBUILD_TABLES)


def resume_incremental_load(spark: SparkSession, data_dir: str, stop_after: int = 5) -> DataFrame:
    """Stop a merge after ``stop_after`` tables, rerun it, and report the star's row counts."""
    build = WarehouseBuild(spark, data_dir)
    wh = build.warehouse("resume")
    star.initial_load(wh, build.silver("first"), build.load_ts)
    star.incremental_load(wh, build.silver("second"), build.load_ts2, batch_id="second", stop_after=stop_after)
    tables = star.incremental_load(wh, build.silver("second"), build.load_ts2, batch_id="second")
    return star.table_counts(spark, tables, star.STAR_ORDER)


# -- quality ----------------------------------------------------------------------------------

def profile_key_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of each of the 19 key-quality rules over the first export's bronze rows."""
    return qa.profile_keys(WarehouseBuild(spark, data_dir).layers("first")["bronze_first"])


def key_violation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze row breaking a key rule, once per rule broken."""
    return qa.key_violations(WarehouseBuild(spark, data_dir).layers("first")["bronze_first"])


def column_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.column_agreement(WarehouseBuild(spark, data_dir).clean("first"))


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    build = WarehouseBuild(spark, data_dir)
    return (qa.cleaning_summary(build.layers("first")["bronze_first"], FIRST_EXPORT)
            .unionByName(qa.cleaning_summary(build.layers("second")["bronze_second"], LATER_EXPORT)))


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    build = WarehouseBuild(spark, data_dir)
    return (qa.column_null_profile(build.raw("first"), FIRST_EXPORT)
            .unionByName(qa.column_null_profile(build.raw("second"), LATER_EXPORT)))


def duplicate_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    build = WarehouseBuild(spark, data_dir)
    return qa.duplicate_tickets(build.raw("first"), build.raw("second"))


def check_silver_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first silver batch's columns and types against the declared silver schema."""
    split_silver_batches(spark, data_dir)
    batch = WarehouseBuild(spark, data_dir).warehouse("layers").read("silver_batch_1")
    return qa.check_schema(spark, batch)


GATE_SCHEMA = "check_name string, target string, passed boolean"


def quality_gate(wh) -> list[tuple[str, str, bool]]:
    """Publication checks over the silver batches and gold tables of a warehouse; never raises."""
    tables = ["silver_batch_1", "silver_batch_2", *star.GOLD_ORDER]
    present = {t: wh.exists(t) for t in tables}
    rows = [("exists", t, present[t]) for t in tables]
    for t in ("silver_batch_1", "silver_batch_2"):
        rows.append(("columns", t, present[t] and wh.read(t).columns == SILVER_COLUMNS))
    for t in tables:
        rows.append(("nonempty", t, present[t] and wh.read(t).limit(1).count() > 0))
    for t, measures in gx.GOLD_MEASURES.items():
        clean = qa.check_not_null(wh.read(t), measures) if present[t] else {}
        for m in measures:
            rows.append(("not_null", f"{t}.{m}", clean.get(m, False)))
    return rows


def quality_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every publication check on the tables a full refresh writes.

    Runs the full refresh first unless this process already ran it for the same exports.
    """
    wh = WarehouseBuild(spark, data_dir).warehouse("rebuild")
    if wh.root not in _refreshed:
        rebuild(spark, data_dir, fail_on_error=False)
    return spark.createDataFrame(quality_gate(wh), GATE_SCHEMA)


def reconcile_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and tickets per layer, from clean rows to gold, to show where money is lost or gained."""
    build = WarehouseBuild(spark, data_dir)
    initial, merged, gold = build.initial_star(), build.merged_star(), build.gold()
    parts = [qa.revenue_totals(build.clean("first"), "clean_first"),
             qa.revenue_totals(build.clean("second"), "clean_second"),
             qa.revenue_totals(initial["fact_order_transaction"], "fact_initial"),
             qa.revenue_totals(merged["fact_order_transaction"], "fact_merged"),
             qa.revenue_totals(gold["sales_by_affiliate"].withColumnRenamed("total_sales", "total_paid"),
                               "gold_affiliate", tickets=False),
             qa.revenue_totals(gold["sales_by_location"].withColumnRenamed("total_sales", "quantity"),
                               "gold_location")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _merged(spark, data_dir)
    lookups = [("dim_event", "event_id"), ("dim_attendee", "attendee_id"), ("dim_affiliate", "affiliate_id"),
               ("dim_order_location", "order_location_id"), ("dim_ticket_type", "ticket_type_id"),
               ("dim_date", "date_id")]
    return qa.orphan_keys(tables["fact_order_transaction"], tables, lookups)


# -- sales reports -------------------------------------------------------------------------

def _star(spark, data_dir) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The merged transaction fact and its dimensions."""
    tables = _merged(spark, data_dir)
    return tables["fact_order_transaction"], tables


def _both_clean(spark, data_dir) -> DataFrame:
    build = WarehouseBuild(spark, data_dir)
    return build.clean("first").unionByName(build.clean("second"))


def revenue_by_event_night(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.revenue_by_event_night(*_star(spark, data_dir))


def tickets_by_ticket_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.tickets_by_ticket_type(*_star(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals and subtotals by event night, ticket type and order location, for dashboards."""
    return rp.sales_cube(*_star(spark, data_dir))


def monthly_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.monthly_sales_totals(*_star(spark, data_dir))


def weekly_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.weekly_sales_totals(*_star(spark, data_dir))


def weekend_weekday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.weekend_weekday_sales(*_star(spark, data_dir))


def discount_code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.discount_code_usage(*_star(spark, data_dir))


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.order_summary(*_star(spark, data_dir))


def purchase_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.purchase_lead_time(*_star(spark, data_dir))


def running_tickets_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.running_tickets_by_event(*_star(spark, data_dir))


def top_ticket_types_per_event(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return rp.top_ticket_types_per_event(*_star(spark, data_dir), k)


def survey_interest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.survey_interest_counts(_both_clean(spark, data_dir))


def survey_channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.survey_channel_counts(_both_clean(spark, data_dir))


def repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.repeat_buyers(_both_clean(spark, data_dir))


def restated_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    build = WarehouseBuild(spark, data_dir)
    return rp.restated_tickets(build.clean("first"), build.clean("second"))


# -- CSV exports -------------------------------------------------------------------------------

def _csv_lines(spark, data_dir) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, CSV_LINES))


def read_export_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported CSV lines typed by the declared 32-column schema, bound by position."""
    WarehouseBuild(spark, data_dir)
    return csvx.read_export_typed(_csv_lines(spark, data_dir))


def ingest_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest exported CSV files into a typed bronze table, each file once; malformed lines are quarantined."""
    wh = WarehouseBuild(spark, data_dir).state("ingest")
    return csvx.ingest_export_files(spark, _csv_lines(spark, data_dir), wh.path("bronze_export"),
                                    wh.path("export_quarantine"), wh.path("ingested_files"))


def read_export_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the exported files as CSV text and read them with a header, inferring column types."""
    wh = WarehouseBuild(spark, data_dir).warehouse("landing")
    landing = csvx.land_export_files(_csv_lines(spark, data_dir), wh.path("ticket_exports"))
    return read_csv_inferred(spark, landing)


EXPORT_SCHEMA = "table_name string, rows_written bigint, matches boolean"


def export_gold_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the gold tables as CSV folders with headers and check that each reads back unchanged."""
    build = WarehouseBuild(spark, data_dir)
    gold = build.gold()
    out_dir = (out_dir or build.warehouse("exports").root).rstrip("/")
    rows = []
    for name in star.GOLD_ORDER:
        folder = f"{out_dir}/{name}"
        csvx.export_csv(gold[name], folder)
        back = csvx.read_exported_csv(spark, folder, gold[name].schema)
        same = back.exceptAll(gold[name]).limit(1).count() == 0 and gold[name].exceptAll(back).limit(1).count() == 0
        rows.append((name, back.count(), same))
    return spark.createDataFrame(rows, EXPORT_SCHEMA)


# -- estimates, samples and links ------------------------------------------------------------

def approx_distinct_attendees(spark: SparkSession, data_dir: str) -> DataFrame:
    return ax.approx_distinct_attendees(_both_clean(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ax.approx_price_quantiles(_both_clean(spark, data_dir))


def approx_heavy_affiliates(spark: SparkSession, data_dir: str, share: float = 0.05) -> DataFrame:
    return ax.heavy_affiliates(_both_clean(spark, data_dir), share)


def stratified_order_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return ax.stratified_order_sample(_both_clean(spark, data_dir), fraction, seed)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ax.price_outliers(_both_clean(spark, data_dir))


def buyer_identity_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.identity_links(_both_clean(spark, data_dir))


# -- cleaning and member reports ---------------------------------------------------------------

def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each export lost in cleaning, per reason, with their tickets and revenue."""
    build = WarehouseBuild(spark, data_dir)
    build.both_layers()
    return (qa.quarantine_summary(build.layers("first")["quarantine_first"], FIRST_EXPORT)
            .unionByName(qa.quarantine_summary(build.layers("second")["quarantine_second"], LATER_EXPORT)))


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural keys of the first export whose rows disagree on member attributes; the member keeps one tuple."""
    silver = WarehouseBuild(spark, data_dir).silver("first")
    parts = [qa.attribute_conflicts(silver, spec.name, spec.natural, spec.natural_expr(), spec.attributes)
             for spec in DIMENSIONS.values() if spec.from_rows and spec.attributes]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def additive_period_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and tickets summed per month member and discount over the merged transaction fact.

    Unlike the monthly fact, which keeps distinct (member, discount, price, quantity) tuples, equal tickets
    add up here.
    """
    fact, dims = _star(spark, data_dir)
    totals = fx.period_totals(fact, dims["dim_date"], dims["dim_month"], fx.FACT_MONTHLY)
    members = dims["dim_month"].select(F.col("month_id").alias("_m"), "order_date")
    return totals.join(members, totals["month_id"] == members["_m"], "left").select(
        "order_date", "discount", "total_paid", "quantity")
