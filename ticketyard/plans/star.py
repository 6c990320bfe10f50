"""Loads of the star schema: the initial load, the incremental merge and the gold layer.

Dimensions are written before the facts that read them; independent tables
of one phase load as concurrent Spark jobs. Every written table is read back
from storage before the next phase uses it, so later plans start from stored
rows instead of re-deriving them.
Every table records the loads it has absorbed, so a stopped load can be rerun
and finishes only what is left, and a finished one can be rolled back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import facts as fx
from ..operators import gold as gx
from ..operators.dimensions import DIMENSIONS, build_dimension, max_key, new_members
from ..operators.keys import materialise
from ..sources.warehouse import Warehouse, partition_column, partition_number

FACTS = {"fact_order_transaction": None, "fact_monthly_sales": fx.FACT_MONTHLY,
         "fact_weekly_sales": fx.FACT_WEEKLY}
# Each dimension comes before the facts that read it.
STAR_ORDER = ["dim_affiliate", "dim_ticket_type", "dim_event", "dim_order_location", "dim_attendee", "dim_date",
              "fact_order_transaction", "dim_month", "fact_monthly_sales", "dim_week", "fact_weekly_sales"]
GOLD_ORDER = ["sales_by_affiliate", "sales_by_location", "sales_over_time"]

COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])
GOLD_REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType()),
    T.StructField("null_cells", T.LongType()), T.StructField("passed", T.BooleanType())])


class QualityCheckFailed(RuntimeError):
    """A publication check failed; the report was written before this was raised."""


def _build_one(name: str, batch: DataFrame, tables: dict[str, DataFrame], load_ts) -> DataFrame:
    if name in DIMENSIONS:
        return build_dimension(batch, DIMENSIONS[name], load_ts)
    if name == "fact_order_transaction":
        return fx.build_transaction_fact(batch, tables, load_ts)
    spec = FACTS[name]
    return fx.build_period_fact(batch, tables[spec.dimension.name], spec, load_ts)


def in_parallel(work: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
    """Run independent table loads as concurrent Spark jobs; their tasks share the cluster."""
    if len(work) <= 1:
        return {name: fn() for name, fn in work.items()}
    with ThreadPoolExecutor(max_workers=min(len(work), 8)) as pool:
        futures = {name: pool.submit(fn) for name, fn in work.items()}
        return {name: f.result() for name, f in futures.items()}


def phases(names: list[str]) -> list[list[str]]:
    """The tables split into dimensions, then facts, keeping their order."""
    return [[n for n in names if n in DIMENSIONS], [n for n in names if n in FACTS]]


INITIAL_LOAD = "initial"


def initial_load(wh: Warehouse, batch: DataFrame, load_ts: str | dt.datetime) -> dict[str, DataFrame]:
    """Build and write every star table from the first batch; one stamp for the whole load.

    The dimensions are independent of each other and load concurrently; the
    facts start once every dimension is written.
    """
    tables: dict[str, DataFrame] = {}
    for group in phases(STAR_ORDER):
        tables.update(in_parallel({
            name: (lambda n=name: wh.overwrite(n, _build_one(n, batch, tables, load_ts), [INITIAL_LOAD]))
            for name in group}))
    return tables


def read_star(wh: Warehouse) -> dict[str, DataFrame]:
    return {name: wh.read(name) for name in STAR_ORDER}


def merge_one(wh: Warehouse, name: str, batch: DataFrame, tables: dict[str, DataFrame], load_ts,
              load: str | None = None) -> DataFrame:
    """Merge a batch into one star table and return the table as stored."""
    if name in DIMENSIONS:
        # insert-only: appending the unseen members is safe to repeat
        return wh.append(name, new_members(batch, tables[name], DIMENSIONS[name], load_ts), load)
    if name == "fact_order_transaction":
        return merge_fact_partitions(wh, batch, tables, load_ts, load=load)
    spec = FACTS[name]
    return wh.merge(name, fx.merge_period_fact(tables[name], batch, tables[spec.dimension.name], spec, load_ts), load)


def merge_fact_partitions(wh: Warehouse, batch: DataFrame, tables: dict[str, DataFrame], load_ts,
                          source: DataFrame | None = None, load: str | None = None) -> DataFrame:
    """Upsert a batch into the transaction fact, rewriting only the partitions of the events it touches."""
    name = "fact_order_transaction"
    if source is None:
        source = fx.reduce_transaction_source(fx.star_lookup(batch, tables))
    source = materialise(source, "merge-source")  # read for the touched partitions, the updates and the new rows
    start = max_key(tables[name], fx.TRANSACTION_KEY) + 1
    column = wh.partitioned[name]
    merged = fx.merge_transaction_partitions(wh.read_with_partitions(name), partition_column(column),
                                             fx.touched_values(source, partition_number(column)), source, load_ts, start)
    return wh.overwrite_partitions(name, merged, load)


def incremental_load(wh: Warehouse, batch: DataFrame, load_ts: str | dt.datetime, batch_id: str,
                     stop_after: int | None = None) -> dict[str, DataFrame]:
    """Merge a batch into every star table, skipping tables that have absorbed it.

    ``stop_after`` ends the load after that many tables have been merged in
    this call, as an interrupted run would; calling again finishes the rest.
    """
    done = wh.tables_loaded(batch_id, STAR_ORDER)
    tables = read_star(wh)
    pending = [name for name in STAR_ORDER if name not in done]
    if stop_after is not None:
        pending = pending[:stop_after]

    for group in phases(pending):
        tables.update(in_parallel({name: (lambda n=name: merge_one(wh, n, batch, tables, load_ts, batch_id))
                                   for name in group}))
    return tables


def settle_tickets(wh: Warehouse, batch_id: str) -> dict[str, DataFrame]:
    """Take outdated rows of restated tickets out of the transaction fact after a batch was merged.

    They are kept in ``outdated_tickets``. Both steps are on record, so a stopped run goes on where it was.
    """
    name, load = "fact_order_transaction", f"settled {batch_id}"
    tables = read_star(wh)
    if not wh.tables_loaded(load, ["outdated_tickets"]):
        wh.append("outdated_tickets", fx.outdated_rows(tables[name], tables), load)
    if not wh.tables_loaded(load, [name]):
        outdated = wh.read("outdated_tickets")
        column = wh.partitioned[name]
        touched = fx.touched_values(outdated, partition_number(column))
        part = wh.read_with_partitions(name).filter(fx.in_values(partition_column(column), touched))
        kept = part.join(outdated, fx.TRANSACTION_KEY, "left_anti").select(*fx.TRANSACTION_COLUMNS)
        tables[name] = wh.overwrite_partitions(name, kept, load, touched)
    return tables


def table_counts(spark, tables: dict[str, DataFrame], order: list[str]) -> DataFrame:
    """One row per table with its row count; the counts run as concurrent jobs."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        counts = dict(zip(order, pool.map(lambda name: int(tables[name].count()), order)))
    return spark.createDataFrame([(name, counts[name]) for name in order], COUNT_SCHEMA)


def build_gold(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    fact = tables["fact_order_transaction"]
    return {
        "sales_by_affiliate": gx.sales_by_affiliate(fact, tables["dim_affiliate"]),
        "sales_by_location": gx.sales_by_location(fact, tables["dim_order_location"]),
        "sales_over_time": gx.sales_over_time(fact, tables["dim_date"]),
    }


def gold_report(wh: Warehouse, names: list[str] = GOLD_ORDER) -> DataFrame:
    """Row count, NULL cells outside the generated key, and the publication verdict per gold table."""
    spark = wh.spark
    rows = []
    for name in names:
        expected = gx.GOLD_COLUMNS[name]
        if not wh.exists(name):
            rows.append((name, 0, 0, False))
            continue
        table = wh.read(name)
        non_key = [c for c in table.columns[1:]]
        measures = gx.GOLD_MEASURES[name]
        aggs = [F.count("*").alias("_rows")]
        aggs += [F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(non_key)]
        stats = table.agg(*aggs).first()
        nulls = {c: int(stats[f"_null_{i}"]) for i, c in enumerate(non_key)}
        measure_nulls = sum(nulls.get(m, 1) for m in measures)
        passed = table.columns == expected and stats["_rows"] > 0 and measure_nulls == 0
        rows.append((name, int(stats["_rows"]), sum(nulls.values()), bool(passed)))
    return spark.createDataFrame(rows, GOLD_REPORT_SCHEMA)


def publish_gold(wh: Warehouse, tables: dict[str, DataFrame], fail_on_error: bool = True) -> DataFrame:
    """Rewrite the gold tables, write the check report, then fail if a check failed."""
    in_parallel({name: (lambda n=name, df=df: wh.overwrite(n, df)) for name, df in build_gold(tables).items()})
    report = wh.overwrite("gold_checks", gold_report(wh))
    if fail_on_error:
        failed = [r["table_name"] for r in report.filter(~F.col("passed")).collect()]
        if failed:
            raise QualityCheckFailed(f"gold tables failed publication checks: {failed}")
    return report
