"""Data-quality probes, profiles and publication checks.

Every report is one aggregate over its input (a single scan), turned into rows
afterwards; row-level findings are produced by a projection and an explode,
without a shuffle. Checks on table layout read only schemas.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import MONEY, is_masked, money, text_form
from ..schema import RAW_COLUMNS, SILVER_SCHEMA, sql_type_name

EARLIEST = "1000-01-01T00:00:00Z"
LATEST = "9999-12-31T00:00:00Z"
# Longest valid decimal text of each id.
ID_LENGTH = {"event_id": 11, "order_id": 9, "attendee_id": 10}


def valid_timestamp(c: str) -> Column:
    """True for a timestamp inside the accepted range; NULL and out-of-range values are not valid."""
    lo, hi = F.lit(EARLIEST).cast("timestamp"), F.lit(LATEST).cast("timestamp")
    return F.coalesce(F.col(c).between(lo, hi), F.lit(False))


# Predicates of the key-quality rules; each is TRUE exactly on violating rows.

def null_rule(c: str) -> Column:
    return F.col(c).isNull()


def zero_rule(c: str) -> Column:
    """The value is 0; text is read as a number first, and unreadable text is no violation."""
    value = F.col(c)
    return (value.try_cast("double") == 0) if c == "order_location" else (value == 0)


def range_rule(c: str, lo: str = EARLIEST, hi: str = LATEST) -> Column:
    """A timestamp outside [lo, hi]; NULL is not a violation."""
    return (F.col(c) < F.lit(lo).cast("timestamp")) | (F.col(c) > F.lit(hi).cast("timestamp"))


def padding_rule(c: str) -> Column:
    """The value's text form starts or ends with a space."""
    text = text_form(c)
    return text.startswith(" ") | text.endswith(" ")


def length_rule(c: str, max_len: int) -> Column:
    """The value's decimal text is longer than ``max_len`` characters."""
    return F.length(text_form(c)) > max_len


def probe_null(df: DataFrame, c: str) -> DataFrame:
    return df.filter(null_rule(c))


def probe_zero(df: DataFrame, c: str) -> DataFrame:
    return df.filter(zero_rule(c))


def probe_range(df: DataFrame, c: str, lo: str = EARLIEST, hi: str = LATEST) -> DataFrame:
    return df.filter(range_rule(c, lo, hi))


def probe_padding(df: DataFrame, c: str) -> DataFrame:
    return df.filter(padding_rule(c))


def probe_length(df: DataFrame, c: str, max_len: int) -> DataFrame:
    return df.filter(length_rule(c, max_len))


def key_rules() -> list[tuple[str, str, Column]]:
    """The 19 key-quality rules over the six future key columns: (column, rule, violated?)."""
    rules: list[tuple[str, str, Column]] = []
    for c in ("order_date", "event_date"):
        rules += [(c, "null", null_rule(c)), (c, "range", range_rule(c))]
    for c, n in ID_LENGTH.items():
        rules += [(c, "null", null_rule(c)), (c, "zero", zero_rule(c)), (c, "padding", padding_rule(c)),
                  (c, "length", length_rule(c, n))]
    rules += [("order_location", "null", null_rule("order_location")),
              ("order_location", "zero", zero_rule("order_location")),
              ("order_location", "padding", padding_rule("order_location"))]
    return rules


def profile_keys(bronze: DataFrame) -> DataFrame:
    """Violations per rule, every rule listed; one scan."""
    rules = key_rules()
    counts = bronze.agg(*[F.count_if(pred).alias(f"r{i}") for i, (_, _, pred) in enumerate(rules)])
    structs = [F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"),
                        F.col(f"r{i}").cast("bigint").alias("violations")) for i, (c, r, _) in enumerate(rules)]
    return counts.select(F.inline(F.array(*structs)))


def key_violations(bronze: DataFrame) -> DataFrame:
    """One row per (input row, broken rule), with the row's key columns."""
    rules = key_rules()
    tagged = F.array(*[F.when(pred, F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule")))
                       for c, r, pred in rules])
    keys = ["event_id", "order_id", "attendee_id", "order_date", "event_date", "order_location"]
    return (bronze.select(F.explode(F.filter(tagged, lambda x: x.isNotNull())).alias("_v"), *keys)
                  .select("_v.column_name", "_v.rule", *keys))


def column_agreement(clean: DataFrame, pairs: Sequence[tuple[str, str]] = (("email", "buyer_email"),
                                                                          ("zip", "home_zip"))) -> DataFrame:
    """How often each pair of redundant columns agrees, counted over rows where both are present."""
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs += [F.count(a).alias(f"l{i}"), F.count(b).alias(f"r{i}"), F.count_if(both).alias(f"b{i}"),
                 F.count_if(both & (F.col(a) == F.col(b))).alias(f"e{i}")]
    counts = clean.agg(*aggs)
    structs = []
    for i, (a, b) in enumerate(pairs):
        both_n, equal_n = F.col(f"b{i}"), F.col(f"e{i}")
        pct = F.when(both_n > 0, F.round(equal_n.cast("decimal(38,0)") * 100 / both_n, 2).cast("double"))
        structs.append(F.struct(F.lit(a).alias("left_column"), F.lit(b).alias("right_column"),
                                F.col(f"l{i}").cast("bigint").alias("left_present"),
                                F.col(f"r{i}").cast("bigint").alias("right_present"),
                                both_n.cast("bigint").alias("both_present"), equal_n.cast("bigint").alias("equal"),
                                pct.alias("match_pct")))
    return counts.select(F.inline(F.array(*structs)))


def cleaning_summary(bronze: DataFrame, table_name: str) -> DataFrame:
    """Rows removed by each cleaning step and what remains, in one scan of a bronze table."""
    no_loc = F.col("order_location").isNull()
    masked = ~no_loc & is_masked("email")
    clean = ~no_loc & ~masked
    return bronze.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("raw_rows"),
        F.count_if(no_loc).alias("no_location"),
        F.count_if(masked).alias("masked_email"),
        F.count_if(clean).alias("clean_rows"),
        F.count_if(clean & F.col("email").isNull()).alias("clean_null_email"),
        F.coalesce(F.sum(F.when(clean, F.col("quantity").cast("bigint"))), F.lit(0)).cast("bigint").alias("tickets"),
        F.sum(F.when(clean, money("total_paid"))).cast("double").alias("revenue"),
    )


def column_null_profile(raw: DataFrame, table_name: str, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Present values, NULLs and exact distinct values of every column.

    Each row is unpivoted into (column, value) pairs and grouped on them with a
    partial aggregate, so a frequent value is combined before the shuffle; a
    second, smaller aggregate counts values per column.
    """
    pairs = F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"),
                               F.col(c).cast("string").alias("value")) for i, c in enumerate(columns)])
    values = raw.select(F.inline(pairs)).groupBy("pos", "column_name", "value").agg(F.count("*").alias("n"))
    present = F.col("value").isNotNull()
    return (values.groupBy("pos", "column_name")
                  .agg(F.coalesce(F.sum(F.when(present, F.col("n"))), F.lit(0)).cast("bigint").alias("non_null"),
                       F.coalesce(F.sum(F.when(~present, F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
                       F.count_if(present).cast("bigint").alias("distinct_values"))
                  .select(F.lit(table_name).alias("table_name"), "column_name", "non_null", "nulls",
                          "distinct_values"))


def duplicate_tickets(first: DataFrame, second: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Ticket numbers on two or more rows, with their split over the exports and distinct variants.

    Rows are first grouped by their full content (NULL equal to NULL), which
    collapses exact repeats map-side; a hot ticket number then reaches the
    second aggregate as a handful of variant rows.
    """
    both = (first.select(*columns, F.lit(1).alias("_first"), F.lit(0).alias("_second"))
            .unionByName(second.select(*columns, F.lit(0).alias("_first"), F.lit(1).alias("_second")))
            .filter(F.col("attendee_id").isNotNull()))
    variants = both.groupBy(*columns).agg(F.count("*").alias("n"), F.sum("_first").alias("f"),
                                          F.sum("_second").alias("s"))
    per_ticket = variants.groupBy("attendee_id").agg(
        F.sum("n").cast("bigint").alias("rows"), F.sum("f").cast("bigint").alias("in_first"),
        F.sum("s").cast("bigint").alias("in_second"), F.count("*").cast("bigint").alias("variants"))
    return per_ticket.filter(F.col("rows") >= 2)


SCHEMA_REPORT = T.StructType([
    T.StructField("position", T.IntegerType()), T.StructField("expected_name", T.StringType()),
    T.StructField("expected_type", T.StringType()), T.StructField("actual_name", T.StringType()),
    T.StructField("actual_type", T.StringType()), T.StructField("matches", T.BooleanType())])


def check_schema(spark: SparkSession, table: DataFrame, expected: T.StructType = SILVER_SCHEMA) -> DataFrame:
    """Position by position: declared name and type against the table's; names compare case-insensitively."""
    actual = table.schema.fields
    rows = []
    for i, f in enumerate(expected.fields):
        a = actual[i] if i < len(actual) else None
        a_name = a.name if a else None
        a_type = sql_type_name(a.dataType) if a else None
        e_type = sql_type_name(f.dataType)
        ok = a is not None and a_name.lower() == f.name.lower() and a_type == e_type
        rows.append((i + 1, f.name, e_type, a_name, a_type, ok))
    return spark.createDataFrame(rows, SCHEMA_REPORT)


def check_row_bound(df: DataFrame, max_rows: int) -> bool:
    """The table holds at least one row and at most ``max_rows`` rows."""
    rows = df.limit(max_rows + 1).count()
    return 0 < rows <= max_rows


def check_not_null(df: DataFrame, columns: Sequence[str]) -> dict[str, bool]:
    """Per listed column: present in the table and free of NULLs (a missing column fails)."""
    counts = null_counts(df, columns)
    return {c: c in counts and counts[c] == 0 for c in columns}


def null_counts(table: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """NULL count of each listed column that exists, in one scan."""
    present = [c for c in columns if c in table.columns]
    if not present:
        return {}
    row = table.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(present)]).first()
    return {c: int(row[f"_n{i}"]) for i, c in enumerate(present)}


def revenue_totals(df: DataFrame, layer: str, tickets: bool = True) -> DataFrame:
    """Exact revenue (2 decimals) and tickets of one layer."""
    return df.agg(F.lit(layer).alias("layer"),
                  F.sum(F.col("total_paid").cast(MONEY)).cast("double").alias("revenue"),
                  (F.coalesce(F.sum(F.col("quantity").cast("bigint")), F.lit(0)) if tickets
                   else F.lit(None)).cast("bigint").alias("tickets"))


def orphan_keys(fact: DataFrame, dims: dict[str, DataFrame], lookups: Sequence[tuple[str, str]]) -> DataFrame:
    """Per dimension: fact rows whose key is NULL or matches no member."""
    out = fact
    flags = []
    for i, (dim_name, key) in enumerate(lookups):
        members = dims[dim_name].select(F.col(key).alias(f"_k{i}")).distinct().withColumn(f"_hit{i}", F.lit(True))
        out = out.join(members, out[key] == members[f"_k{i}"], "left").drop(f"_k{i}")
        flags.append(F.count_if(F.col(f"_hit{i}").isNull()).alias(f"o{i}"))
    counts = out.agg(F.count("*").alias("_rows"), *flags)
    structs = [F.struct(F.lit(d).alias("dimension"), F.col(f"o{i}").cast("bigint").alias("orphan_rows"),
                        F.col("_rows").cast("bigint").alias("fact_rows")) for i, (d, _) in enumerate(lookups)]
    return counts.select(F.inline(F.array(*structs)))


def quarantine_summary(quarantine: DataFrame, table_name: str) -> DataFrame:
    """Rows, tickets and revenue removed by cleaning, per reason."""
    return quarantine.groupBy("reason").agg(
        F.count("*").alias("rows"),
        F.coalesce(F.sum(F.col("quantity").cast("bigint")), F.lit(0)).cast("bigint").alias("tickets"),
        F.sum(money("total_paid")).cast("double").alias("revenue")).select(
        F.lit(table_name).alias("table_name"), "reason", "rows", "tickets", "revenue")


def attribute_conflicts(batch: DataFrame, name: str, natural: str, natural_expr: Column,
                        attributes: Sequence[str]) -> DataFrame:
    """Natural keys whose rows carry more than one attribute tuple (NULL equal to NULL), with the count."""
    tuples = batch.select(natural_expr.alias(natural), *attributes).distinct()
    per_key = tuples.groupBy(natural).agg(F.count("*").alias("variants")).filter(F.col("variants") > 1)
    return per_key.select(F.lit(name).alias("dimension"), F.col(natural).cast("string").alias("natural_key"),
                          "variants")
