"""Bronze, clean rows and silver batches.

Bronze is the raw export plus the derived order location, never edited.
Clean rows drop sales without a location and rows with a masked e-mail; the
dropped rows go to a quarantine with their reason. Silver keeps 21 columns and
is cut into a small first batch and the remainder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_masked, location_label
from ..schema import BRONZE_COLUMNS, RAW_COLUMNS, SILVER_COLUMNS

NO_LOCATION = "no_location"
MASKED_EMAIL = "masked_email"


def to_bronze(raw: DataFrame) -> DataFrame:
    """The 32 raw columns unchanged, plus order_location."""
    return raw.select(*RAW_COLUMNS, location_label().alias("order_location"))


def rejection_reason() -> F.Column:
    """Why a bronze row is not clean, or NULL when it is."""
    return (F.when(F.col("order_location").isNull(), F.lit(NO_LOCATION))
             .when(is_masked("email"), F.lit(MASKED_EMAIL)))


def clean_rows(bronze: DataFrame) -> DataFrame:
    """Rows with a location and an unmasked e-mail; a NULL e-mail stays."""
    return bronze.filter(F.col("order_location").isNotNull() & ~is_masked("email")).select(*BRONZE_COLUMNS)


def quarantined_rows(bronze: DataFrame) -> DataFrame:
    """Rows that cleaning deletes, with the reason."""
    return (bronze.withColumn("reason", rejection_reason())
                  .filter(F.col("reason").isNotNull())
                  .select(*BRONZE_COLUMNS, "reason"))


def project_silver(df: DataFrame) -> DataFrame:
    """The 21 silver columns in their fixed order."""
    return df.select(*SILVER_COLUMNS)


def silver_order() -> list[F.Column]:
    """Ticket number first, then every other silver column, ascending with NULLs first."""
    return [F.col(c).asc_nulls_first() for c in SILVER_COLUMNS]


def split_batches(silver: DataFrame, n: int = 100) -> tuple[DataFrame, DataFrame]:
    """The first ``n`` silver rows in silver order, and every other row.

    The first batch is a top-n (each partition keeps at most n rows before the
    merge). The remainder is every row beyond the last one of that batch, found
    by comparison, so silver itself is not shuffled. Copies of that last row
    which the first batch had no room for are counted and added, so no row is
    lost or doubled.
    """
    first = silver.orderBy(*silver_order()).limit(n)
    if n == 0:
        return first, silver
    row = F.struct(*SILVER_COLUMNS)  # structs compare column by column, NULL first
    last = first.groupBy(row.alias("_last")).agg(F.count("*").alias("_taken")).orderBy(F.desc("_last")).limit(1)
    placed = silver.select(row.alias("_row")).join(F.broadcast(last), F.col("_row") >= F.col("_last"))
    beyond = placed.filter(F.col("_row") > F.col("_last")).select("_row.*")
    copies = (placed.filter(F.col("_row") == F.col("_last")).groupBy("_row", "_taken").agg(F.count("*").alias("_all"))
              .filter(F.col("_all") > F.col("_taken"))
              .select("_row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_all") - F.col("_taken")))).select("_row.*"))
    return first, beyond.unionByName(copies)


def tag_batches(first: DataFrame, rest: DataFrame) -> DataFrame:
    return (first.select(F.lit(1).alias("batch"), *SILVER_COLUMNS)
            .unionByName(rest.select(F.lit(2).alias("batch"), *SILVER_COLUMNS)))
