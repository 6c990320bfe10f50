"""Reading the box-office exports.

Exports arrive either as Parquet tables (``<data_dir>/<name>.parquet``) or as
CSV files. Both are bound to the declared 32-column schema by position, so a
renamed or swapped header never moves a value into another column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import RAW_FIELDS, RAW_SCHEMA

FIRST_EXPORT = "ticket_rows"
LATER_EXPORT = "ticket_rows_next"
CSV_LINES = "ticket_csv_lines"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def bind_by_position(df: DataFrame, fields=RAW_FIELDS) -> DataFrame:
    """Rename and cast the first len(fields) columns to the declared layout, in order."""
    if len(df.columns) < len(fields):
        raise ValueError(f"export has {len(df.columns)} columns, {len(fields)} declared")
    src = df.columns[: len(fields)]
    return df.select(*[F.col(f"`{c}`").cast(t).alias(n) for c, (n, t) in zip(src, fields)])


def read_export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw ticket export with the declared 32 columns, bound by position."""
    return bind_by_position(spark.read.parquet(table_path(data_dir, name)))


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """CSV files with a header, typed by the declared schema; columns bind by position."""
    return (spark.read.schema(schema)
            .option("header", True)
            .option("quote", '"').option("escape", '"')
            .option("mode", "PERMISSIVE")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[XXX]")
            .csv(path))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV files with a header, each column's type inferred from the data (an extra pass)."""
    return (spark.read
            .option("header", True)
            .option("inferSchema", True)
            .option("quote", '"').option("escape", '"')
            .csv(path))
