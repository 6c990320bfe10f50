"""CSV exports: parsing exported lines, ingesting files once, landing and publishing CSV folders.

Exported CSV files reach the warehouse as lines (file name, line number,
text). Parsing uses Spark's own CSV parser (``from_csv``) on each line, so it
runs inside the JVM on every executor; values are then typed by position with
``try_cast`` so a bad value becomes NULL instead of failing the load.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import location_label
from ..schema import RAW_COLUMNS, RAW_FIELDS

TIMESTAMP_FORMATS = ("yyyy-MM-dd'T'HH:mm:ss'Z'", "yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd HH:mm:ss")
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
_FIELDS = [f"_f{i}" for i in range(len(RAW_FIELDS))]
_TEXT_SCHEMA = ", ".join(f"{f} STRING" for f in _FIELDS)
# A quoted piece; a field with doubled quotes inside is several such pieces in a row.
_QUOTED = r'"[^"]*"'


def field_count(text: str | Column) -> Column:
    """Number of comma-separated fields, commas inside quoted fields not counted."""
    t = F.col(text) if isinstance(text, str) else text
    return F.size(F.split(F.regexp_replace(t, _QUOTED, ""), ",", -1))


def _typed(raw: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return raw
    value = F.trim(raw)
    if isinstance(dtype, T.TimestampType):
        return F.coalesce(*[F.try_to_timestamp(value, F.lit(fmt)) for fmt in TIMESTAMP_FORMATS])
    return value.try_cast(dtype)


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Data lines of exported CSV files as typed rows, bound to the 32 raw columns by position.

    Header lines (line 1) and empty lines are skipped; a trailing carriage
    return is not data; an empty field is NULL. The result keeps file_name,
    line_no and the field count of each line.
    """
    text = F.regexp_replace(F.col("line"), "\r$", "")
    data = (lines.filter(F.col("line_no") > 1)
                 .withColumn("_text", text)
                 .filter(F.col("_text") != ""))
    parsed = data.withColumn("_p", F.from_csv(F.col("_text"), _TEXT_SCHEMA, CSV_OPTIONS))
    fields = []
    for i, (name, dtype) in enumerate(RAW_FIELDS):
        raw = F.col("_p").getField(_FIELDS[i])
        raw = F.when(raw != "", raw)
        fields.append(_typed(raw, dtype).alias(name))
    return parsed.select(*fields, "file_name", F.col("line_no").cast("int").alias("line_no"),
                         field_count("_text").alias("field_count"), "line")


def read_export_typed(lines: DataFrame) -> DataFrame:
    """Every data line typed by the declared schema, with file_name and line_no."""
    return parse_export_lines(lines).select(*RAW_COLUMNS, "file_name", "line_no")


def land_export_files(lines: DataFrame, landing: str) -> str:
    """Write the lines back out as text files, one folder per exported file, lines in order."""
    (lines.repartition("file_name")
          .sortWithinPartitions("file_name", "line_no")
          .select("file_name", "line")
          .write.mode("overwrite").partitionBy("file_name").text(landing))
    return landing


INGEST_LOG_SCHEMA = "file_name string"


def ingest_export_files(spark: SparkSession, lines: DataFrame, table_path: str, quarantine_path: str,
                        log_path: str) -> DataFrame:
    """Parse files not yet ingested, quarantine malformed lines, and add the good ones to a bronze table.

    Both tables are partitioned by file and written with dynamic partition
    overwrite, so a file ingested again after a failure replaces its own rows
    and nothing doubles. A file is recorded in the ingest log only after its
    rows are stored; later runs skip logged files.
    """
    try:
        done = spark.read.parquet(log_path).select("file_name").distinct()
    except AnalysisException:
        done = spark.createDataFrame([], INGEST_LOG_SCHEMA)
    fresh = lines.join(done, "file_name", "left_anti")
    parsed = parse_export_lines(fresh)
    good = parsed.filter(F.col("field_count") == len(RAW_FIELDS))
    bad = parsed.filter(F.col("field_count") != len(RAW_FIELDS)).select("file_name", "line_no", "field_count", "line")
    writer_opts = {"partitionOverwriteMode": "dynamic"}
    (bad.write.mode("overwrite").options(**writer_opts).partitionBy("file_name").parquet(quarantine_path))
    (good.select(*RAW_COLUMNS, location_label().alias("order_location"), "file_name", "line_no")
         .write.mode("overwrite").options(**writer_opts).partitionBy("file_name").parquet(table_path))
    fresh.select("file_name").distinct().write.mode("append").parquet(log_path)
    stored = spark.read.parquet(table_path)
    return stored.select(*RAW_COLUMNS, "order_location", "file_name", "line_no")


def export_csv(table: DataFrame, folder: str) -> None:
    """Write a table as comma-separated text with a header, replacing an earlier export."""
    (table.write.mode("overwrite").option("header", True).option("quote", '"').option("escape", '"')
          .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(folder))


def read_exported_csv(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    return (spark.read.schema(schema).option("header", True).option("quote", '"').option("escape", '"')
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(folder))
