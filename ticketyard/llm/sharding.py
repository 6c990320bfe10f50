"""Packing documents into shards of nearly equal size, equal texts together.

Groups of equal texts are indivisible. They enter shards by best-fit
decreasing: the largest group first, each into the shard whose remaining
capacity is tightest. Groups of one size are interchangeable, so only the
number of groups per size reaches the driver, where whole runs of equal
groups are placed at once; sizes above ``EXACT_SIZES`` are rounded up by less
than 0.1 %, which bounds the number of different sizes however large the
corpus is.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.keys import materialise

SHARDS = 40
EXACT_SIZES = 1 << 11
ROW_BYTES = 16
SALTS = 64


def size_class(size: Column) -> Column:
    """The size itself if small, else rounded up to eleven significant bits."""
    step = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(size)) - 10, F.lit(0))).cast("long")
    return (F.ceil(size / step) * step).cast("long")


def best_fit(counts: list[tuple[int, int]], capacity: int, shards: int | None = None) -> list[tuple] | None:
    """Place groups, given as (size, number of groups) from the largest size down, into shards of one capacity.

    Returns (size, first group of that size, one past the last, shard), or
    None if more than ``shards`` would be needed. Open shards are kept in
    order of what still fits, and the tightest is found by bisection.
    """
    placed, free, opened = [], [], 0
    for size, number in counts:
        at = 0
        while at < number:
            tightest = bisect_left(free, (size, -1))
            if tightest < len(free):
                room, shard = free.pop(tightest)
            elif size > capacity or (shards is not None and opened == shards):
                return None
            else:
                room, shard, opened = capacity, opened, opened + 1
            taken = min(number - at, room // size)
            placed.append((size, at, at + taken, shard))
            insort(free, (room - taken * size, shard))
            at += taken
    return placed


def level_packing(counts: list[tuple[int, int]], shards: int) -> list[tuple]:
    """Best fit at the smallest capacity that needs no more than ``shards``.

    A group of more than an equal share has a shard to itself, and the others share the rest evenly.
    """
    counts, alone, left = sorted(counts, reverse=True), [], shards
    total = sum(s * n for s, n in counts)
    while counts and left > 1 and counts[0][0] * left > total:
        size, number = counts.pop(0)
        done = next((x[2] for x in reversed(alone) if x[0] == size), 0)
        left -= 1
        total -= size
        alone.append((size, done, done + 1, left))
        if number > 1:
            counts.insert(0, (size, number - 1))
    if not counts:
        return alone
    first = {size: end for size, _, end, _ in alone}
    low, high = max(counts[0][0], -(-total // left)), total
    while low < high:
        middle = (low + high) // 2
        if best_fit(counts, middle, left) is None:
            low = middle + 1
        else:
            high = middle
    return alone + [(s, a + first.get(s, 0), b + first.get(s, 0), shard) for s, a, b, shard in best_fit(counts, low, left)]


def numbered(rows: DataFrame, by: str, key: str, name: str) -> DataFrame:
    """Rows numbered from 0 without gaps within each value of ``by``; a frequent value is numbered in slices."""
    salted = rows.withColumn("_slice", F.pmod(F.xxhash64(key), F.lit(SALTS)))
    before = Window.partitionBy(by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = salted.groupBy(by, "_slice").agg(F.count("*").alias("_n")).select(
        F.col(by).alias("_by"), F.col("_slice").alias("_at"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    own = Window.partitionBy(by, "_slice").orderBy(key)
    return (salted.withColumn("_row", F.row_number().over(own) - 1)
            .join(starts, (F.col(by) == F.col("_by")) & (F.col("_slice") == F.col("_at")))
            .withColumn(name, (F.col("_start") + F.col("_row")).cast("long"))
            .drop("_slice", "_row", "_by", "_at", "_start"))


def assign_shards(documents: DataFrame, shards: int = SHARDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every document.

    The size is that of the text in UTF-8 plus ``ROW_BYTES``; a NULL text
    counts as empty. Slots number a shard's documents from 0.
    """
    spark = documents.sparkSession
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = materialise(documents.select(
        F.col(key).alias("doc_id"), (F.octet_length(whole) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.encode(whole, "UTF-8")).alias("text_crc32"), F.md5(F.encode(whole, "UTF-8")).alias("content")), "sizes")
    groups = rows.groupBy("content").agg(F.sum("size").alias("bytes")).select("content", size_class(F.col("bytes")).alias("class"))
    groups = materialise(groups, "groups")
    counts = [(r["class"], r["count"]) for r in groups.groupBy("class").count().collect()]
    runs = spark.createDataFrame(level_packing(counts, shards), "of long, begins long, ends long, shard int")
    placed = numbered(groups, "class", "content", "place").join(
        F.broadcast(runs), (F.col("class") == F.col("of")) & (F.col("place") >= F.col("begins")) & (F.col("place") < F.col("ends")))
    return numbered(rows.join(placed.select("content", "shard"), "content"), "shard", "doc_id", "slot").select(
        "doc_id", "size", "text_crc32", "shard", "slot")


def write_shards(documents: DataFrame, path: str, shards: int = SHARDS, key: str = "doc_id", text: str = "text") -> None:
    """Write the documents to one folder per shard."""
    placed = assign_shards(documents, shards, key, text).select(F.col("doc_id").alias("_id"), F.col("shard").alias("_shard"))
    (documents.join(placed, F.col(key) == F.col("_id")).drop("_id")
     .repartition("_shard", F.pmod(F.xxhash64(key), F.lit(8))).write.partitionBy("_shard").parquet(path))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, by nearly equal bytes."""
    placed = assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
