"""Dense, repeatable surrogate keys and running totals at any size.

A global ``row_number()`` puts every row into one task, and
``monotonically_increasing_id()`` alone depends on how the data happens to be
partitioned. Both operators here use the same plan instead:

1. range-partition the rows on a unique total order and sort each partition;
2. stamp each row with its position (partition index in the upper bits, index
   within the partition in the lower bits) and write the result once to the
   checkpoint folder, because range bounds are sampled and could change if the
   plan were evaluated again;
3. read back the per-partition row counts (one small row per partition) and
   turn them into offsets, so a row's rank is its partition's offset plus its
   index within the partition.

No step gathers rows into one task or onto the driver; only one number per
partition travels to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_path

_POS = "_pos"
_PART = "_part"
_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write a result once to the checkpoint folder and read it back, cutting its lineage."""
    path = scratch_path(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _sort_columns(order: Sequence[str | Column]) -> list[Column]:
    out = []
    for o in order:
        out.append(F.col(o).asc_nulls_first() if isinstance(o, str) else o)
    return out


def _ordered_positions(df: DataFrame, order: Sequence[str | Column], label: str) -> DataFrame:
    sort = _sort_columns(order)
    ranged = (df.repartitionByRange(*sort)
                .sortWithinPartitions(*sort)
                .withColumn(_POS, F.monotonically_increasing_id()))
    stored = materialise(ranged, label)
    return (stored
            .withColumn(_PART, F.shiftright(F.col(_POS), _LOCAL_BITS))
            .withColumn(_POS, F.col(_POS).bitwiseAND(F.lit(_LOCAL_MASK))))


def _offsets(totals: dict[int, int]) -> Column:
    """An array literal whose element p+1 is the sum of totals of partitions before p."""
    size = max(totals) + 1
    acc, out = 0, []
    for p in range(size):
        out.append(acc)
        acc += totals.get(p, 0)
    return F.array(*[F.lit(v).cast("bigint") for v in out])


def assign_keys(df: DataFrame, key: str, order: Sequence[str | Column], start: int = 1) -> DataFrame:
    """Number the rows start, start+1, ... following ``order``, which must be a total order.

    The numbering is dense and does not depend on the partitioning or on how
    often the result is read. The key becomes the first column.
    """
    positioned = _ordered_positions(df, order, f"keys-{key}")
    counts = {r[0]: r[1] for r in positioned.groupBy(_PART).count().collect()}
    columns = [c for c in df.columns if c != key]
    if not counts:
        return positioned.select(F.lit(None).cast("bigint").alias(key), *columns)
    offset = F.element_at(_offsets(counts), (F.col(_PART) + 1).cast("int"))
    keyed = (F.lit(start).cast("bigint") + offset + F.col(_POS)).alias(key)
    return positioned.select(keyed, *columns)


def running_total(df: DataFrame, order: Sequence[str | Column], value: str, out: str,
                  key: str | None = None, start: int = 1) -> DataFrame:
    """Add a cumulative sum of ``value`` along ``order`` (a total order), and optionally a dense key.

    Each partition of the range-partitioned data computes its own running sum;
    the sums of earlier partitions are added as an offset, so no step puts all
    rows into a single task. NULL values add nothing.
    """
    positioned = _ordered_positions(df, order, f"running-{out}")
    stats = positioned.groupBy(_PART).agg(F.count("*").alias("n"),
                                          F.coalesce(F.sum(value), F.lit(0)).alias("s")).collect()
    columns = [c for c in df.columns if c != key]
    if not stats:
        extra = [F.lit(None).cast("bigint").alias(key)] if key else []
        return positioned.select(*extra, *columns, F.lit(None).cast("bigint").alias(out))
    sum_offset = F.element_at(_offsets({r[0]: int(r[2]) for r in stats}), (F.col(_PART) + 1).cast("int"))
    within = Window.partitionBy(_PART).orderBy(_POS).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = (sum_offset + F.coalesce(F.sum(F.col(value)).over(within), F.lit(0))).cast("bigint").alias(out)
    extra = []
    if key:
        count_offset = F.element_at(_offsets({r[0]: r[1] for r in stats}), (F.col(_PART) + 1).cast("int"))
        extra = [(F.lit(start).cast("bigint") + count_offset + F.col(_POS)).alias(key)]
    return positioned.select(*extra, *columns, running)
