"""Mixing sources to target weights by iterative proportional fitting (raking).

Documents fall into cells, one per combination of source, language and topic.
Every cell gets a sampling probability such that the expected tokens of each
source, each language and each topic meet their targets together: the
probabilities are scaled to one marginal after the other until all fit. Only
token sums per cell are iterated over; texts are read once to sum them and
once to sample.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.keys import materialise

#: Exponent that tempers each marginal's shares of tokens: 1 keeps them, 0 makes them equal.
TEMPERED = {"source": 0.8, "lang": 0.8, "topic": 1.0}
KEPT_SHARE = 0.7
TOLERANCE = 0.001
MOST_ROUNDS = 200
BYTES_PER_TOKEN = 4


def token_estimate(text: str | Column) -> Column:
    """About how many tokens a text has, from its bytes; NULL has none."""
    return F.coalesce(F.ceil(F.octet_length(text) / BYTES_PER_TOKEN), F.lit(0)).cast("long")


def length_topic(text: str | Column) -> Column:
    """A stand-in for a topic where documents carry none: note, article or long read."""
    size = F.coalesce(F.length(text), F.lit(0))
    return F.when(size < 1000, "note").when(size < 5000, "article").otherwise("long read")


def tempered_targets(cells: DataFrame, exponents: Mapping[str, float] = TEMPERED, share: float = KEPT_SHARE) -> DataFrame:
    """Cells with ``target_<column>``: the tokens wanted of the cell's source, language and so on.

    A value gives at most all it has; what it falls short of its weight is spread over the others by theirs, so
    that the targets of every column add up to the same ``share`` of all tokens.
    """
    out = cells
    for column, exponent in exponents.items():
        sums = cells.groupBy(column).agg(F.sum("tokens").cast("double").alias("_sum"))
        wanted = sums.withColumn("_weight", F.when(F.col("_sum") > 0, F.pow("_sum", F.lit(exponent))).otherwise(0.0))
        # Values run out in the order of tokens to weight. With the first k of them used up, the others share what is
        # left at one rate per weight; the right k gives the highest rate.
        scarce = Window.orderBy(F.try_divide("_sum", "_weight"), column)
        used_up = F.coalesce(F.sum("_sum").over(scarce.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        others = F.sum("_weight").over(scarce.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        left = share * F.sum("_sum").over(scarce.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) - used_up
        rate = wanted.select(F.try_divide(left, others).alias("_rate")).agg(F.max("_rate").alias("_rate"))
        wanted = wanted.join(F.broadcast(rate)).select(
            F.col(column).alias("_c"), F.least("_sum", F.col("_weight") * F.col("_rate")).alias(f"target_{column}"))
        out = out.join(wanted, F.col(column).eqNullSafe(F.col("_c"))).drop("_c")
    return out


def rake(cells: DataFrame, columns: list[str], tolerance: float = TOLERANCE, most_rounds: int = MOST_ROUNDS) -> DataFrame:
    """Cells with ``probability``, fitted to ``target_<column>`` of every column in turn.

    A probability never exceeds 1; what a full cell cannot give, the others of
    its marginal take over in the next round. Rounds end when every marginal is
    within ``tolerance``. Where that cannot be, because full cells leave two
    marginals at odds, they end when the fit no longer improves, with a warning
    that names the largest relative misfit.
    """
    current, before, error = cells.withColumn("probability", F.lit(1.0)), None, None
    for _ in range(0, most_rounds, 4):
        for column in columns * 4:
            expected = F.sum(F.col("probability") * F.col("tokens")).over(Window.partitionBy(column))
            current = current.withColumn("probability", F.when(expected > 0, F.least(
                F.lit(1.0), F.col("probability") * F.col(f"target_{column}") / expected)).otherwise(0.0))
        current = materialise(current, "raked")
        off = [current.groupBy(c).agg(F.sum(F.col("probability") * F.col("tokens")).alias("e"), F.first(f"target_{c}").alias("t"))
               .select((F.abs(F.col("e") - F.col("t")) / F.greatest("t", F.lit(1.0))).alias("off")) for c in columns]
        every = off[0]
        for o in off[1:]:
            every = every.unionByName(o)
        error = every.agg(F.max("off")).first()[0]
        if error is None or error <= tolerance or (before is not None and error > 0.99 * before):
            break
        before = error
    if error is not None and error > tolerance:
        warnings.warn(f"mixing targets are missed by up to {error:.2%}", stacklevel=2)
    return current


def sampling(documents: DataFrame, exponents: Mapping[str, float] = TEMPERED, share: float = KEPT_SHARE, seed: int = 1,
             key: str = "doc_id", text: str = "text", topic: Column | None = None,
             tokens: Column | None = None) -> DataFrame:
    """``documents`` with a struct ``_mix`` of tokens, cell, probability and whether the document is drawn.

    The draw depends on the key and the seed alone. NULL is a source, language or topic of its own.
    ``tokens`` gives real token counts where they are known; otherwise they are estimated from the text's bytes.
    """
    topic = length_topic(F.col(text)) if topic is None else topic
    known = {"topic": topic}
    columns = list(exponents)
    cell = [known.get(c, F.col(c)).alias(f"_cell_{c}") for c in columns]
    tokens = token_estimate(F.col(text)) if tokens is None else F.coalesce(tokens, F.lit(0)).cast("long")
    measured = documents.select("*", tokens.alias("_tokens"), *cell)
    cells = measured.groupBy(*[F.col(f"_cell_{c}").alias(c) for c in columns]).agg(F.sum("_tokens").alias("tokens"))
    fitted = rake(tempered_targets(materialise(cells, "cells"), exponents, share), columns)
    fitted = fitted.select(*[F.col(c).alias(f"_fit_{c}") for c in columns], F.col("probability").alias("_probability"))
    same = [F.col(f"_cell_{c}").eqNullSafe(F.col(f"_fit_{c}")) for c in columns]
    on = same[0]
    for s in same[1:]:
        on = on & s
    draw = F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(seed)), 11) / float(1 << 53)
    mix = F.struct(F.col("_tokens").alias("tokens"), F.col("_cell_topic").alias("topic") if "topic" in columns
                   else F.lit(None).cast("string").alias("topic"),
                   F.col("_probability").alias("probability"), (draw < F.col("_probability")).alias("sampled"))
    return measured.join(fitted, on).select(*[documents[c] for c in documents.columns], mix.alias("_mix"))


def mixed_sample(documents: DataFrame, share: float = KEPT_SHARE, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The drawn documents with all their columns."""
    return sampling(documents, share=share, key=key, text=text).filter("_mix.sampled").drop("_mix")


def sampling_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell, probability and draw of every document."""
    return sampling(spark.read.parquet(f"{data_dir}/documents.parquet")).select("doc_id", "source", "lang", "_mix.*")
