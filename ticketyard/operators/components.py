"""Connected components of a large graph by alternating star operations.

Each round applies a large-star step (every node passes its smallest
neighbour to its larger neighbours) and a small-star step (every node links
its smaller neighbours, and itself, to the smallest of them). Both keep the
components as they are and shorten paths, so even a long chain settles after
a logarithmic number of rounds; the loop runs until nothing changes. A round
consists of joins with one minimum per node, so a node with very many
neighbours is combined before the shuffle and split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .keys import materialise


def _link_to_minimum(pairs: DataFrame, keep_self: bool) -> DataFrame:
    """For (u, v) pairs, link each v (and u itself, if asked) to the smallest node around u."""
    lowest = pairs.groupBy("u").agg(F.min("v").alias("_m")).withColumn("_m", F.least("_m", "u"))
    near = pairs.join(lowest, "u")
    if keep_self:
        links = near.select(F.col("v").alias("u"), F.col("_m").alias("v")).unionByName(
            lowest.select("u", F.col("_m").alias("v")))
    else:
        links = near.filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("_m").alias("v"))
    return links.filter(F.col("u") != F.col("v")).distinct()


def _digest(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def component_labels(edges: DataFrame, a: str, b: str, label: str = "components") -> DataFrame:
    """(node, label): the smallest node reachable from every node that some edge links to another node.

    ``edges`` needs one direction of each link; repeated links, links of a
    node to itself and NULL ends are ignored. Isolated nodes do not appear.
    """
    current = materialise(edges.select(F.col(a).alias("u"), F.col(b).alias("v"))
                          .filter(F.col("u") != F.col("v")).distinct(), label)
    before = _digest(current)
    while before[0]:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _link_to_minimum(both, keep_self=False)
        current = materialise(_link_to_minimum(large, keep_self=True), label)
        after = _digest(current)
        if after == before:
            break
        before = after
    return current.select(F.col("u").alias("node"), F.col("v").alias("label")).unionByName(
        current.select(F.col("v").alias("node"), F.col("v").alias("label")).distinct())
