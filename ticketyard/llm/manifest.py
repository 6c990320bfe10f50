"""A Merkle manifest of a dataset: one root digest, and for every row the proof that ties it to the root.

Rows form one tree per group (a language, say), in ascending order of their
key, and the roots of the groups form the tree above. Runs of ``fanout``
consecutive nodes have one parent, also a last run that is shorter.

The rows of a tree lie in partitions of a fixed, aligned number of leaves.
Each partition hashes its own subtree. Upper levels follow by a butterfly
exchange: in every round, aligned sets of ``fanout`` partitions swap the roots
of the subtrees they know, and each partition hashes the parent itself. The
work is repeated in many places, but after the last round every partition
holds the whole upper part of its proofs, and nothing has to be sent back
down. A round moves one small row per partition.

Digests are SHA-256 in lower-case hexadecimal, and parents hash that text. A
proof lists, from the leaf up, the digests before and after a node in its run.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.keys import assign_keys, materialise

FANOUT = 2
#: Leaves of a partition: the smallest power of the fan-out from here on.
PARTITION_LEAVES = 4096
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEP = "array<struct<before: string, after: string>>"


def leaf_digest(*values: str | Column) -> Column:
    """The digest of a row's values: each as its length in bytes, a colon and its text, or ``-`` for NULL."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.encode(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                                      for t in texts]), "UTF-8"), 256)


def subtree(leaves: list[str], fanout: int, levels: int | None = None) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over consecutive leaves and each leaf's steps to it.

    The tree ends where one node is left or, if given, after ``levels`` levels.
    """
    nodes, steps = list(leaves), []
    while len(nodes) > 1 if levels is None else len(steps) < levels:
        runs = [nodes[i:i + fanout] for i in range(0, len(nodes), fanout)]
        steps.append([("".join(run[:i]), "".join(run[i + 1:])) for run in runs for i in range(len(run))])
        nodes = [sha256("".join(run).encode()).hexdigest() for run in runs]
    return nodes[0], [[level[i // fanout ** h] for h, level in enumerate(steps)] for i in range(len(leaves))]


def _exchanged(partitions: DataFrame, fanout: int) -> DataFrame:
    """``partitions`` (tree, part, parts, node) with the tree's root as ``node``, and ``upper``, the steps to it."""
    state = partitions.withColumn("upper", F.array().cast(STEP))
    most, width = partitions.agg(F.max("parts")).first()[0] or 1, 1
    while width < most:
        # the last partition stands in for those beyond the end of its subtree, so that every set is complete
        rest = F.when(F.col("part") == F.col("parts") - 1, width - 1 - F.col("part") % width).otherwise(0)
        seats = state.withColumn("seat", F.explode(F.sequence(F.col("part"), F.col("part") + rest)))
        one_set = Window.partitionBy("tree", F.floor(F.col("seat") / (width * fanout)), F.col("seat") % width)
        swapped = seats.withColumn("_set", F.sort_array(F.collect_list(F.struct("seat", "node")).over(one_set)))

        def joined(condition) -> Column:
            chosen = F.filter("_set", lambda x: condition(x["seat"]))
            return F.array_join(F.transform(chosen, lambda x: x["node"]), "")
        step = F.struct(joined(lambda seat: seat < F.col("seat")).alias("before"),
                        joined(lambda seat: seat > F.col("seat")).alias("after"))
        unfinished = F.col("parts") > width
        state = swapped.filter("seat = part").select(
            "tree", "part", "parts",
            F.when(unfinished, F.sha2(joined(lambda seat: seat >= 0), 256)).otherwise(F.col("node")).alias("node"),
            F.when(unfinished, F.concat("upper", F.array(step))).otherwise(F.col("upper")).alias("upper"))
        width *= fanout
    return state


def tree_proofs(leaves: DataFrame, fanout: int = FANOUT, partition_leaves: int = PARTITION_LEAVES) -> DataFrame:
    """(tree, key, leaf, root, proof) of every row of ``leaves`` (tree, key, leaf), one tree per value of ``tree``."""
    width, levels = 1, 0
    while width < partition_leaves:
        width, levels = width * fanout, levels + 1
    ordered = materialise(assign_keys(leaves, "_place", ["tree", "key", "leaf"], start=0), "leaves")
    trees = ordered.groupBy("tree").agg(F.min("_place").alias("_first"), F.count("*").alias("_n")).select(
        F.col("tree").alias("_tree"), "_first", "_n")
    place = F.col("_place") - F.col("_first")
    parts = (ordered.join(trees, F.col("tree").eqNullSafe(F.col("_tree")))
             .groupBy("tree", F.floor(place / width).alias("part"), F.ceil(F.col("_n") / width).alias("parts"))
             .agg(F.sort_array(F.collect_list(F.struct("_place", "key", "leaf"))).alias("rows")))

    @F.pandas_udf(f"node string, steps array<{STEP}>")
    def hashed(leaves: pd.Series, parts: pd.Series) -> pd.DataFrame:
        every = [subtree(list(of_part), fanout, levels if n > 1 else None) for of_part, n in zip(leaves, parts)]
        return pd.DataFrame({"node": [root for root, _ in every],
                             "steps": [[[{"before": b, "after": a} for b, a in steps] for steps in of_part]
                                       for _, of_part in every]})
    stored = materialise(parts.withColumn("_made", hashed(F.transform("rows", lambda x: x["leaf"]), "parts"))
                         .select("tree", "part", "parts", "_made.node",
                                 F.arrays_zip("rows", "_made.steps").alias("rows")), "subtrees")
    upper = _exchanged(stored.drop("rows"), fanout).select(
        F.col("tree").alias("_tree"), F.col("part").alias("_part"), F.col("node").alias("root"), "upper")
    same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("part") == F.col("_part"))
    return (stored.drop("node").join(upper, same)
            .select("tree", "root", "upper", F.explode("rows").alias("_row"))
            .select("tree", "_row.rows.key", "_row.rows.leaf", "root", F.concat("_row.steps", "upper").alias("proof")))


def manifest(documents: DataFrame, group: str = "lang", key: str = "doc_id", fields: tuple[str, ...] = FIELDS,
             fanout: int = FANOUT, partition_leaves: int = PARTITION_LEAVES) -> DataFrame:
    """(key, group, leaf, subroot, root, proof) of every row of ``documents``.

    ``subroot`` is the root of the row's group, ``root`` that of the dataset.
    Groups follow each other in ascending order, NULL first, and so do keys;
    rows of one key follow by their digest. Without rows there is no root.
    """
    leaves = documents.select(F.col(group).alias("tree"), F.col(key).alias("key"), leaf_digest(*fields).alias("leaf"))
    rows = tree_proofs(leaves, fanout, partition_leaves)
    subroots = materialise(rows.select("tree", "root").distinct(), "subroots")
    top = tree_proofs(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("key"), F.col("root").alias("leaf")),
                      fanout, partition_leaves)
    top = top.select(F.col("key").alias("_group"), F.col("root").alias("_root"), F.col("proof").alias("_rest"))
    return rows.join(top, F.col("tree").eqNullSafe(F.col("_group"))).select(
        F.col("key").alias(key), F.col("tree").alias(group), "leaf", F.col("root").alias("subroot"),
        F.col("_root").alias("root"), F.concat("proof", "_rest").alias("proof"))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(proof: Column) -> Column:
    """All other digests of a proof, joined from the leaf up and from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def verify(documents: DataFrame, known: DataFrame, key: str = "doc_id", fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Every row of ``documents`` held against a manifest: its entry there, ``folded_root`` and ``verified``.

    The entry is (leaf, subroot, root, proof) as first recorded. A changed row
    leads to another root. A row whose key the manifest lacks has no entry and
    no root. Where a manifest has several rows of one key, a row counts as
    verified if it is one of them.
    """
    found = documents.select(F.col(key).alias("_key"), leaf_digest(*fields).alias("_leaf"))
    proofs = known.groupBy(F.col(key).alias("_known")).agg(F.sort_array(F.collect_set(
        F.struct("leaf", "subroot", "root", "proof"))).alias("_entries"))
    same = F.filter("_entries", lambda x: x["leaf"] == F.col("_leaf"))
    entry = F.coalesce(F.get(same, F.lit(0)), F.get(F.col("_entries"), F.lit(0)))
    held = found.join(proofs, F.col("_key").eqNullSafe(F.col("_known")), "left").withColumn("_entry", entry)
    root = folded(F.col("_leaf"), F.col("_entry.proof"))
    return held.select(F.col("_key").alias(key), "_entry.*", root.alias("folded_root"),
                       F.coalesce(root == F.col("_entry.root"), F.lit(False)).alias("verified"))
