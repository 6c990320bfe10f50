"""Linking e-mail addresses into identities: connected components of the e-mail graph.

Two addresses are linked when one row carries them as attendee and buyer
e-mail; an identity is a group of addresses reachable from each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import component_labels
from .keys import assign_keys


def normalise_email(c: str) -> F.Column:
    return F.lower(F.trim(F.col(c)))


def email_edges(clean: DataFrame) -> DataFrame:
    """Distinct links between two different addresses."""
    return (clean.select(normalise_email("email").alias("a"), normalise_email("buyer_email").alias("b"))
                 .filter(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
                 .distinct())


def email_nodes(clean: DataFrame) -> DataFrame:
    nodes = clean.select(normalise_email("email").alias("node")).unionByName(
        clean.select(normalise_email("buyer_email").alias("node")))
    return nodes.filter(F.col("node").isNotNull()).distinct()


def connected_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, label): label = the smallest node of the node's component.

    Nodes are distinct. They are numbered in their order, so the links are followed on numbers, not on whole addresses.
    """
    numbered = assign_keys(nodes.select("node"), "_id", ["node"])
    ends = edges.select("a", "b")
    for end in ("a", "b"):
        ends = ends.join(numbered.select(F.col("node").alias(end), F.col("_id").alias(f"_{end}")), end).drop(end)
    linked = component_labels(ends, "_a", "_b", "identity").filter("node != label").select(
        F.col("node").alias("_id"), F.col("label").alias("_first"))
    first = numbered.select(F.col("_id").alias("_first"), F.col("node").alias("label"))
    moved = linked.join(first, "_first").select("_id", "label")
    return numbered.join(moved, "_id", "left").select("node", F.coalesce("label", "node").alias("label"))


def identity_links(clean: DataFrame) -> DataFrame:
    """One row per distinct e-mail: its identity (smallest e-mail of its group) and the group's size."""
    labels = connected_labels(email_nodes(clean), email_edges(clean))
    sizes = labels.groupBy("label").agg(F.count("*").alias("members"))
    return labels.join(sizes, "label").select(F.col("node").alias("email"), F.col("label").alias("identity"),
                                               "members")
