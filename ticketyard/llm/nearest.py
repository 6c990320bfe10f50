"""Exact top-k search by inner product with MaxScore.

A vector is a document of signed terms: component d of positive value is term
(d, +), of negative value term (d, -), with the magnitude as weight. A query
gains only from terms of its own signs. Those terms are split by their
greatest possible contribution: the non-essential ones together cannot reach
the current k-th best score, so only documents in the posting lists of the
essential ones are scored, and a document is given up as soon as what it has
and what it could still gain is too little. Shards of candidates are searched
independently for blocks of queries, and their best results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 256
QUERY_STEP = 50
TOP = 5
SHARD_ROWS = 8192
QUERY_BLOCK = 2048
#: Components looked at between two rounds of giving up documents.
PROBED_AT_ONCE = 8


class Shard:
    """Candidates by component, with posting lists per signed term."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.columns = ids[order], np.ascontiguousarray(vectors[order].T)
        self.most = np.stack([self.columns.max(axis=1, initial=0), -self.columns.min(axis=1, initial=0)])
        self.postings = [(np.flatnonzero(c > 0), np.flatnonzero(c < 0)) for c in self.columns]

    def search(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best (ids, scores) other than the query's own row, ties to smaller ids."""
        side = (query < 0).astype(int)
        bound = np.abs(query) * self.most[side, np.arange(len(query))]
        terms = np.argsort(-bound, kind="stable")
        rest = np.concatenate([np.cumsum(bound[terms][::-1])[::-1], [0]])  # most that the terms from here on can add
        others = self.ids != own
        # a first threshold: full scores of some documents in the strongest posting list
        strong = self.postings[terms[0]][side[terms[0]]] if len(terms) else np.zeros(0, dtype=int)
        strong = strong[others[strong]][:16 * k]
        least = None
        if len(strong) >= k:
            least = np.partition(query @ self.columns[:, strong], -k)[-k]
        essential = len(terms)
        if least is not None and least > 0:
            essential = int(np.searchsorted(-rest, -least, side="right"))  # terms from here on cannot reach it alone
            inside = np.zeros(len(self.ids), dtype=bool)
            for t in terms[:essential]:
                inside[self.postings[t][side[t]]] = True
                if inside.all():
                    break
            live = np.flatnonzero(inside & others)
        else:
            live = np.flatnonzero(others)
        scores = np.zeros(len(live), dtype=np.int64)
        for at in range(0, len(terms), PROBED_AT_ONCE):
            probed = terms[at:at + PROBED_AT_ONCE]
            scores += query[probed] @ self.columns[np.ix_(probed, live)]
            if least is not None:
                near = scores + rest[min(at + PROBED_AT_ONCE, len(terms))] >= least
                live, scores = live[near], scores[near]
        best = np.lexsort((self.ids[live], -scores))[:k]
        return self.ids[live][best], scores[best]


def _matrix(binaries: pd.Series) -> np.ndarray:
    """Rows of 64-bit components; shorter vectors end in zeros."""
    rows = [np.frombuffer(b, dtype=np.int64) for b in binaries]
    out = np.zeros((len(rows), max(map(len, rows), default=0)), dtype=np.int64)
    for i, r in enumerate(rows):
        out[i, :len(r)] = r
    return out


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k best rows of ``vectors`` other than itself.

    Both have columns ``vec_id`` and ``vector``, an array of whole numbers.
    Queries are gathered into blocks of bounded size, and every block meets
    every shard of candidates once.
    """
    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"vec_id": b["vec_id"], "part": b["part"], "packed": [
                np.asarray(v, dtype=np.int64).tobytes() for v in b["vector"]]})

    def parts(rows: DataFrame, size: int, kind: str) -> tuple[DataFrame, int]:
        number = max(1, -(-rows.count() // size))
        return rows.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(number)).alias("part")).mapInPandas(
            packed, "vec_id long, part long, packed binary").withColumnRenamed("part", kind), number
    shards, n_shards = parts(vectors, SHARD_ROWS, "shard")
    blocks, n_blocks = parts(queries, QUERY_BLOCK, "block")
    shards = shards.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))))
    blocks = blocks.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_shards - 1).cast("long"))))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = [np.zeros((0, 3), dtype=np.int64)]
        if len(asked) and len(held):
            both = _matrix(pd.concat([held["packed"], asked["packed"]]))
            shard = Shard(held["vec_id"].to_numpy(), both[:len(held)])
            for query_id, query in zip(asked["vec_id"], both[len(held):]):
                ids, scores = shard.search(query, query_id, k)
                found.append(np.stack([np.full(len(ids), query_id), ids, scores], axis=1))
        return pd.DataFrame(np.concatenate(found), columns=["query_id", "vec_id", "score"])
    found = blocks.groupBy("block", "shard").cogroup(shards.groupBy("block", "shard")).applyInPandas(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame, column: str = "embedding") -> DataFrame:
    """(vec_id, vector) with every component as floor(256 x); vectors with missing or non-finite components are left out."""
    fine = F.col(column).isNotNull() & F.forall(
        column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.filter(fine).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(column, lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = whole_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return top_inner_products(vectors, vectors.filter(F.col("vec_id") % QUERY_STEP == 0))
