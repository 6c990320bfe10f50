"""The best matches equal those of a full matrix product."""

import numpy as np
import pytest

from ticketyard.llm.nearest import Shard, nearest_embeddings


@pytest.mark.parametrize("shift", [-0.4, 0.0, 0.4])
def test_a_shard_finds_the_best(shift):
    r = np.random.default_rng(3)
    vectors = np.floor(256 * (r.normal(size=(700, 16)) / 4 + shift)).astype(np.int64)
    vectors[300:350] = vectors[:50]
    ids = r.permutation(700)
    shard = Shard(ids, vectors)
    for i in range(0, 700, 7):
        scores = vectors @ vectors[i]
        want = sorted((-s, d) for s, d in zip(scores, ids) if d != ids[i])[:5]
        found = shard.search(vectors[i], ids[i], 5)
        assert [(-s, d) for d, s in zip(*found)] == want


def test_odd_vectors(spark, tmp_path):
    nan, inf = float("nan"), float("inf")  # made-up gaps
    rows = [(0, [0.5, -0.5]), (50, [1.0, 0.0]), (1, [0.25, 0.1]), (2, None), (3, [nan, 1.0]), (4, [inf, 0.0]),
            (5, [None, 1.0]), (6, [-0.5, 0.5]), (7, [0.25, 0.1]), (100, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    out = nearest_embeddings(spark, str(tmp_path)).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"], r["score"]) for r in out] == [
        (0, 50, 32768), (0, 1, 128 * 64 - 128 * 25), (0, 7, 128 * 64 - 128 * 25), (0, 6, -32768),
        (50, 0, 32768), (50, 1, 16384), (50, 7, 16384), (50, 6, -32768)]
