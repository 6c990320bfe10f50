"""Equal texts share a shard, shards are nearly equal, and slots have no gaps."""

import zlib
from collections import Counter, defaultdict

from ticketyard.llm.sharding import assign_shards, best_fit, document_shards, level_packing, write_shards

from .conftest import ODD_TEXTS


def test_best_fit_uses_few_shards():
    placed = best_fit([(7, 2), (5, 1), (3, 3), (2, 1)], 10)
    load = Counter()
    for size, a, b, shard in placed:
        load[shard] += size * (b - a)
    assert load == {0: 10, 1: 10, 2: 10} and best_fit([(7, 2)], 10, 1) is None
    assert {x[3] for x in level_packing([(100, 2), (1, 40)], 4)} == {0, 1, 2, 3}


def test_documents_are_spread_evenly(spark, small_dir, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").selectExpr("doc_id", "text", "1 AS slot", "'x' AS content")
    odd = spark.createDataFrame([(10_000_000 + i, t, 1, "x") for i, t in enumerate(ODD_TEXTS)], docs.schema)
    docs = docs.unionByName(odd)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    out = document_shards(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in out} == set(texts) and len(out) == len(texts)
    load, slots, homes, groups = Counter(), defaultdict(list), defaultdict(set), Counter()
    for r in out:
        data = texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 16, zlib.crc32(data))
        load[r["shard"]] += r["size"]
        groups[data] += r["size"]
        slots[r["shard"]].append(r["slot"])
        homes[data].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    mean = sum(load.values()) / 40
    assert len(load) == 40 and max(load.values()) <= max(1.1 * mean, max(groups.values()))
    write_shards(docs, f"{tmp_path}/shards", 3)
    assert spark.read.parquet(f"{tmp_path}/shards").count() == len(texts)
    assert assign_shards(docs.limit(0)).count() == 0
