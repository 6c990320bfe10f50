"""Near-duplicate texts: an exact self-join on the Jaccard similarity of word shingles, by the rarest shingles of each.

Two texts link when their shingle sets have a Jaccard similarity of at least
3/4. Each set then has at least 3/4 of its shingles in common with the other.
So if all shingles stand in one order, the first quarter of each set, and one
more, holds a shingle of the other's. These are its signatures. The order
starts with rare shingles, so a passage that very many texts share brings no
texts together unless they have little else. Any order finds every pair,
which is why it is enough to count shingles in a part of the texts.

Texts that share a signature are first compared with the first of them only,
and what is verified is joined into groups. Texts that met the same first one
are then compared with each other by parity sketches, in blocks. A sketch
gives a lower bound of the difference that is close to it, so full sets are
read only for pairs that all but certainly link. Of these, every text passes
on its nearest few in other groups. That joins a cluster with a few links a
text; only blocks with pairs left over pass on more of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import component_labels
from ..operators.keys import materialise
from ..session import small_batches
from .shingles import mix, shingle_sets

#: One text in so many is searched for common shingles; a shingle is common if so many of these texts have it.
SAMPLED = 32
COMMON = 3
MOST_COMMON = 1_000_000
NONE_COMMON = np.zeros(0, np.uint64), np.zeros(0, np.uint8)
#: Signatures that a task gathers before it passes them on, and those of one bucket, on average.
SIGNATURES_AT_ONCE = 400_000
BUCKET_SIGNATURES = 300_000
#: Texts compared with each other at a time, and how many of its nearest each passes on by the end of each turn.
BLOCK = 1000
NEAREST = (8, BLOCK)
SKETCH_BITS = (64, 32768)
SLOTS = 1 << 20


def common_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that many texts share, ascending, and a rank of each that grows with their number of texts.

    They are found in every 32nd text. This only decides which shingles become signatures, never which texts link.
    """
    @F.pandas_udf("array<long>")
    def shingles(texts: pd.Series) -> pd.Series:
        return pd.Series([made[a:b].view(np.int64) for _, made, sizes in shingle_sets(texts)
                          for a, b in zip(np.cumsum(sizes) - sizes, np.cumsum(sizes))])
    some = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0).select(F.explode(shingles("text")).alias("shingle"))
    found = (some.groupBy("shingle").count().filter(F.col("count") >= COMMON)
             .orderBy(F.desc("count"), "shingle").limit(MOST_COMMON).toPandas())
    made, count = found["shingle"].to_numpy(dtype=np.int64).view(np.uint64), found["count"].to_numpy(dtype=np.float64)
    order = np.argsort(made)
    return made[order], (4 * np.log2(np.maximum(count[order], 1))).astype(np.uint8)


def signatures(made: np.ndarray, sizes: np.ndarray,
               common: tuple[np.ndarray, np.ndarray] = NONE_COMMON) -> tuple[np.ndarray, np.ndarray]:
    """The rarest shingles of a run of sets, just enough that similar sets share one, and the set each belongs to."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    known, rank = common
    if len(known) and len(made):
        at = np.minimum(np.searchsorted(known, made), len(known) - 1)
        order = np.argsort(owner * 256 + np.where(known[at] == made, rank[at], 0), kind="stable")
        made = made[order]
    place = np.arange(len(made)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    chosen = place < (sizes - (3 * sizes + 3) // 4 + 1)[owner]
    return made[chosen], owner[chosen]


def parity_sketch(made: np.ndarray) -> bytes:
    """For each of a power of two of cells, whether it holds an odd number of the set's shingles."""
    low, high = SKETCH_BITS
    bits = min(high, max(low, 2 << int(len(made) - 1).bit_length())) if len(made) else low
    return np.packbits(np.bincount((made % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """A lower bound of the number of shingles in only one of two sets, from their sketches."""
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    n = min(len(x), len(y))
    return int(np.bitwise_count(np.bitwise_xor.reduce(x.reshape(-1, n)) ^ np.bitwise_xor.reduce(y.reshape(-1, n))).sum())


def _signature_rows(buckets: int, common: Broadcast | None = None):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, docs, seen, size = [], [], set(), 0

        def flushed() -> pd.DataFrame:
            key, doc = np.concatenate(keys), np.concatenate(docs)
            bucket = (key % np.uint64(buckets)).astype(np.int64)
            order = np.lexsort((doc, bucket))
            key, doc, bucket = (key[order] // np.uint64(buckets)).astype(np.uint32), doc[order], bucket[order]
            cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
            ends = [*cuts[1:].tolist(), len(key)]
            # ids ascend, so their steps are small; kept byte by byte of equal weight they compress well
            return pd.DataFrame({
                "bucket": bucket[cuts], "keys": [key[a:b].tobytes() for a, b in zip(cuts, ends)],
                "docs": [np.diff(doc[a:b], prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes()
                         for a, b in zip(cuts, ends)]})
        for batch in batches:
            ids = batch["doc_id"].to_numpy(dtype=np.int64)
            for first, made, sizes in shingle_sets(batch["text"]):
                # of equal sets that a task meets, one stands for all
                ends = np.cumsum(sizes)
                alone = np.zeros(len(sizes), dtype=bool)
                for i, (a, b) in enumerate(zip(ends - sizes, ends)):
                    name = hash(made[a:b].tobytes())
                    if b > a and name not in seen:
                        seen.add(name)
                        alone[i] = True
                key, of = signatures(made[np.repeat(alone, sizes)], sizes[alone], common.value if common else NONE_COMMON)
                keys.append(key)
                docs.append(ids[first:first + len(sizes)][alone][of])
                size += len(key)
                if size >= SIGNATURES_AT_ONCE:
                    yield flushed()
                    keys, docs, size = [], [], 0
        if size:
            yield flushed()
    return rows


def _shared(group: pd.DataFrame) -> pd.DataFrame:
    """For every signature that texts of a bucket share: the first of them with each other one, once."""
    key = np.concatenate([np.frombuffer(k, np.uint32) for k in group["keys"]])
    doc = np.concatenate([np.cumsum(np.frombuffer(d, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel())
                          for d in group["docs"]])
    order = np.lexsort((doc, key))
    key, doc = key[order], doc[order]
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    first = np.repeat(doc[starts], np.diff(starts, append=len(key)))
    others = first != doc
    pairs = pd.DataFrame({"a": first[others], "b": doc[others]})
    return pairs.drop_duplicates()


def _full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first, made, sizes in shingle_sets(batch["text"]):
            ends = np.cumsum(sizes)
            yield pd.DataFrame({"doc": batch["doc_id"].iloc[first:first + len(sizes)],
                                "shingles": [made[a:b].tobytes() for a, b in zip(ends - sizes, ends)]})


def _link_test(pairs: DataFrame, described: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar enough.

    Sketches rule out most pairs; only texts of pairs that are left are read again for their whole sets.
    """
    def joined(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
        for end in ("a", "b"):
            pairs = pairs.join(sets.select(F.col("doc").alias(end), *[F.col(c).alias(f"{c}_{end}") for c in columns]), end)
        return pairs

    @F.pandas_udf("boolean")
    def may_link(a: pd.Series, n_a: pd.Series, b: pd.Series, n_b: pd.Series) -> pd.Series:
        return pd.Series([7 * least_difference(x, y) <= n + m for x, n, y, m in zip(a, n_a, b, n_b)], dtype=bool)

    @F.pandas_udf("boolean")
    def link(a: pd.Series, b: pd.Series) -> pd.Series:
        def similar(x: bytes, y: bytes) -> bool:
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            return 100 * both >= 75 * (len(x) + len(y) - both)
        return pd.Series([similar(x, y) for x, y in zip(a, b)], dtype=bool)
    sketches = described.select(F.col("doc_id").alias("doc"), F.col("n_shingles").alias("n"), "sketch")
    possible = joined(pairs, sketches, "sketch", "n").filter(
        (4 * F.col("n_a") >= 3 * F.col("n_b")) & (4 * F.col("n_b") >= 3 * F.col("n_a")))
    possible = materialise(possible.filter(may_link("sketch_a", "n_a", "sketch_b", "n_b")).select("a", "b"), "possible")
    ends = possible.select(F.col("a").alias("doc")).unionByName(possible.select(F.col("b").alias("doc"))).distinct()
    # most texts are in no pair; few of them get past the slots, so few are shuffled
    slots = F.broadcast(ends.select(F.pmod(F.xxhash64("doc"), F.lit(SLOTS)).alias("_slot")).distinct())
    asked = docs.join(slots, F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)) == F.col("_slot"), "left_semi")
    sets = materialise(asked.join(ends, F.col("doc_id") == F.col("doc"), "left_semi")
                       .mapInPandas(_full_sets, "doc long, shingles binary"), "shingles")
    return joined(possible, sets, "shingles").filter(link("shingles_a", "shingles_b")).select("a", "b")


def _across(lo: int, hi: int):
    """Pairs of different groups that may link by their sketches, block after block.

    Each text passes on those that are its nearest ``lo`` to ``hi`` in a block,
    counted over all groups. A block with pairs left for later yields a row
    without ``b``, with the text that its members met first as ``a``.
    """
    def near_pairs(docs, labels, sizes, sides, widths, sketches) -> tuple[np.ndarray, bool]:
        found, more = [np.zeros((0, 2), dtype=np.int64)], False
        # similar sets have sketches of one width, or one is twice as wide
        for width in np.unique(widths):
            part = np.flatnonzero((widths == width) | (widths == 2 * width))
            doc, label, n, side = (values[part] for values in (docs, labels, sizes, sides))
            if (label == label[0]).all():
                continue
            narrow = widths[part] == width
            folded = np.stack([np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, width // 8), axis=0)
                               for s in sketches[part]])
            for i in np.flatnonzero(side <= 1):
                other = np.flatnonzero((side >= 1) & (narrow | narrow[i]) & (4 * n >= 3 * n[i]) & (4 * n[i] >= 3 * n)
                                       & (doc != doc[i]))
                apart = np.bitwise_count(folded[other] ^ folded[i]).sum(axis=1, dtype=np.int64)
                close = 7 * apart <= n[other] + n[i]
                near = other[close][np.lexsort((doc[other][close], apart[close]))]
                apart_groups = label[near] != label[i]
                more |= bool(apart_groups[hi:].any())
                chosen = doc[near[lo:hi][apart_groups[lo:hi]]]
                found.append(np.stack([np.minimum(chosen, doc[i]), np.maximum(chosen, doc[i])], axis=1))
        return np.concatenate(found), more

    def compare(blocks: pd.DataFrame) -> pd.DataFrame:
        found, unfinished = [np.zeros((0, 2), dtype=np.int64)], []
        blocks = blocks.sort_values(["met", "p", "q"], kind="stable")
        cuts = np.flatnonzero((np.diff(blocks[["met", "p", "q"]].to_numpy(), axis=0, prepend=-1) != 0).any(axis=1))
        columns = [blocks[c].to_numpy() for c in ("doc", "label", "n", "side")]
        columns += [blocks["sketch"].map(len).to_numpy(), blocks["sketch"].to_numpy()]
        for a, b in zip(cuts, [*cuts[1:], len(blocks)]):
            pairs, more = near_pairs(*[values[a:b] for values in columns])
            found.append(pairs)
            if more:
                unfinished.append(blocks["met"].iloc[a])
        pairs = np.unique(np.concatenate(found), axis=0)
        return pd.DataFrame({"a": np.concatenate([pairs[:, 0], np.array(unfinished, dtype=np.int64)]),
                             "b": pd.array([*pairs[:, 1].tolist(), *[None] * len(unfinished)], dtype="Int64")})
    return compare


def _blocks(met: DataFrame, labels: DataFrame, described: DataFrame, buckets: int) -> DataFrame:
    """Texts to compare, in pairs of blocks: those that met the same text and lie in more than one group."""
    own = (met.select(F.col("a").alias("met"), F.col("b").alias("doc"))
           .join(labels.withColumnRenamed("node", "doc"), "doc", "left").withColumn("label", F.coalesce("label", "doc")))
    mixed = own.groupBy("met").agg((F.min("label") < F.max("label")).alias("mixed"), F.count("*").alias("size"))
    blocks = F.ceil(F.col("size") / BLOCK)
    sketches = described.select(F.col("doc_id").alias("doc"), F.col("n_shingles").alias("n"), "sketch")
    return (own.join(mixed.filter("mixed").select("met", blocks.alias("blocks")), "met").join(sketches, "doc")
            .withColumn("x", F.pmod(F.xxhash64("doc"), F.col("blocks")))
            .withColumn("y", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .withColumn("side", F.when(F.col("x") == F.col("y"), 1).when(F.col("x") < F.col("y"), 0).otherwise(2))
            .withColumn("p", F.least("x", "y")).withColumn("q", F.greatest("x", "y"))
            .select(F.pmod(F.xxhash64("met", "p", "q"), F.lit(buckets)).alias("bucket"),
                    "met", "p", "q", "side", "doc", "label", "n", "sketch"))


def similar_text_groups(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    ``component_id`` is the smallest key reachable over links. Texts without a
    word have no shingles and link with nothing. Keys are whole numbers.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, made, sizes in shingle_sets(batch["text"]):
                ends = np.cumsum(sizes)
                total = [np.concatenate([[np.uint64(0)], np.cumsum(x)]).astype(np.uint64)
                         for x in (made, mix(made + np.uint64(7)))]
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[first:first + len(sizes)], "n_shingles": sizes,
                                    "sketch": [parity_sketch(made[a:b]) for a, b in zip(ends - sizes, ends)],
                                    **{f"h{i}": (t[ends] - t[ends - sizes]).view(np.int64) for i, t in enumerate(total)}})
    with small_batches(spark):
        described_docs = materialise(docs.mapInPandas(
            described, "doc_id long, n_shingles long, sketch binary, h0 long, h1 long"), "sets")
        equal = described_docs.filter("n_shingles > 0").groupBy("h0", "h1", "n_shingles").agg(F.min("doc_id").alias("a"))
        equal = (described_docs.join(equal, ["h0", "h1", "n_shingles"]).filter("doc_id != a")
                 .select("a", F.col("doc_id").alias("b")))

        # about one signature for four shingles
        shingles = described_docs.agg(F.sum("n_shingles")).first()[0] or 0
        buckets = int(0.25 * shingles / BUCKET_SIGNATURES) + 1
        common = spark.sparkContext.broadcast(common_shingles(docs))
        met = materialise(docs.mapInPandas(_signature_rows(buckets, common), "bucket long, keys binary, docs binary")
                          .groupBy("bucket").applyInPandas(_shared, "a long, b long").distinct(), "met")
        links = materialise(_link_test(met, described_docs, docs).unionByName(equal), "links")
        labels = component_labels(links, "a", "b", "similar")
        for lo, hi in zip((0, *NEAREST), NEAREST):
            near = materialise(_blocks(met, labels, described_docs, buckets).groupBy("bucket")
                               .applyInPandas(_across(lo, hi), "a long, b long").distinct(), "near")
            found = _link_test(near.filter("b IS NOT NULL"), described_docs, docs)
            links = materialise(links.unionByName(found), "links")
            labels = component_labels(links, "a", "b", "similar")
            unfinished = near.filter("b IS NULL").select(F.col("a").alias("_unfinished"))
            if not unfinished.limit(1).count():
                break
            met = met.join(unfinished, F.col("a") == F.col("_unfinished"), "left_semi")
    return described_docs.join(labels, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("label", "doc_id").alias("component_id"))


def one_of_each_group(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The document of smallest key of every group of near duplicates, with all its columns."""
    groups = similar_text_groups(documents, key, text).filter("doc_id = component_id").select(F.col("doc_id").alias("_kept"))
    return documents.join(groups, F.col(key) == F.col("_kept"), "left_semi")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    return similar_text_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
