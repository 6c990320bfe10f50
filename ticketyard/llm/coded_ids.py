"""Token ids of a corpus stored in document order, compressed by a range asymmetric numeral system (rANS).

One table of symbol frequencies, counted over all documents, serves every
block. A block holds whole documents and is coded independently: its ids are
dealt out to ``LANES`` interleaved coders that step together, which numpy does
for all lanes at once. Each block stores the final state of every lane as the
checkpoint decoding starts from, its place in the whole sequence of ids, and a
checksum, so blocks can be read and checked in parallel.

Files: ``frequencies`` (one row per id in use) and ``blocks`` (one row per
block), both Parquet, so any store that Spark writes to can hold them.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.keys import materialise
from ..session import scratch_path
from .pieces import library_tokenizer, read_vocabulary, text_encoder

VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 2
#: Ids after which a block ends with its current document, and the coders that share a block.
BLOCK_IDS = 1 << 18
LANES = 1024
#: Frequencies are scaled to a sum of 2 to this power; a state lies between 2**31 and 2**63.
SCALE_BITS = 20
LOWEST = 1 << 31

BLOCK_SCHEMA = ("shard int, block int, first_id long, n_ids long, doc_ids array<long>, lengths array<long>, "
                "checkpoint binary, coded binary, crc32 long")


class FrequencyTable:
    """Scaled frequencies of the ids in use, for coding and decoding."""

    def __init__(self, ids: list[int], counts: list[int]):
        order = np.argsort(ids)
        self.ids = np.asarray(ids, dtype=np.int64)[order]
        counts = np.asarray(counts, dtype=np.float64)[order]
        total = 1 << SCALE_BITS
        if len(counts) > total:
            raise ValueError("more different ids than the frequency scale can tell apart")
        share = np.maximum(1, np.floor(counts / max(counts.sum(), 1) * (total - len(counts))).astype(np.int64))
        share[np.argmax(share)] += total - share.sum()
        self.share = share.astype(np.uint64)
        self.start = np.concatenate([[0], np.cumsum(share)[:-1]]).astype(np.uint64)
        self.place = np.full(int(self.ids[-1]) + 1, -1, dtype=np.int64)
        self.place[self.ids] = np.arange(len(self.ids))

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The final lane states and the coded words of a block."""
        at = self.place[ids]
        share, start = self.share[at], self.start[at]
        states = np.full(LANES, LOWEST, dtype=np.uint64)
        limit_shift, bits = np.uint64(63 - SCALE_BITS), np.uint64(SCALE_BITS)
        words = []
        for row in range((len(ids) - 1) // LANES * LANES, -1, -LANES):
            f, c = share[row:row + LANES], start[row:row + LANES]
            x = states[:len(f)]
            full = x >= f << limit_shift
            words.append(x[full].astype("<u4").tobytes())
            x = np.where(full, x >> np.uint64(32), x)
            quotient, rest = np.divmod(x, f)
            states[:len(f)] = (quotient << bits) + rest + c
        return states.astype("<u8").tobytes(), b"".join(reversed(words))

    def decode(self, n_ids: int, checkpoint: bytes, coded: bytes) -> np.ndarray:
        """The ids of a block."""
        if not hasattr(self, "symbol"):
            self.symbol = np.repeat(np.arange(len(self.ids)), self.share.astype(np.int64))
        states = np.frombuffer(checkpoint, dtype="<u8").astype(np.uint64)
        words = np.frombuffer(coded, dtype="<u4").astype(np.uint64)
        at, mask, bits = 0, np.uint64((1 << SCALE_BITS) - 1), np.uint64(SCALE_BITS)
        places = np.empty(n_ids, dtype=np.int64)
        for row in range(0, n_ids, LANES):
            x = states[:min(LANES, n_ids - row)]
            slot = x & mask
            symbol = self.symbol[slot]
            places[row:row + LANES] = symbol
            x = self.share[symbol] * (x >> bits) + slot - self.start[symbol]
            low = np.flatnonzero(x < LOWEST)
            x[low] = (x[low] << np.uint64(32)) | words[at:at + len(low)]
            at += len(low)
            states[:len(x)] = x
        return self.ids[places]


def encode_ids(documents: DataFrame, vocabulary_path: str, key: str, text: str, end_id: int) -> tuple[DataFrame, str]:
    """(key, ids) of all documents, each closed by ``end_id``, and the numpy type of the ids: two bytes if all fit."""
    vocabulary = read_vocabulary(documents.sparkSession, vocabulary_path)
    largest = max(end_id, *library_tokenizer(vocabulary).get_vocab().values())
    kind, shared = "<u2" if largest < 1 << 16 else "<u4", documents.sparkSession.sparkContext.broadcast(vocabulary)
    end = np.asarray([end_id], dtype=kind).tobytes()

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([ids + end for ids in text_encoder(shared.value, kind).encode_all(texts)], dtype=object)
    return documents.select(F.col(key).alias("key"), encode(F.col(text)).alias("ids")), kind


def count_ids(encoded: DataFrame, kind: str) -> DataFrame:
    """(id, n): how often each id occurs in all documents."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for i in range(0, len(batch), 1000):
                found = np.bincount(np.frombuffer(b"".join(batch["ids"][i:i + 1000]), dtype=kind), minlength=len(counts))
                found[:len(counts)] += counts
                counts = found
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"id": used, "n": counts[used]})
    return encoded.select("ids").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_coded(documents: DataFrame, path: str, vocabulary_path: str, key: str = "doc_id", text: str = "text",
                end_id: int = END_ID) -> None:
    """Write the ids of all documents, each closed by ``end_id``, in ascending order of ``key``.

    Texts are encoded once. Their ids, far smaller than the texts, are stored, counted, sorted by key and coded.
    """
    spark = documents.sparkSession
    encoded, kind = encode_ids(documents, vocabulary_path, key, text, end_id)
    encoded = materialise(encoded, "plain-ids")
    count_ids(encoded, kind).coalesce(1).write.parquet(f"{path}/frequencies")
    frequencies = spark.sparkContext.broadcast(read_frequencies(spark, path))

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, block, first = TaskContext.get().partitionId(), 0, 0
        keys, parts, size = [], [], 0

        def closed() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(parts), dtype=kind).astype("<u4")
            checkpoint, coded = frequencies.value.encode(ids)
            return pd.DataFrame([{"shard": shard, "block": block, "first_id": first, "n_ids": len(ids), "doc_ids": keys,
                                  "lengths": [len(p) // np.dtype(kind).itemsize for p in parts],
                                  "checkpoint": checkpoint, "coded": coded, "crc32": zlib.crc32(ids.tobytes())}])
        for batch in batches:
            for doc, ids in zip(batch["key"], batch["ids"]):
                keys.append(doc)
                parts.append(ids)
                size += len(ids) // np.dtype(kind).itemsize
                if size >= BLOCK_IDS:
                    yield closed()
                    keys, parts, block, first, size = [], [], block + 1, first + size, 0
        if parts:
            yield closed()
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (encoded.repartitionByRange(shards, "key").sortWithinPartitions("key")
     .mapInPandas(blocks, BLOCK_SCHEMA).write.parquet(f"{path}/blocks"))


def read_frequencies(spark: SparkSession, path: str) -> FrequencyTable | None:
    """The shared table: one entry per id in use, so the vocabulary bounds it. None if there are no ids."""
    rows = spark.read.parquet(f"{path}/frequencies").collect()
    return FrequencyTable([r["id"] for r in rows], [r["n"] for r in rows]) if rows else None


def read_coded(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every stored document; a block that fails its checksum raises an error."""
    frequencies = spark.sparkContext.broadcast(read_frequencies(spark, path))
    stored = spark.read.parquet(f"{path}/blocks")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = stored.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                ids = frequencies.value.decode(b.n_ids, b.checkpoint, b.coded).astype("<u4").tobytes()
                if zlib.crc32(ids) != b.crc32:
                    raise ValueError(f"block {b.block} of shard {b.shard} is damaged")
                ends = np.cumsum(b.lengths)
                starts = ends - b.lengths
                yield pd.DataFrame({"doc_id": b.doc_ids, "start": b.shard_start + b.first_id + starts,
                                    "n_tokens": b.lengths,
                                    "ids": [ids[4 * s:4 * e] for s, e in zip(starts.tolist(), ends.tolist())]})
    return stored.join(shards, "shard").mapInPandas(documents, "doc_id long, start long, n_tokens long, ids binary")


def stored_token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                     path: str | None = None) -> DataFrame:
    """Store every document's ids and read them back: where each begins, how many there are, and their CRC-32."""
    path = path or scratch_path(spark, "coded-ids")
    vocabulary = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{VOCABULARY_FILE}"
    write_coded(spark.read.parquet(f"{data_dir}/documents.parquet"), path, vocabulary)
    return read_coded(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
