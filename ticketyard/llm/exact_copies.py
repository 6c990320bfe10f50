"""Exact duplicates of whole texts, found with counting quotient filters and settled by comparing the texts.

Texts are equal when they are identical after every run of white space became
one space. Each task enters the 64-bit fingerprints of its texts into counting
quotient filters, one per slice of the fingerprint range. The filters of a
slice merge without loss by their sorted remainders, which gives the exact
number of texts behind each fingerprint. Only texts whose fingerprint counts
more than one are read again and compared byte by byte, so a chance collision
of fingerprints never makes two texts equal.

A NULL text counts as empty. Rows may repeat, keys too: every row is counted,
and ``without_copies`` keeps one row of each group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.keys import materialise

#: Texts per slice of the fingerprint range, on average; the number of slices follows the number of texts.
SLICE_TEXTS = 1 << 20
FILTER_SCHEMA = "slice long, occupied binary, run_ends binary, remainders binary, counts binary"


@dataclass
class QuotientFilter:
    """Fingerprints of one slice with their counts.

    A fingerprint's upper bits below the slice, its quotient, are a place in
    ``occupied``; its other bits are kept in ``remainders``, sorted within the
    run of their quotient. ``run_ends`` marks the last remainder of each run.
    """

    occupied: np.ndarray
    run_ends: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, counts: np.ndarray, width: int) -> QuotientFilter:
        """From distinct fingerprints of ``width`` bits in ascending order."""
        bits = min(width, max(3, int(len(fingerprints)).bit_length()))
        quotients = (fingerprints >> np.uint64(width - bits)).astype(np.int64)
        occupied = np.zeros(1 << bits, dtype=bool)
        occupied[quotients] = True
        return cls(occupied, np.diff(quotients, append=-1) != 0,
                   fingerprints & np.uint64((1 << (width - bits)) - 1), counts)

    def fingerprints(self, width: int) -> np.ndarray:
        """The fingerprints, in ascending order."""
        runs = np.cumsum(self.run_ends) - self.run_ends
        quotients = np.flatnonzero(self.occupied)[runs].astype(np.uint64)
        return (quotients << np.uint64(width - (len(self.occupied).bit_length() - 1))) | self.remainders

    def packed(self) -> dict[str, bytes]:
        return {"occupied": np.packbits(self.occupied).tobytes(), "run_ends": np.packbits(self.run_ends).tobytes(),
                "remainders": self.remainders.astype("<u8").tobytes(), "counts": self.counts.astype("<i8").tobytes()}

    @classmethod
    def unpacked(cls, occupied: bytes, run_ends: bytes, remainders: bytes, counts: bytes) -> QuotientFilter:
        kept = np.frombuffer(remainders, "<u8").astype(np.uint64)
        return cls(np.unpackbits(np.frombuffer(occupied, np.uint8)).astype(bool),
                   np.unpackbits(np.frombuffer(run_ends, np.uint8), count=len(kept)).astype(bool),
                   kept, np.frombuffer(counts, "<i8").astype(np.int64))


def counted(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints in ascending order and the sum of each one's counts."""
    order = np.argsort(fingerprints, kind="stable")  # merges runs that are sorted already
    fingerprints, counts = fingerprints[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], fingerprints[1:] != fingerprints[:-1]])[:len(fingerprints)])
    return fingerprints[first], np.add.reduceat(counts, first) if len(first) else counts


def merged(filters: list[QuotientFilter], width: int) -> QuotientFilter:
    """One filter with the fingerprints of all and the sums of their counts."""
    return QuotientFilter.of(*counted(np.concatenate([f.fingerprints(width) for f in filters]),
                                      np.concatenate([f.counts for f in filters])), width)


def _partition_filters(slice_bits: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Filters of one partition's fingerprints, one per slice."""
    width = 64 - slice_bits

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            fresh = batch["fingerprint"].to_numpy(dtype=np.int64).view(np.uint64)
            held, counts = counted(np.concatenate([held, fresh]),
                                   np.concatenate([counts, np.ones(len(fresh), np.int64)]))
        if not len(held):
            return
        slices = (held >> np.uint64(width)).astype(np.int64) if slice_bits else np.zeros(len(held), np.int64)
        held = held & np.uint64((1 << width) - 1)
        cuts = np.flatnonzero(np.diff(slices, prepend=-1))
        for a, b in zip(cuts, [*cuts[1:], len(held)]):
            yield pd.DataFrame([{"slice": slices[a], **QuotientFilter.of(held[a:b], counts[a:b], width).packed()}])
    return build


def repeated_fingerprints(fingerprints: DataFrame, slice_bits: int) -> DataFrame:
    """(fingerprint, copies) of every 64-bit value that column ``fingerprint`` holds more than once."""
    width = 64 - slice_bits

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        whole = merged([QuotientFilter.unpacked(r.occupied, r.run_ends, r.remainders, r.counts)
                        for r in group.itertuples()], width)
        often = whole.counts > 1
        high = np.uint64((int(group["slice"].iloc[0]) << width) & ((1 << 64) - 1))
        return pd.DataFrame({"fingerprint": (whole.fingerprints(width)[often] | high).view(np.int64),
                             "copies": whole.counts[often]})
    return (fingerprints.select("fingerprint").mapInPandas(_partition_filters(slice_bits), FILTER_SCHEMA)
            .groupBy("slice").applyInPandas(merge, "fingerprint long, copies long"))


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; NULL becomes empty."""
    # single spaces, by far the most frequent runs, stay untouched
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def copy_groups(documents: DataFrame, key: str = "doc_id", text: str = "text",
                fingerprint: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """(key, keep_id, group_size, text_sha256) for every row of ``documents``.

    ``keep_id`` is the smallest key among rows of equal text, ``group_size``
    their number. ``fingerprint`` turns a text into a 64-bit number; how well
    it spreads decides how many texts are compared, not the result.
    """
    texts = documents.select(F.col(key).alias("_key"), normalised(F.col(text)).alias("_text"))
    described = materialise(texts.select("_key", fingerprint(F.col("_text")).alias("fingerprint"),
                                         F.sha2(F.encode("_text", "UTF-8"), 256).alias("text_sha256")), "fingerprints")
    slice_bits = max(0, (described.count() // SLICE_TEXTS).bit_length())
    # stored, so that Spark knows its size: a small table is sent to the readers of the texts, and from a large one
    # they get a Bloom filter, so most unique texts are not shuffled (the condition is what makes Spark build it)
    repeated = materialise(repeated_fingerprints(described, slice_bits), "repeated").filter("copies > 1")
    # grouping by the text itself is the comparison of bytes; equal texts are combined before the shuffle
    settled = (texts.withColumn("fingerprint", fingerprint(F.col("_text")))
               .join(repeated.select("fingerprint"), "fingerprint", "left_semi")
               .groupBy("_text").agg(F.min("_key").alias("keep_id"), F.count("*").alias("group_size"))
               .filter("group_size > 1")
               # never NULL, or the join would make Spark test the digest of every text it reads
               .select(F.coalesce(F.sha2(F.encode("_text", "UTF-8"), 256), F.lit("")).alias("text_sha256"),
                       "keep_id", "group_size"))
    return described.join(settled, "text_sha256", "left").select(
        F.col("_key").alias(key), F.coalesce("keep_id", "_key").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), "text_sha256")


def without_copies(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of every group of equal texts, that of the smallest key, with all its columns."""
    groups = copy_groups(documents, key, text)
    kept = groups.filter(F.col(key).eqNullSafe(F.col("keep_id"))).select(
        F.col(key).alias("_kept"), F.col("text_sha256").alias("_sha256")).distinct()
    digest = F.sha2(F.encode(normalised(F.col(text)), "UTF-8"), 256)
    rows = documents.withColumn("_digest", digest)
    return (rows.join(kept, F.col(key).eqNullSafe(F.col("_kept")) & (F.col("_digest") == F.col("_sha256")), "left_semi")
            .dropDuplicates([key, "_digest"]).drop("_digest"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which document of equal text stays, and whether it is this one."""
    groups = copy_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return groups.select("doc_id", "keep_id", "group_size", kept, "text_sha256")
