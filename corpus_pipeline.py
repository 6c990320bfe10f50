"""The corpus pipeline: from raw documents to token ids, one operator after another.

Each stage takes all documents that the one before it kept and returns those
it keeps, with the same columns; the last returns their token ids. Results are
written as Parquet between the stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketyard.llm import bpe, mixing, quality, repeated_text, similar_texts
from ticketyard.operators.keys import materialise

#: Share of the tokens left by the other stages that the mix keeps.
MIXED_SHARE = 0.9


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return quality.keep_good(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that of smallest id, of every group of near duplicates."""
    return similar_texts.one_of_each_group(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document with nothing left goes."""
    cut = repeated_text.without_repeated_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and lengths meet their target weights."""
    return mixing.mixed_sample(docs, MIXED_SHARE)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's token ids, as little-endian unsigned 32-bit integers, and their number."""
    encoded = bpe.encode_documents(docs, f"{os.environ['TOKENIZER_DIR']}/{bpe.VOCABULARY_FILE}")
    return encoded.select("doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"))


STAGES = [("quality rules", good_quality), ("n-gram Jaccard join", without_near_duplicates),
          ("suffix-array dedup", without_repeats), ("mixing to target weights", mixed),
          ("byte-pair encoding", token_ids)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
