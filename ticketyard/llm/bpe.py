"""Byte-pair encoding by forced boundaries, and decoding back to text.

Two adjacent bytes that never stand side by side inside any token of the
vocabulary can never end up in one token, so a cut between them is certain. A
text is split into the tokenizer's own words, each word is cut at its forced
boundaries, the fragments are encoded independently, and their ids are joined
(see ``pieces``).
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .pieces import byte_letters, library_tokenizer, read_vocabulary, text_encoder

VOCABULARY_FILE = "byte_bpe_50k.json"
#: Ids turned into text at a time, so that a very long text needs little memory.
DECODED_AT_ONCE = 1 << 20


class TextDecoder:
    """Turns ids of one byte-level vocabulary back into text."""

    def __init__(self, tokenizer_json: str):
        tokenizer = library_tokenizer(tokenizer_json)
        letters = byte_letters()
        spelled = {i: bytes(letters[c] for c in t) for t, i in tokenizer.get_vocab(with_added_tokens=False).items()}
        spelled |= {i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()}
        # all tokens' bytes in one array, with each token's place in it
        ordered = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.lengths = np.array([len(b) for b in ordered])
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)[:-1]])
        self.letters = np.frombuffer(b"".join(ordered), dtype=np.uint8)

    def decode(self, ids: bytes | None) -> str:
        """The text of little-endian unsigned 32-bit ids; bytes that are no UTF-8 become replacement characters."""
        every = np.frombuffer(ids or b"", dtype="<u4")
        parts = []
        for at in range(0, len(every), DECODED_AT_ONCE):
            part = every[at:at + DECODED_AT_ONCE]
            lengths = self.lengths[part]
            ends = np.cumsum(lengths)
            parts.append(self.letters[np.repeat(self.starts[part] - ends + lengths, lengths)
                                      + np.arange(ends[-1])].tobytes())
        return b"".join(parts).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def text_decoder(tokenizer_json: str) -> TextDecoder:
    return TextDecoder(tokenizer_json)


def encode_text(spark: SparkSession, text: str | Column, vocabulary_path: str) -> Column:
    """Ids of a whole text as a binary of little-endian unsigned 32-bit integers; NULL and empty text have none."""
    shared = spark.sparkContext.broadcast(read_vocabulary(spark, vocabulary_path))

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(list(text_encoder(shared.value).encode_all(texts)), dtype=object)
    return encode(text)


def decode_ids(spark: SparkSession, ids: str | Column, vocabulary_path: str) -> Column:
    """The text that a binary of ids (as ``encode_text`` makes it) stands for."""
    shared = spark.sparkContext.broadcast(read_vocabulary(spark, vocabulary_path))

    @F.pandas_udf("string")
    def decode(binaries: pd.Series) -> pd.Series:
        return binaries.map(text_decoder(shared.value).decode)
    return decode(ids)


def encode_documents(documents: DataFrame, vocabulary_path: str, text: str = "text") -> DataFrame:
    """``documents`` with a column ``ids`` in place of any of that name; every other column stays."""
    return documents.withColumn("ids", encode_text(documents.sparkSession, F.col(text), vocabulary_path))


def encoded_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token count, the SHA-256 of its ids, and that of the text decoded from them."""
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{VOCABULARY_FILE}"
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_documents(documents, path).select("doc_id", "ids")
    decoded = encoded.withColumn("decoded", decode_ids(spark, "ids", path))
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
