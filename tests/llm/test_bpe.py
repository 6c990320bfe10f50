"""Encoding equals the tokenizers library's, and decoding gives the text back."""

import hashlib
import random

import numpy as np

from ticketyard.llm.bpe import VOCABULARY_FILE, encode_documents, encoded_digests
from ticketyard.llm.pieces import library_tokenizer, text_encoder

from .conftest import ODD_TEXTS

EVERY_BMP = ["".join(f"a{chr(c)}b {chr(c)}" for c in range(at, at + 256) if not 0xD800 <= c < 0xE000)
             for at in range(0, 0x10000, 256)]

# Made-up words of thousands of letters without a blank: runs, repeats, digests and nucleotides.
LONG_WORDS = ["a" * 4097, "ab" * 3000, "aab" * 2000, "漢字仮名" * 900, "-=" * 999 + "-" * 77,
              *("".join(random.Random(n).choices(letters, k=6000)) for n, letters in enumerate(
                  ["acgt", "0123456789abcdef", "aAbBcCdDeE", "etaoinshrdlu"]))]


def test_ids_equal_the_librarys(tokenizer_dir):
    for name in (VOCABULARY_FILE, "word_bpe_49k.json"):
        text = open(f"{tokenizer_dir}/{name}", encoding="utf-8").read()
        texts = [*ODD_TEXTS, *EVERY_BMP, *LONG_WORDS]
        for t, ids in zip(texts, text_encoder(text).encode_all(texts), strict=True):
            want = library_tokenizer(text).encode(t or "", add_special_tokens=False).ids
            assert np.frombuffer(ids, dtype="<u4").tolist() == want, (name, t and t[:40])


def test_forced_boundaries_lie_inside_no_token(tokenizer_dir):
    merger = text_encoder(open(f"{tokenizer_dir}/{VOCABULARY_FILE}", encoding="utf-8").read()).merger
    cut = lambda word: merger.cuts(np.frombuffer(word, dtype=np.uint8)).any()
    assert cut(b"!a") and cut(b"a b") and not cut(b"hello") and not cut(b" the")


def test_texts_come_back(spark, tokenizer_dir, tmp_path):
    rows = [(i, t, "extra") for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    out = {r["doc_id"]: r for r in encoded_digests(spark, str(tmp_path), tokenizer_dir).collect()}
    assert len(out) == len(rows)
    for i, t, _ in rows:
        assert out[i]["decoded_sha256"] == hashlib.sha256((t or "").encode()).hexdigest(), t
    assert out[0]["n_tokens"] == 0
    assert encode_documents(docs.limit(0), f"{tokenizer_dir}/{VOCABULARY_FILE}").count() == 0
