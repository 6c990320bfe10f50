"""Stored ids come back exactly, in document order."""

import zlib

import numpy as np
import pytest

from ticketyard.llm.coded_ids import VOCABULARY_FILE, FrequencyTable, stored_token_ids, write_coded
from ticketyard.llm.pieces import library_tokenizer

from .conftest import ODD_TEXTS


@pytest.mark.parametrize("n", [1, 5, 1023, 1024, 1025, 70_001])
def test_a_block_decodes_to_its_ids(n):
    ids = (np.random.default_rng(n).zipf(1.3, n) % 49_000).astype(np.int64)
    used, counts = np.unique(ids, return_counts=True)
    table = FrequencyTable(used.tolist(), counts.tolist())
    checkpoint, coded = table.encode(ids)
    assert (table.decode(n, checkpoint, coded) == ids).all()
    if n > 70_000:
        assert len(coded) < 2 * n


def test_stored_ids_equal_the_librarys(spark, tokenizer_dir, tmp_path):
    rows = [(7 * (i + 1) % 61, t, "extra") for i, t in enumerate(ODD_TEXTS * 3)]
    spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet")
    out = {r["doc_id"]: r for r in stored_token_ids(spark, str(tmp_path), tokenizer_dir).collect()}
    tokenizer = library_tokenizer(open(f"{tokenizer_dir}/{VOCABULARY_FILE}", encoding="utf-8").read())
    start = 0
    for doc, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        r = out[doc]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_an_empty_table_is_stored_and_read(spark, tokenizer_dir, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert stored_token_ids(spark, str(tmp_path), tokenizer_dir).count() == 0
