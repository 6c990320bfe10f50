"""Exact duplicates against plain grouping of normalised texts, also with fingerprints that collide."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticketyard.llm.exact_copies import QuotientFilter, copy_groups, counted, merged, without_copies

# Made-up texts: copies that differ in white space only, empty and missing texts, a very long one, and other letters.
TEXTS = ["a b", "a  b", "a\tb", "a b", " a b", "a b ", None, "", " ", "\n\r", "é", "é", "x " * 60_000, "x\n" * 60_000, "A b"]


def expected(rows):
    groups = {}
    for key, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(key)
    return sorted((key, min(keys), len(keys), hashlib.sha256(text.encode()).hexdigest())
                  for text, keys in groups.items() for key in keys)


@pytest.mark.parametrize("fingerprint", [F.xxhash64, lambda text: F.pmod(F.xxhash64(text), F.lit(3)), lambda text: F.lit(-1).cast("long")])
def test_groups_are_those_of_equal_texts_however_fingerprints_collide(spark, fingerprint):
    rows = [(i, TEXTS[i * i % len(TEXTS)]) for i in range(200)] + [(1000 + i, f"own text {i}") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    assert sorted(map(tuple, copy_groups(docs, fingerprint=fingerprint).collect())) == expected(rows)


def test_one_row_of_each_group_stays_with_all_its_columns(spark):
    rows = [(3, "a b", "u"), (1, "a  b", "v"), (1, "a  b", "v"), (None, "c", "w"), (None, "c", "w"), (7, None, None), (8, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id string")
    kept = without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, [(1, "a  b", "v"), (None, "c", "w"), (7, None, None)]))
    assert without_copies(docs.limit(0)).count() == 0


@pytest.mark.parametrize("width", [64, 61])
def test_filters_of_any_split_merge_to_the_same_counts(width):
    random = np.random.default_rng(3)
    every = random.integers(0, 1 << width, 500, dtype=np.uint64, endpoint=False)[random.zipf(1.3, 5000) % 500]
    parts = np.array_split(every, [0, 1, 700, 4000])
    filters = [QuotientFilter.of(*counted(p, np.ones(len(p), np.int64)), width) for p in parts]
    whole = merged([QuotientFilter.unpacked(**f.packed()) for f in filters], width)
    values, counts = np.unique(every, return_counts=True)
    assert (whole.fingerprints(width) == values).all() and (whole.counts == counts).all()
