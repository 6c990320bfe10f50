"""Groups of near duplicates equal those of a plain comparison of all pairs."""

import random
import re
import tracemalloc

import numpy as np
import pandas as pd

from ticketyard.llm import similar_texts
from ticketyard.llm.similar_texts import one_of_each_group, signatures, similar_text_groups

from .conftest import ODD_TEXTS


def plain(texts):
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return [(len(s), label[i]) for i, s in enumerate(sets)]


def made_up_texts():
    r = random.Random(5)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(4))
    passage = " ".join(word() for _ in range(60))
    texts = [*ODD_TEXTS, "A b", "a B", "a b c d", "one two three four five six", "One two three four five six"]
    for size in (6, 9, 14, 25, 60, 130, 300, 700):
        for _ in range(5):
            base = [word() for _ in range(size)]
            texts.append(" ".join(base) + " " + passage)
            for changes in (0, 1, 1, 2, 3, max(1, size // 40), max(1, size // 30), size // 20):
                copy = list(base)
                for _ in range(changes):
                    at = r.randrange(len(copy))
                    copy[at:at + 1] = r.choice([[word()], [], [copy[at], word()]])
                texts.append(" ".join(copy))
    r.shuffle(texts)
    return texts


def test_groups_equal_those_of_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, label int").repartition(5)
    out = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_text_groups(docs).collect()}
    want = plain(texts)
    assert {i: w for i, w in enumerate(want) if out[i] != w} == {}
    assert len({w[1] for w in want}) < len(texts) - 50
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {w[1] for w in want}


def test_an_empty_table_has_no_groups(spark):
    assert similar_text_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_similar_sets_that_fill_one_part_share_a_signature():
    r = np.random.default_rng(4)
    for size in range(3, 60):
        for _ in range(20):
            larger = r.integers(0, 1 << 34, size + size // 3, dtype=np.uint64)  # the upper bits, all 0, choose the part
            keys, of = signatures(np.concatenate([larger[:size], larger]), np.array([size, len(larger)]))
            assert len(np.intersect1d(keys[of == 0], keys[of == 1])), size


def test_a_task_holds_few_signatures_at_a_time():
    texts = [" ".join(f"w{(i * j) % 9973}" for j in range(1, 2001)) for i in range(1, 1101)]
    batches = (pd.DataFrame({"doc_id": range(i, i + 50), "text": texts[i:i + 50]}) for i in range(0, len(texts), 50))
    tracemalloc.start()
    try:
        for _ in similar_texts._signature_rows(10)(batches):
            pass
        assert tracemalloc.get_traced_memory()[1] < 60_000_000
    finally:
        tracemalloc.stop()


def test_a_passage_that_many_texts_share_brings_none_of_them_together():
    r = np.random.default_rng(6)
    passage = np.sort(r.integers(0, 1 << 62, 60, dtype=np.uint64))
    sets = [np.sort(np.concatenate([passage, r.integers(0, 1 << 63, 40, dtype=np.uint64)])) for _ in range(50)]
    common = passage, np.full(len(passage), 9, np.uint8)
    keys, of = signatures(np.concatenate(sets), np.full(50, 100), common)
    assert len(np.unique(keys)) == len(keys) == 50 * 26


def test_similar_sets_share_a_signature_whichever_shingles_are_common():
    r = np.random.default_rng(7)
    for size in range(1, 80):
        larger = np.sort(r.integers(0, 1 << 63, size + size // 3, dtype=np.uint64))
        smaller = np.sort(r.choice(larger, size, replace=False))
        known = np.sort(r.choice(larger, len(larger) // 2, replace=False))
        keys, of = signatures(np.concatenate([smaller, larger]), np.array([size, len(larger)]),
                              (known, r.integers(1, 99, len(known)).astype(np.uint8)))
        assert len(np.intersect1d(keys[of == 0], keys[of == 1])), size
