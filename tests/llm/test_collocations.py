"""Collocations against plain counting of phrases."""

import re
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ticketyard.llm import collocations as co


def expected(rows, longest=3, least=10, most=2000):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, *words[i:i + size]) for i in range(len(words) - size + 1))
    candidates = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    found = []
    for (lang, *words), a in candidates.items():
        covered = any(other[0] == lang and len(other) > len(words) + 1 and 100 * b >= 50 * a
                      and any(list(other[i:i + len(words)]) == words for i in range(1, len(other) - len(words) + 1))
                      for other, b in candidates.items())
        if not covered:
            score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k in range(1, len(words)) for l, r in
                                 [(counts[(lang, *words[:k])], counts[(lang, *words[k:])])])
            found.append((lang, " ".join(words), a, l, r, total[lang], score))
    found.sort(key=lambda x: (x[0], -x[6], -x[2], x[1].encode()))
    ranks = Counter()
    return [(x[0], ranks.update([x[0]]) or ranks[x[0]], *x[1:]) for x in found if ranks[x[0]] < most]


def made_up_rows():
    """Made-up texts: few words, so that phrases repeat, with every separator, other letters, and odd texts."""
    random = np.random.default_rng(5)
    words = ["new", "York", "NEW", "a", "é", "É", "\xa0", "of", "the", "x" * 90, "12"]
    between = [" ", " ", " ", "  ", "\t", ". ", ",", ";", ":", "!", "?", "\n", "\r", "\x0b", "\x0c"]
    rows = [(["en", "fr", None, "und"][i % 4],
             "".join(w + s for w, s in zip(random.choice(words, n), random.choice(between, n))))
            for i, n in enumerate(random.integers(1, 60, 300))]
    return [*rows, ("en", None), ("en", ""), ("en", " . "), ("de", "alone"), ("en", "again and " * 20_000),
            ("fr", "of the of the " * 300)]


@pytest.mark.parametrize("longest, heavy", [(3, 1e-4), (2, 1e-4), (4, 0.01), (3, 0.5)])
def test_counts_scores_and_ranks_are_those_of_plain_counting(spark, monkeypatch, longest, heavy):
    monkeypatch.setattr(co, "BUCKET_SUFFIXES", 20_000)
    monkeypatch.setattr(co, "HEAVY_SHARE", heavy)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5).withColumn("phrase", F.lit("clash"))
    found = co.strongest(co.collocations(docs, longest=longest))
    found = found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    assert sorted(map(tuple, found.collect())) == sorted(expected(rows, longest))


def test_an_empty_table_has_no_collocations(spark):
    assert co.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


@pytest.mark.parametrize("whole", [False, True])
def test_sorted_partitions_count_weighted_suffixes(whole):
    random = np.random.default_rng(1)
    words = random.integers(1, 5, (3, 400)).astype(np.uint64)
    words[2, ::3] = 0
    number = random.integers(1, 4, 400)
    counts = Counter()
    for column, n in zip(words.T.tolist(), number.tolist()):
        used = [w for w in column if w]
        for size in ([len(used)] if whole else range(2, len(used) + 1)):
            counts[tuple(used[:size])] += n
    found = {tuple(p): n for w, c in co.frequent_phrases(words, number, 20, whole)
             for p, n in zip(w.T.tolist(), c.tolist())}
    assert found == {p: n for p, n in counts.items() if n >= 20}


def test_a_task_holds_few_words_at_a_time():
    texts = [" ".join(f"w{(i * j) % 9973}" for j in range(1, 2001)) for i in range(1, 1101)]  # 2.2 million words
    batches = (pd.DataFrame({"text": texts[i:i + 50], "lang": "en"}) for i in range(0, len(texts), 50))
    tracemalloc.start()
    try:
        for _ in co._suffix_rows(10, 3, np.zeros(0, np.uint64))(batches):
            pass
        assert tracemalloc.get_traced_memory()[1] < 330_000_000
    finally:
        tracemalloc.stop()
