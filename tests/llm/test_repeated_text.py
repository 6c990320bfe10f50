"""Removed bytes equal those of a plain search for earlier strings."""

import hashlib
import random

import numpy as np

from ticketyard.llm import repeated_text
from ticketyard.llm.repeated_text import LENGTH, repeats_removed, without_repeated_passages, without_repeats
from ticketyard.session import BATCH_BYTES

from .conftest import ODD_TEXTS


def plain(texts):
    first, out = {}, {}
    for doc in sorted(texts):
        data = (texts[doc] or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - LENGTH + 1):
            if first.setdefault(data[i:i + LENGTH], doc) < doc:
                gone[i:i + LENGTH] = b"\1" * LENGTH
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def made_up_texts():
    r = random.Random(8)
    letters = lambda n: "".join(r.choice("abcdé ") for _ in range(n))
    passages = [letters(r.choice((49, 50, 51, 60, 120, 400))) for _ in range(12)]
    texts = [*ODD_TEXTS, "ab" * 200, "ab" * 90, "a" * 50, "a" * 49]
    for _ in range(120):
        parts = [r.choice(passages)[r.randrange(20):] if r.random() < 0.6 else letters(r.randrange(200)) for _ in range(4)]
        texts.append("".join(parts))
    return dict(zip(r.sample(range(1000), len(texts)), texts))


def test_both_comparisons_of_contexts_find_the_same_strings():
    r = random.Random(3)
    for letters in ("ab", "abcdefgh"):
        for _ in range(100):
            contexts, leads = [], []
            plain_text = [r.choice(letters) for _ in range(82)]
            for _ in range(r.randrange(1, 12)):
                changed = plain_text.copy()
                for _ in range(r.randrange(4)):
                    changed[r.choice([*range(32), *range(50, 82)])] = r.choice(letters)
                lead, after = r.randrange(33), r.randrange(50, 83)
                after = max(after, 32 - lead + 50)
                contexts.append("".join(changed[32 - lead:after]).encode())
                leads.append(lead)
            docs, leads = np.array([r.randrange(9) for _ in contexts]), np.array(leads)
            sorted_, hashed = (sorted(zip(*map(np.ndarray.tolist, f))) for f in (
                repeated_text._smaller_elsewhere(contexts, leads, np.full(len(contexts), 7), docs),
                repeated_text._smaller_by_hash(contexts, leads, docs)))
            assert sorted_ == hashed


def test_removed_bytes_equal_a_plain_search(spark, tmp_path):
    texts = made_up_texts()
    spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, kept string").repartition(
        4).write.parquet(f"{tmp_path}/documents.parquet")
    out = {r["doc_id"]: tuple(r)[1:] for r in repeats_removed(spark, str(tmp_path)).collect()}
    want = plain(texts)
    assert {i: (out[i], w) for i, w in want.items() if out[i] != w} == {}
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = without_repeated_passages(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, w in want.items() if w[0] > w[1] or not w[1]}
    assert without_repeated_passages(docs.limit(0)).count() == 0


def test_no_group_holds_all_contexts_of_a_line_with_many_continuations(spark, tmp_path, monkeypatch):
    r = random.Random(6)
    letters = lambda n: "".join(r.choice("abcdefgh") for _ in range(n))
    line = letters(90)
    texts = {i: letters(r.randrange(40)) + line + letters(60) for i in range(300)}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    most, compared = 5000, repeated_text._compared

    def limited(group):
        assert group["bytes"].map(len).groupby(group["anchor"]).sum().max() <= most
        return compared(group)
    monkeypatch.setattr(repeated_text, "SPREAD_FROM", most, raising=False)
    monkeypatch.setattr(repeated_text, "_compared", limited)
    out = {row["doc_id"]: tuple(row)[1:] for row in repeats_removed(spark, str(tmp_path)).collect()}
    assert out == plain(texts)


def test_a_text_longer_than_a_stretch(monkeypatch):
    r = random.Random(1)
    text = bytes(r.choice(b"abcdefgh") for _ in range(5000))
    whole = {p for found in repeated_text.anchors([text]) for p in found[1].tolist()}
    monkeypatch.setattr(repeated_text, "BYTES_AT_ONCE", 700)
    number, place, begin, end = (np.concatenate(x) for x in list(zip(*repeated_text.anchors([b"short", text, text[:60]])))[:4])
    assert set(place[number == 1].tolist()) == whole
    for i, length in ((1, len(text)), (2, 60)):
        assert sum((end - begin - LENGTH + 1)[number == i]) == length - LENGTH + 1


def test_texts_reach_tasks_in_small_batches(spark, monkeypatch):
    seen, stored = set(), repeated_text.materialise
    monkeypatch.setattr(repeated_text, "materialise", lambda df, label: seen.add(
        int(spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch").rstrip("b"))) or stored(df, label))
    without_repeats(spark.createDataFrame([(1, "a passage " * 9), (2, "a passage " * 9)], "doc_id long, text string"))
    assert seen == {BATCH_BYTES}
