"""Measurements equal a plain count over made-up texts; verdicts and ablations follow from the bits."""

import re
from collections import Counter

from ticketyard.llm.quality import POLICIES, RULES, ablations, keep_good, quality_verdicts, rule_ledger, rule_mask

from .conftest import ODD_TEXTS

LATER = ["a b c a b c d", "x\nx\n\n \nx y", "# $ <a>|b|\n# $", "one two three four one two three", "A! B! " * 40,
         " ".join(f"w{i}" for i in range(60)), "a\x0bb\x0cc a\x0bb c", "é é é é é é", " no break "]


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def frame(spark):
    return spark.createDataFrame(list(enumerate([*ODD_TEXTS, *LATER])), "doc_id long, text string")


def test_measurements_equal_a_plain_count(spark, tmp_path):
    frame(spark).withColumnRenamed("text", "t").selectExpr("doc_id", "t AS text", "1 AS n_words").write.parquet(
        f"{tmp_path}/documents.parquet")
    out = {r["doc_id"]: r for r in quality_verdicts(spark, str(tmp_path)).collect()}
    for i, text in enumerate([*ODD_TEXTS, *LATER]):
        r, want = out[i], plain(text)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want, text
        assert r["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r["base_failed"] and r["kept"])
    assert out[len(ODD_TEXTS) + 5]["kept"]


def test_filter_and_ablations_agree_with_the_ledger(spark):
    docs = frame(spark).selectExpr("*", "'x' AS failed", "7 AS n_words")
    ledger = rule_ledger(docs).collect()
    for policy, rules in POLICIES.items():
        kept = {r["doc_id"] for r in keep_good(docs, policy).collect()}
        assert kept == {r["doc_id"] for r in ledger if r["failed"] & rule_mask(rules) == 0}
    for r in ablations(rule_ledger(docs)).collect():
        mask, bit = rule_mask(POLICIES[r["policy"]]), rule_mask([r["rule"]])
        assert r["failing"] == sum(bool(x["failed"] & bit) for x in ledger)
        assert r["kept_without_it"] == sum(x["failed"] & mask == bit for x in ledger)
    assert keep_good(docs.limit(0)).count() == 0
    assert len(RULES) < 63
