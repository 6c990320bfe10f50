"""Expected tokens meet every marginal's target, and the draw follows the probabilities."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ticketyard.llm.mixing import (KEPT_SHARE, TEMPERED, mixed_sample, rake, sampling, sampling_probabilities,
                                   tempered_targets)


def filled(have, exponent, share):
    """Targets in proportion to tempered weights, found by taking out one used-up value after another."""
    targets, left = {}, share * sum(have.values())
    rest = {c: n ** exponent for c, n in have.items()}
    while rest:
        rate = left / sum(rest.values())
        short = [c for c in rest if have[c] < rate * rest[c]]
        if not short:
            return targets | {c: rate * w for c, w in rest.items()}
        for c in short:
            targets[c] = have[c]
            left -= have[c]
            del rest[c]
    return targets


def test_targets_of_small_values_go_to_the_others(spark):
    have = {"hot": 600_000, "a": 9000, "b": 800, "c": 70, None: 5}
    cells = spark.createDataFrame([(s, n) for s, n in have.items()] + [("none", 0)], "source string, tokens long")
    for share in (0.5, 0.9, 1.0):
        got = {r["source"]: r["target_source"] for r in tempered_targets(cells, {"source": 0.5}, share).collect()}
        assert got.pop("none") == 0
        want = filled(have, 0.5, share)
        assert got.keys() == want.keys() and all(abs(got[c] - want[c]) < 1e-6 * want[c] for c in want)
        assert abs(sum(got.values()) - share * sum(have.values())) < 1


def test_targets_out_of_reach_are_told(spark):
    cells = spark.createDataFrame([("a", "x", 10, 1.0, 9.0), ("b", "y", 10, 9.0, 1.0)],
                                  "p string, q string, tokens long, target_p double, target_q double")
    with pytest.warns(UserWarning, match="missed"):
        assert rake(cells, ["p", "q"]).count() == 2


def test_known_token_counts_are_used(spark):
    docs = spark.createDataFrame([(i, "x", "s", "en", 7 * i) for i in range(5)],
                                 "doc_id long, text string, source string, lang string, counted int")
    assert sorted(r[0] for r in sampling(docs, tokens=F.col("counted")).select("_mix.tokens").collect()) == [0, 7, 14, 21, 28]


def test_marginals_meet_their_targets(spark, tmp_path):
    rows = [(i, "x" * (40 + 37 * i % 9000), "ab c"[i % 4], ["en", "de", None][i % 3 if i % 7 else 0], 0) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, tokens int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    out = sampling_probabilities(spark, str(tmp_path)).collect()
    assert len(out) == len(rows)
    total = sum(r["tokens"] for r in out)
    for column, exponent in TEMPERED.items():
        have, expected = Counter(), Counter()
        for r in out:
            have[r[column]] += r["tokens"]
            expected[r[column]] += r["tokens"] * r["probability"]
        for c, target in filled(have, exponent, KEPT_SHARE).items():
            assert abs(expected[c] - target) <= 0.002 * target, (column, c)
    drawn = sum(r["tokens"] for r in out if r["sampled"])
    assert abs(drawn - KEPT_SHARE * total) < 0.05 * total
    assert mixed_sample(docs).columns == docs.columns
    assert mixed_sample(docs).count() == sum(r["sampled"] for r in out)


def test_missing_values_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, None, None, None), (2, "", "a", "en"), (2, "abc", None, "en")],
                                 "doc_id long, text string, source string, lang string")
    assert sampling(docs).count() == 3
    assert sampling(docs.limit(0)).count() == 0
