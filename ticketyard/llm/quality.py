"""Quality rules over whole texts, kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements
and one bit per failed rule, so any policy (a named set of rules) can be
applied later with a bitwise AND, and the effect of leaving a rule out can be
counted without reading a text again. Everything is built from Spark's own
functions.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
WINDOW = 3

# Rule -> the condition under which a document fails it. A rule's place gives its bit; add new ones at the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 15 * n_words",
    "exclamations": "100 * n_exclamations > 30 * n_words",
    "no_lower_case": "all_upper",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "long_words": "word_chars > 20 * n_words",
}
BASE_RULES = ("few_words", "repeated_words")
# Versioned policies: the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {"base": BASE_RULES, "strict-1": tuple(RULES)}
CURRENT_POLICY = "strict-1"


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """Runs of characters other than the six ASCII white-space characters; none for NULL."""
    spaced = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE[1:]:
        spaced = F.replace(spaced, F.lit(character), F.lit(" "))
    return F.array_remove(F.split(spaced, " ", -1), "")  # a single character is split without a regular expression


def repeated_words(words: Column) -> Column:
    """Number of words inside 3-word windows that occur at least twice, first occurrences included."""
    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = _with(ordered, lambda s: F.filter(s, lambda x, i: (
            (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"]))))
        starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
        total = F.aggregate(
            starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda a, p: F.struct((a["n"] + p + WINDOW - F.greatest(a["end"], p)).alias("n"),
                                  (p + WINDOW).alias("end")))
        # most texts repeat no window, and those need no sorting
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), total["n"]).otherwise(0)

    windows = F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))),
                          lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return _with(windows, covered)


def measurements(text: Column) -> Column:
    """A struct of everything the rules look at, over the whole text; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.length(F.btrim(x, F.lit(WHITE_SPACE))) > 0)

    def measured(x: Column) -> Column:
        words, own_lines = x["words"], x["lines"]
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size(own_lines) - F.size(F.array_distinct(own_lines))).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(own_lines).cast("long").alias("n_lines"),
            (F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))).cast("long").alias("n_exclamations"),
            (text.rlike(r"\p{Lu}") & ~text.rlike(r"\p{Ll}")).alias("all_upper"))
    return _with(F.struct(words_of(text).alias("words"), lines.alias("lines")), measured)


def rule_mask(rules: Iterable[str]) -> int:
    """The bits of the named rules."""
    places = list(RULES)
    return sum(1 << places.index(r) for r in set(rules))


def failure_bits() -> Column:
    """One bit for every rule that a row of measurements fails."""
    bits = [F.when(F.expr(condition), F.lit(1 << place)).otherwise(0) for place, condition in enumerate(RULES.values())]
    return sum(bits, F.lit(0)).cast("long")


def rule_ledger(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, the measurements, and ``failed``, a bit for every rule it fails."""
    measured = documents.select(F.col(key), measurements(F.col(text)).alias("_m")).select(key, "_m.*")
    return measured.withColumn("failed", failure_bits())


def passes(failed: Column, rules: Iterable[str]) -> Column:
    """Whether a document with these failure bits is kept by a policy of the given rules."""
    return failed.bitwiseAND(F.lit(rule_mask(rules))) == 0


def keep_good(documents: DataFrame, policy: str = CURRENT_POLICY, text: str = "text") -> DataFrame:
    """The documents that a policy keeps by their failure bits, with all their columns as they were."""
    measured = documents.select(F.struct("*").alias("_document"), measurements(F.col(text)).alias("_m"))
    judged = measured.select("_document", "_m.*").withColumn("failed", failure_bits())
    return judged.filter(passes(F.col("failed"), POLICIES[policy])).select("_document.*")


def ablations(ledger: DataFrame, policies: Mapping[str, tuple[str, ...]] = POLICIES) -> DataFrame:
    """Per policy and rule: documents failing the rule, and those the policy would keep without it.

    Texts are not read: the ledger is first counted per distinct set of bits,
    of which there are at most two to the number of rules.
    """
    counts = ledger.groupBy("failed").agg(F.count("*").alias("documents"))
    spark = ledger.sparkSession
    cases = spark.createDataFrame(
        [(policy, rule, rule_mask([rule]), rule_mask(rules)) for policy, rules in policies.items() for rule in rules],
        "policy string, rule string, bit long, mask long")
    met = F.col("failed").bitwiseAND(F.col("mask"))
    return (counts.join(F.broadcast(cases), met.bitwiseAND(F.col("bit")) != 0)
            .groupBy("policy", "rule")
            .agg(F.sum("documents").alias("failing"),
                 F.sum(F.when(met == F.col("bit"), F.col("documents")).otherwise(0)).alias("kept_without_it")))


def quality_verdicts(spark: SparkSession, data_dir: str, policy: str = CURRENT_POLICY) -> DataFrame:
    """Measurements, failure bits and verdict for every document."""
    ledger = rule_ledger(spark.read.parquet(f"{data_dir}/documents.parquet"))
    base_failed = ~passes(F.col("failed"), BASE_RULES)
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base_failed.alias("base_failed"),
                         (~base_failed & passes(F.col("failed"), POLICIES[policy])).alias("kept"), "failed")
