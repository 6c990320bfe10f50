"""Collocations: phrases whose words occur together far more often than apart, per language.

Every word of a text starts a suffix. Tasks send suffixes to buckets by their
two leading words, so that a bucket holds all suffixes of the phrases it
counts. There a multikey three-way quicksort orders pointers to the suffixes,
word by word up to the longest phrase wanted. A partition of equal words is
one phrase and its size the phrase's count; a partition smaller than the least
count wanted is abandoned, which most are early on.

Equal suffixes of a task are sent once, with their number. The few pairs that
make up a notable share of all text would still crowd one bucket, so each
phrase that begins with one of them is routed by all of its words instead.

Words are told apart by 64-bit hashes until the phrases are spelled out. A
NULL text has no words, a NULL language counts as ``und``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.keys import materialise
from ..session import small_batches
from .shingles import BYTES_AT_ONCE, mix, run_hashes

UNKNOWN = "und"
LEAST_COUNT = 10
LONGEST = 3
#: A phrase goes if a longer one accounts for this percentage of its occurrences.
COVERED_PERCENT = 50
REPORTED = 2000
#: Share of all words from which a pair is routed apart. At most twice its inverse are sent to the tasks.
HEAVY_SHARE = 1e-4
#: Words that a task gathers before it passes their suffixes on, and suffixes per bucket, on average.
WORDS_AT_ONCE = 250_000
BUCKET_SUFFIXES = 1_000_000

_SPACE, _BREAK = 1, 2
_KINDS = np.zeros(256, dtype=np.uint8)
_KINDS[[9, 32]] = _SPACE
_KINDS[[10, 11, 12, 13, *b".,;:!?"]] = _BREAK
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


@dataclass
class Words:
    """Words of many texts in a row: hash, whether the next word follows in the same piece, language, and spelling."""

    hashes: np.ndarray
    followed: np.ndarray
    language: np.ndarray
    spelled: Callable[[np.ndarray], list[str]]


def _language_hash(language: str) -> int:
    return int.from_bytes(hashlib.blake2b(language.encode(), digest_size=8).digest(), "little")


def _read(texts: list[bytes], languages: list[str], names: dict[str, int]) -> Words:
    joined = b"\n".join([*texts, b""])
    data = np.frombuffer(joined, dtype=np.uint8)
    kinds = _KINDS[data]
    hashes, starts, ends = run_hashes(data, kinds > 0)
    breaks = np.cumsum(kinds == _BREAK, dtype=np.int32)
    followed = np.zeros(len(hashes), dtype=bool)
    followed[:-1] = breaks[starts[1:]] == breaks[ends[:-1] - 1]
    for name in languages:
        names.setdefault(name, len(names))
    number = np.array([names[name] for name in languages])
    salt = np.array([_language_hash(name) for name in languages], dtype=np.uint64)
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
    hashes = np.maximum(mix(hashes + salt[text]), np.uint64(1))  # 0 stands for no word
    return Words(hashes, followed, number[text],
                 lambda at: [joined[a:b].translate(_LOWER).decode()
                             for a, b in zip(starts[at].tolist(), ends[at].tolist())])


def _gathered(batches: Iterator[pd.DataFrame], names: dict[str, int]) -> Iterator[list[Words]]:
    """Runs of words, about ``WORDS_AT_ONCE`` together."""
    texts, languages, size, held, n_words = [], [], 0, [], 0
    for batch in batches:
        for text, language in zip(batch["text"], batch["lang"]):
            texts.append((text or "").encode())
            languages.append(language)
            size += len(texts[-1])
            if size >= BYTES_AT_ONCE:
                held.append(_read(texts, languages, names))
                n_words += len(held[-1].hashes)
                texts, languages, size = [], [], 0
                if n_words >= WORDS_AT_ONCE:
                    yield held
                    held, n_words = [], 0
    if texts:
        held.append(_read(texts, languages, names))
    if held:
        yield held


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


def _distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values, the place of one of each, and their numbers."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(ordered)])
    return ordered[first], order[first], np.diff(first, append=len(ordered))


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of words, and of pairs of neighbours (without a spelling) that are frequent here."""
    names: dict[str, int] = {}
    for held in _gathered(batches, names):
        every = np.concatenate([w.hashes for w in held])
        hashes, at, n = _distinct(every)
        begins = np.cumsum([0, *[len(w.hashes) for w in held]])
        run = np.searchsorted(begins, at, side="right") - 1
        spelled, language = np.empty(len(at), dtype=object), np.empty(len(at), dtype=object)
        known = np.array(list(names), dtype=object)
        for i, words in enumerate(held):
            mine = np.flatnonzero(run == i)
            spelled[mine] = words.spelled(at[mine] - begins[i])
            language[mine] = known[words.language[at[mine] - begins[i]]]
        yield pd.DataFrame({"lang": language, "word": spelled, "hash": hashes.view(np.int64), "n": n})
        pairs = np.concatenate([_pair_keys(w.hashes[:-1], w.hashes[1:])[w.followed[:-1]] for w in held])
        keys, _, n = _distinct(pairs)
        often = n >= HEAVY_SHARE / 2 * len(every)
        yield pd.DataFrame({"lang": None, "word": None, "hash": keys[often].view(np.int64), "n": n[often]})


def _suffix_rows(buckets: int, longest: int, heavy: np.ndarray):
    """Suffixes of a task's words, equal ones once with their number, dealt out to buckets.

    Buckets from ``buckets`` on hold whole phrases that begin with a heavy pair.
    """
    shift = (2 * buckets).bit_length()

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for held in _gathered(batches, {}):
            hashes = np.concatenate([w.hashes for w in held])
            followed = np.concatenate([w.followed for w in held])
            columns, inside = [hashes], np.ones(len(hashes), dtype=bool)
            for depth in range(1, longest):
                inside[:len(hashes) - depth + 1] &= followed[depth - 1:]
                later = np.concatenate([hashes[depth:], np.zeros(depth, np.uint64)])[:len(hashes)]
                columns.append(np.where(inside, later, np.uint64(0)))
            words = np.stack(columns)[:, columns[1] > 0]
            lead = _pair_keys(words[0], words[1])
            bucket = lead % np.uint64(buckets)
            if len(heavy):
                apart = heavy[np.minimum(np.searchsorted(heavy, lead), len(heavy) - 1)] == lead
                phrases = []
                for length in range(2, longest + 1):
                    phrase = words[:, apart & (words[length - 1] > 0)].copy()
                    phrase[length:] = 0
                    phrases.append(phrase)
                words = np.concatenate([words[:, ~apart], *phrases], axis=1)
                bucket = np.concatenate([bucket[~apart], *[
                    np.uint64(buckets) + _whole(p) % np.uint64(buckets) for p in phrases]])
            order = np.argsort((bucket << np.uint64(64 - shift)) | (_whole(words) >> np.uint64(shift)))
            words, bucket = words[:, order], bucket[order]
            fresh = np.ones(len(bucket), dtype=bool)
            fresh[1:] = (words[:, 1:] != words[:, :-1]).any(axis=0) | (bucket[1:] != bucket[:-1])
            first = np.flatnonzero(fresh)
            number = np.diff(first, append=len(bucket)).astype("<u4")
            words, bucket = words[:, first], bucket[first].astype(np.int64)
            cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
            ends = [*cuts[1:].tolist(), len(bucket)]
            yield pd.DataFrame({"bucket": bucket[cuts],
                                "words": [words[:, a:b].tobytes() for a, b in zip(cuts, ends)],
                                "number": [number[a:b].tobytes() for a, b in zip(cuts, ends)]})
    return rows


def _whole(words: np.ndarray) -> np.ndarray:
    """One hash of all words of each column."""
    key = words[0]
    for row in words[1:]:
        key = _pair_keys(key, row)
    return key


def frequent_phrases(words: np.ndarray, number: np.ndarray, least: int,
                     whole: bool = False) -> list[tuple[np.ndarray, np.ndarray]]:
    """Phrases of two or more words that begin ``least`` or more suffixes: (words, counts) for each length.

    ``words[d]`` holds word d of every suffix, 0 where it has ended, and
    ``number`` how often each occurs. With ``whole``, only phrases that are a
    suffix to its end count. All partitions are split in the same pass, each
    into what is less than, equal to and greater than its own pivot.
    """
    longest = len(words)
    found: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in range(longest + 1)]
    pointer = np.arange(words.shape[1])
    key, part, depth = words[0], np.zeros(len(pointer), dtype=np.int64), np.zeros(1, dtype=np.int64)
    while len(pointer):
        sizes = np.bincount(part, minlength=len(depth))
        starts = np.cumsum(sizes) - sizes
        pivot = key[starts + sizes // 2][part]
        pointers, keys, parts, depths, n_parts = [], [], [], [], 0
        for side, equal in ((key < pivot, False), (key == pivot, True), (key > pivot, False)):
            here = np.flatnonzero(side)
            of = part[here]
            count = np.bincount(of, weights=number[pointer[here]], minlength=len(depth))
            often = count >= least  # smaller partitions hold no frequent phrase
            here = here[often[of]]
            at, of, next_keys, next_depth = pointer[here], part[here], key[here], depth
            if equal:
                next_depth = depth + 1
                reached = next_depth[of]
                next_keys = np.where(reached < longest, words[np.minimum(reached, longest - 1), at], np.uint64(0))
                first = np.flatnonzero(np.diff(of, prepend=-1))
                if whole:
                    count = np.bincount(of, weights=number[at] * (next_keys == 0), minlength=len(depth))
                for length in range(2, longest + 1):
                    chosen = first[(reached[first] == length) & (count[of[first]] >= least)]
                    if len(chosen):
                        found[length].append((words[:length, at[chosen]], count[of[chosen]].astype(np.int64)))
                going = next_keys > 0
                at, of, next_keys = at[going], of[going], next_keys[going]
            left = np.bincount(of, minlength=len(depth)) > 0
            pointers.append(at)
            keys.append(next_keys)
            parts.append((np.cumsum(left) - 1)[of] + n_parts)
            depths.append(next_depth[left])
            n_parts += len(depths[-1])
        pointer, key, part, depth = map(np.concatenate, (pointers, keys, parts, depths))
    return [(np.concatenate([w for w, _ in f], axis=1), np.concatenate([n for _, n in f])) for f in found if f]


def phrase_counts(documents: DataFrame, longest: int, least: int, text: str, lang: str) -> tuple[DataFrame, DataFrame]:
    """(lang, word, hash, n) of all words, and (phrase, f) of phrases of up to ``longest`` words found ``least`` times.

    ``phrase`` is an array of word hashes, which differ between languages.
    """
    spark = documents.sparkSession
    language = F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN))
    texts = documents.select(language.alias("lang"), F.col(text).alias("text"))
    with small_batches(spark):
        counted = materialise(texts.mapInPandas(_count_words, "lang string, word string, hash long, n long")
                              .groupBy("lang", "word", "hash").agg(F.sum("n").alias("n")), "words")
    words = counted.filter("word IS NOT NULL")
    total = words.agg(F.sum("n")).first()[0] or 0
    buckets = total // BUCKET_SUFFIXES + 1
    # at most two pairs for each HEAVY_SHARE of all words
    heavy = counted.filter(F.col("word").isNull() & (F.col("n") >= HEAVY_SHARE / 2 * total)).select("hash").collect()
    heavy = np.sort(np.array([r[0] for r in heavy], dtype=np.int64).view(np.uint64))

    def count(group: pd.DataFrame) -> pd.DataFrame:
        suffixes = np.concatenate([np.frombuffer(w, np.uint64).reshape(longest, -1) for w in group["words"]], axis=1)
        number = np.concatenate([np.frombuffer(n, "<u4") for n in group["number"]])
        found = frequent_phrases(suffixes, number, least, whole=bool(group["bucket"].iloc[0] >= buckets))
        phrases = [p for w, _ in found for p in np.ascontiguousarray(w.T).view(np.int64)]
        return pd.DataFrame({"phrase": pd.Series(phrases, dtype=object),
                             "f": np.concatenate([np.zeros(0, np.int64), *[n for _, n in found]])})
    phrases = (texts.mapInPandas(_suffix_rows(buckets, longest, heavy), "bucket long, words binary, number binary")
               .groupBy("bucket").applyInPandas(count, "phrase array<long>, f long"))
    single = words.filter(F.col("n") >= least).select(F.array("hash").alias("phrase"), F.col("n").alias("f"))
    with small_batches(spark):
        return words, materialise(phrases.unionByName(single), "phrases")


def _weakest_cut(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """(phrase, a, l, r, score) of phrases of several words, cut where the score is lowest."""
    size = F.size("phrase")
    cuts = phrases.select("phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    for side, part in (("l", F.slice("phrase", F.lit(1), F.col("k"))), ("r", F.slice("phrase", F.col("k") + 1, size))):
        known = counts.select(F.col("phrase").alias("_part"), F.col("f").alias(side))
        cuts = cuts.withColumn("_of", part).join(known, F.col("_of") == F.col("_part")).drop("_of", "_part")
    # decimals of 38 digits hold the products exactly
    a, l, r = (f"CAST({c} AS DECIMAL(15))" for c in "alr")
    score = F.expr(f"1000000 * {a} * {a} div ({l} * {r})").alias("score")
    return (cuts.groupBy("phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))
            .select("phrase", "a", "cut.l", "cut.r", "cut.score"))


def _uncovered(phrases: DataFrame) -> DataFrame:
    """Phrases for which no longer one accounts for ``COVERED_PERCENT`` of their occurrences."""
    longer = phrases.filter(F.size("phrase") > 2)
    inner = F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.size("phrase") - 1), lambda n: F.transform(
            F.sequence(F.lit(1), F.size("phrase") - n + 1), lambda start: F.slice("phrase", start, n)))))
    covered = longer.select(inner.alias("_part"), "f").groupBy("_part").agg(F.max("f").alias("_most"))
    return (phrases.join(covered, F.col("phrase") == F.col("_part"), "left")
            .filter(F.col("_most").isNull() | (100 * F.col("_most") < COVERED_PERCENT * F.col("f")))
            .drop("_part", "_most"))


def collocations(documents: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, text: str = "text",
                 lang: str = "lang") -> DataFrame:
    """(lang, phrase, a, l, r, n, score) of every phrase of two to ``longest`` words that stands for itself.

    ``a`` counts the phrase, ``l`` and ``r`` the parts at its weakest cut and
    ``n`` all words of the language. The score is a * a / (l * r) in millionths.
    """
    words, counts = phrase_counts(documents, longest, least, text, lang)
    phrases = counts.filter(F.size("phrase") > 1)
    scored = _weakest_cut(_uncovered(phrases), counts)
    spelled = (scored.select("*", F.posexplode("phrase").alias("at", "hash"))
               .join(words.filter(F.col("n") >= least).select("hash", "lang", "word"), "hash")
               .groupBy("phrase", "lang", "a", "l", "r", "score")
               .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]),
                                 " ").alias("spelled")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return spelled.join(totals, "lang").select("lang", F.col("spelled").alias("phrase"), "a", "l", "r", "n", "score")


def strongest(found: DataFrame, per_language: int = REPORTED) -> DataFrame:
    """The phrases of highest score of each language with their rank; ties go to the more frequent, then by spelling."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= per_language)


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of every language of the documents."""
    found = strongest(collocations(spark.read.parquet(f"{data_dir}/documents.parquet")))
    return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
