"""Exact byte-pair encoding of many words at once.

A tokenizer first splits a text into words; no token spans two of them. The
ids of each distinct word are computed once and kept, so a text's ids are the
joined ids of its words. Words not seen before are encoded together, with
numpy: each is cut at its forced boundaries (two neighbouring bytes that stand
side by side inside no token can never end up in one), and the fragments apply
their merges independently, in lockstep.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import SparkSession

# How the two kinds of vocabularies split a text into words, spelled out for the characters below U+0180 and
# for dashes, quotes and other general punctuation. Any other text is split by the tokenizer's own rules.
ASCII = {"letters": "A-Za-z", "numbers": "0-9", "spaces": r"\t-\r "}
LATIN = {"letters": r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u017f", "numbers": r"0-9\xb2\xb3\xb9\xbc-\xbe",
         "spaces": r"\t-\r \x85\xa0"}
COMMON = re.compile(r"[\x00-\u017f\u2010-\u2027\u2030-\u205e]*").fullmatch
BYTE_LEVEL_WORDS = ("'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+"
                    "|[{spaces}]+(?![^{spaces}])|[{spaces}]+")
LOWER_CASE_WORDS = "[{letters}]+|[{numbers}]|'s|'t|'re|'ve|'m|'ll|'d|[^{spaces}{letters}{numbers}]+"

#: Distinct words whose ids a worker keeps, the longest worth keeping (in characters), and the text encoded at a time.
KEPT_WORDS = 400_000
KEPT_LENGTH = 64
CHARACTERS_AT_ONCE = 2_000_000
NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary: itself if printable, else the next one from 256."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordMerger:
    """Turns words into ids by the vocabulary's merges, many words at a time."""

    def __init__(self, model: dict):
        ids, letters = model["vocab"], byte_letters()
        suffix = model.get("end_of_word_suffix") or ""
        self.first = np.zeros((2, 256), dtype=np.int64)  # ids of single bytes: inside a word, and at its end
        for letter, byte in letters.items():
            self.first[:, byte] = ids[letter], ids[letter + suffix]
        self.inner_pairs = np.zeros((256, 256), dtype=bool)
        for token in ids:
            spelled = [letters[c] for c in token.removesuffix(suffix) if c in letters]
            self.inner_pairs[spelled[:-1], spelled[1:]] = True
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([(ids[a] << 20) | ids[b] for a, b in merges], dtype=np.int64)
        made = np.array([ids[a + b] for a, b in merges], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order.astype(np.int64), made[order]
        # rank and product of every pair of single bytes, the second inside a word or at its end
        self.byte_pairs = self._merges((self.first[0][None, :, None] << 20) | self.first[:, None, :])
        # whether no merge makes a token that an earlier merge could take up; then equal pairs can merge at once
        first_use = np.full(max(ids.values()) + 1, NO_RANK)
        for parts in (keys >> 20, keys & 0xFFFFF):
            np.minimum.at(first_use, parts, np.arange(len(keys)))
        self.in_order = bool((first_use[made] > np.arange(len(keys))).all())

    def cuts(self, spelled: np.ndarray) -> np.ndarray:
        """For each byte but the first, whether the boundary before it is forced."""
        return ~self.inner_pairs[spelled[:-1], spelled[1:]]

    def _merges(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each pair of ids and what it becomes."""
        found = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        return np.where(self.keys[found] == pairs, self.ranks[found], NO_RANK), self.made[found]

    def _chosen(self, ranks: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places whose pairs merge next, and for each place whether its fragment has any.

        These are each fragment's pairs of lowest rank from left to right, without overlaps.
        """
        heads = np.flatnonzero(starts)
        sizes = np.diff(heads, append=len(ranks))
        lowest = np.repeat(np.minimum.reduceat(ranks, heads), sizes)
        busy = lowest != NO_RANK
        at = np.flatnonzero(busy & (ranks == lowest))
        if self.in_order:
            count = np.arange(len(at))
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, count, 0))
            return at[(count - run) % 2 == 0], busy
        fragment = np.cumsum(starts)[at]
        return at[np.diff(fragment, prepend=0) > 0], busy

    def encode(self, words: list[str], kind: str = "<u4") -> list[bytes]:
        """The ids of each word as integers of the given numpy type."""
        joined = "".join(words)
        sizes = map(len, words) if joined.isascii() else (len(w.encode()) for w in words)
        ends = np.cumsum(np.fromiter(sizes, dtype=np.int64, count=len(words)))
        flat = np.frombuffer(joined.encode(), dtype=np.uint8)
        last = np.zeros(len(flat), dtype=np.int64)
        last[ends - 1] = 1
        symbols = self.first[last, flat]
        starts = np.ones(len(flat), dtype=bool)
        starts[1:] = self.cuts(flat)
        starts[ends[:-1]] = True
        word = np.repeat(np.arange(len(words)), np.diff(ends, prepend=0))
        done_at, done_ids = [], []
        places = np.arange(len(flat))
        # for every place, the rank of the pair that begins there and what it would become
        ranks, made = np.full(len(flat), NO_RANK), np.zeros(len(flat), dtype=np.int64)
        ranks[:-1], made[:-1] = (known[last[1:], flat[:-1], flat[1:]] for known in self.byte_pairs)
        ranks[:-1][starts[1:]] = NO_RANK
        while len(symbols):
            at, keep = self._chosen(ranks, starts)
            symbols[at] = made[at]
            done_at.append(places[~keep])
            done_ids.append(symbols[~keep])
            keep[at + 1] = False
            ranks[at] = NO_RANK
            at = np.cumsum(keep)[at] - 1
            symbols, starts, places, ranks, made = (x[keep] for x in (symbols, starts, places, ranks, made))
            changed = np.concatenate([at, at[~starts[at]] - 1])
            changed = changed[changed < len(symbols) - 1]
            changed = changed[~starts[changed + 1]]
            ranks[changed], made[changed] = self._merges((symbols[changed] << 20) | symbols[changed + 1])
        at = np.concatenate(done_at)
        order = np.argsort(at, kind="stable")
        ids = np.concatenate(done_ids)[order].astype(kind).tobytes()
        upto = (np.dtype(kind).itemsize * np.cumsum(np.bincount(word[at], minlength=len(words)))).tolist()
        return [ids[a:b] for a, b in zip([0, *upto], upto)]


class TextEncoder:
    """Encodes texts as the tokenizers library does without adding special tokens.

    Special tokens spelled out in a text are single ids and cut the text around them. Ids are integers of the numpy
    type ``kind``.
    """

    def __init__(self, tokenizer_json: str, kind: str = "<u4"):
        config = json.loads(tokenizer_json)
        self.lower = config["normalizer"] is not None
        words = LOWER_CASE_WORDS if self.lower else BYTE_LEVEL_WORDS
        self.split, self.split_ascii = (re.compile(words.format(**known)).findall for known in (LATIN, ASCII))
        self.tokenizer, self.bytes = library_tokenizer(tokenizer_json), byte_letters()
        self.merger, self.kind = WordMerger(config["model"]), kind
        special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.special = {s: np.asarray([i], dtype=kind).tobytes() for s, i in special.items()}
        longest_first = sorted(map(re.escape, special), key=len, reverse=True)
        self.cut = re.compile("(" + "|".join(longest_first) + ")").split
        self.known: dict[str, bytes] = {}

    def _words(self, text: str | None) -> list[str]:
        """The text's words in order; a special token stands as itself."""
        if not text:
            return []
        if any(s in text for s in self.special):
            return [w for part in self.cut(text) for w in ([part] if part in self.special else self._split(part))]
        return self._split(text)

    def _split(self, text: str) -> list[str]:
        if text.isascii():
            return self.split_ascii(text.lower() if self.lower else text)
        if COMMON(text):
            return self.split(text.lower() if self.lower else text)
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [bytes(map(self.bytes.__getitem__, w)).decode()
                for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """Ids of words not kept yet. Long ones seldom return: they are handed back, the others kept."""
        self.known |= self.special
        fresh = list(words.difference(self.special))
        if fresh:
            self.known.update(zip(fresh, self.merger.encode(fresh, self.kind)))
        return {w: self.known.pop(w) for w in fresh if len(w) > KEPT_LENGTH}

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each whole text; none for a missing or empty one."""
        held, size = [], 0
        for text in texts:
            held.append(self._words(text))
            size += len(text or "")
            if size >= CHARACTERS_AT_ONCE:
                yield from self._join(held)
                held, size = [], 0
        yield from self._join(held)

    def _join(self, held: list[list[str]]) -> Iterator[bytes]:
        words = set().union(*held)
        fresh = words.difference(self.known)
        if fresh:
            if len(self.known) + len(fresh) > KEPT_WORDS:
                fresh, self.known = words, {}
            long = self._learn(fresh)
            known = self.known | long if long else self.known
        else:
            known = self.known
        for text in held:
            yield b"".join(map(known.__getitem__, text))


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """The tokenizer file's JSON text; its size is bounded by the vocabulary."""
    if "://" not in path:
        with open(path, encoding="utf-8") as f:
            return f.read()
    return spark.read.text(path, wholetext=True).first()[0]


@lru_cache(maxsize=2)
def library_tokenizer(tokenizer_json: str):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def text_encoder(tokenizer_json: str, kind: str = "<u4") -> TextEncoder:
    return TextEncoder(tokenizer_json, kind)
