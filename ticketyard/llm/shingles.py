"""Word shingles of many texts at once, as 64-bit hashes, with numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

SHINGLE_WORDS = 5
#: Bytes of text hashed at a time; a longer text is hashed alone. Sets need several numbers a byte, so fewer at a time.
BYTES_AT_ONCE = 2_000_000
SET_BYTES_AT_ONCE = 500_000

_random = np.random.default_rng(20240229)
_BYTES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTES[65:91] = _BYTES[97:123]  # A-Z count as a-z
_PLACES = _random.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_STEP = 0x9E3779B97F4A7C15 | 1
_STEP_BACK = pow(_STEP, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit value for each 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _all_powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base & ((1 << 64) - 1), dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_kept_powers = lru_cache(maxsize=4)(_all_powers)


def _powers(base: int, n: int) -> np.ndarray:
    if n >= 1 << 21:  # a long text; its table is not worth keeping
        return _all_powers(base, n)
    return _kept_powers(base, max(1 << 20, 1 << n.bit_length()))[:n]


def run_hashes(data: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of every run of bytes not marked in ``between``; A-Z count as a-z."""
    outside = np.ones(len(data) + 2, dtype=bool)
    outside[1:-1] = between
    edges = np.flatnonzero(outside[1:] != outside[:-1])
    starts, ends = edges[::2], edges[1::2]
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTES[data] * _powers(_STEP, len(data)), out=total[1:])
    return mix((total[ends] - total[starts]) * _powers(_STEP_BACK, len(data))[starts]), starts, ends


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of every word (a run of bytes other than the six ASCII white-space characters)."""
    hashes, starts, _ = run_hashes(data, (data == 32) | ((data >= 9) & (data <= 13)))
    return hashes, starts


def _sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, text after text and ascending, and how many each text has."""
    lengths = np.array([len(t) + 1 for t in texts])
    hashes, starts = word_hashes(np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8))
    ends = np.cumsum(lengths)
    owner = np.searchsorted(ends, starts, side="right")
    words = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(words) - words
    padded = np.concatenate([hashes, np.zeros(SHINGLE_WORDS, dtype=np.uint64)])
    left = (first + words)[owner] - np.arange(len(owner))  # words from here to the text's end
    made = np.zeros(len(hashes), dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        made += np.where(left > k, padded[k:k + len(hashes)], np.uint64(0)) * _PLACES[k]
    # a text with fewer words than a shingle has its whole sequence as one
    kept = (left >= SHINGLE_WORDS) | ((words[owner] < SHINGLE_WORDS) & (left == words[owner]))
    made, owner = mix(made[kept] + np.minimum(left[kept], SHINGLE_WORDS).astype(np.uint64)), owner[kept]
    # texts follow each other, so their number in the upper bits keeps them apart in a single sort
    bits = np.uint64(len(texts).bit_length())
    order = np.argsort((owner.astype(np.uint64) << (np.uint64(64) - bits)) | (made >> bits))
    made, owner = made[order], owner[order]
    fresh = np.ones(len(made), dtype=bool)
    fresh[1:] = (made[1:] != made[:-1]) | (owner[1:] != owner[:-1])
    return made[fresh], np.bincount(owner[fresh], minlength=len(texts))


def shingle_sets(texts: Iterable[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of consecutive texts: place of the first, all their distinct shingles, and each text's number of them."""
    held, size, first = [], 0, 0
    for text in texts:
        held.append((text or "").encode())
        size += len(held[-1])
        if size >= SET_BYTES_AT_ONCE:
            yield first, *_sets(held)
            held, size, first = [], 0, first + len(held)
    if held:
        yield first, *_sets(held)
