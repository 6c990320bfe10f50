"""Removal of passages that an earlier document already has, byte by byte.

A byte goes if some string of ``LENGTH`` bytes covering it also starts in a
document of smaller key. Such strings are found over all documents as follows.

1. From every string of that length the smallest of its ``GRAM``-byte pieces
   is chosen as an anchor, so equal strings have equal anchors in equal
   places. About one byte in seventeen starts an anchor.
2. Around an anchor lies its context: all strings that chose it. Where an
   earlier document has the same context, it is removed whole; only the first
   document with each context needs a closer look.
3. Where contexts of an anchor differ but agree for some way to its left or
   right, the first document with each sends its bytes. Stretches of text that
   the same contexts share become one letter each, and the texts of these
   letters are joined and suffix-sorted (see ``suffix_groups``). Equal strings
   then stand side by side, and the smallest key among equals decides.
4. An anchor in very many different contexts, such as one in a line that many
   documents continue differently, is not gathered in one place. Its strings
   are dealt out by their hashes, and the smallest key of each is joined back.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.keys import materialise
from ..session import small_batches
from .shingles import mix
from .suffix_groups import suffix_array

LENGTH, GRAM = 50, 18
REACH = LENGTH - GRAM  # what a string has beside its anchor, so at least half of it on one side
ANCHORS_AT_ONCE = 1_000_000
#: Texts are joined up to so many bytes for hashing; a longer one is hashed in stretches.
BYTES_AT_ONCE = 250_000
#: Contexts are suffix-sorted in runs of about so many bytes. An anchor with more than that many bytes of
#: different contexts has its strings compared by 64-bit hashes instead, which needs no text in memory twice.
SORTED_AT_ONCE = 200_000
#: An anchor with more bytes of different contexts has its strings dealt out one by one, so no task holds them all.
SPREAD_FROM = 2_000_000

_STEP = 0xD1342543DE82EF95
_BYTES = np.random.default_rng(77).integers(1, 1 << 63, 256, dtype=np.uint64)
_POWER = np.cumprod(np.full(2 * BYTES_AT_ONCE + LENGTH, _STEP, dtype=np.uint64), dtype=np.uint64)
_BACK = np.cumprod(np.full(2 * BYTES_AT_ONCE + LENGTH, pow(_STEP, -1, 1 << 64), dtype=np.uint64), dtype=np.uint64)


class Hashes:
    """Hashes of any stretch of some bytes, at most twice ``BYTES_AT_ONCE`` and a string of them."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTES[data] * _POWER[:len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _BACK[starts])

    def pieces(self) -> np.ndarray:
        """An unmixed hash of the ``GRAM`` bytes from every place on; its upper bits are well spread."""
        return (self.sums[GRAM:] - self.sums[:-GRAM]) * _BACK[:len(self.sums) - GRAM]


def anchors(texts: Sequence[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """The anchors of texts in order, for runs of them: number of the text, place, begin and end of the context,
    and hashes of the anchor, the context and either side.

    A side reaches half of ``REACH`` beyond the anchor; its hash is 0 where the text ends before that.
    """
    held, size = [], 0
    for number, text in enumerate(texts):
        for low in range(0, len(text) - LENGTH + 1, BYTES_AT_ONCE):
            # a stretch chooses the anchors of the strings that start in it
            held.append((number, low, text[low:low + BYTES_AT_ONCE + LENGTH - 1]))
            size += len(held[-1][2])
            if size >= BYTES_AT_ONCE:
                yield _anchors(held)
                held, size = [], 0
    if held:
        yield _anchors(held)


def _anchors(stretches: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, ...]:
    number, low, parts = zip(*stretches)
    stop = np.cumsum([len(p) for p in parts])
    first = np.concatenate([[0], stop[:-1]])
    hashes = Hashes(np.frombuffer(b"".join(parts), dtype=np.uint8))
    value = hashes.pieces()
    # the smallest piece of each string, the first of equals: values carry their place in the low bits
    least = value & ~np.uint64(0xFFFFFF)
    least |= np.arange(len(value), dtype=np.uint64)
    width = 1
    while width < REACH + 1:
        step = min(width, REACH + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    new = np.ones(len(least), dtype=bool)
    new[1:] = least[1:] != least[:-1]
    new[first] = True
    for end in stop[:-1].tolist():
        new[end - LENGTH + 1:end] = False  # strings that would run into the next stretch
    begin = np.flatnonzero(new)
    of = np.searchsorted(stop, begin, side="right")
    place = (least[begin] & np.uint64(0xFFFFFF)).astype(np.int64)
    end = np.minimum(np.append(begin[1:], len(least)), stop[of] - LENGTH + 1) - 1 + LENGTH
    context = hashes.of(begin, end) + mix(((place - begin) * LENGTH * 2 + end - place).astype(np.uint64))
    left, right = place - REACH // 2, place + GRAM + REACH // 2
    sides = [np.where(fits, hashes.of(np.where(fits, x, 0), np.where(fits, y, 0)) | np.uint64(1), np.uint64(0)).astype(np.uint32)
             for x, y, fits in ((left, place, left >= first[of]), (place, right, right <= stop[of]))]
    shift = (np.array(low) - first)[of]
    return np.array(number)[of], place + shift, begin + shift, end + shift, mix(value[place]), context, *sides


def _asked(number: np.ndarray, context: np.ndarray, marks: list[np.ndarray]) -> np.ndarray:
    """For each context of some texts in order, whether it is among the marks of its text."""
    low, high = int(number[0]), int(number[-1]) + 1
    every = np.repeat(np.arange(low, high), [len(m) for m in marks[low:high]])
    return np.isin(context ^ mix(number.astype(np.uint64) + np.uint64(1)),
                   np.concatenate(marks[low:high]) ^ mix(every.astype(np.uint64) + np.uint64(1)))


def _joined(parts: Iterable[bytes] | None, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(parts) if parts is not None else b"", dtype=kind)


def _anchor_rows(buckets: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def flushed() -> pd.DataFrame:
            key, context, left, right, doc = (np.concatenate(x) for x in zip(*held))
            bucket = (key % np.uint64(buckets)).astype(np.int64)
            order = np.lexsort((doc, bucket))
            bucket, key = bucket[order], (key[order] // np.uint64(buckets)).astype(np.uint32)
            context, left, right, doc = (x[order] for x in (context, left, right, doc))
            cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
            ends = [*cuts[1:].tolist(), len(key)]
            return pd.DataFrame({"bucket": bucket[cuts], "keys": [key[a:b].tobytes() for a, b in zip(cuts, ends)],
                                 "contexts": [context[a:b].tobytes() for a, b in zip(cuts, ends)],
                                 "lefts": [left[a:b].tobytes() for a, b in zip(cuts, ends)],
                                 "rights": [right[a:b].tobytes() for a, b in zip(cuts, ends)],
                                 "docs": [np.diff(doc[a:b], prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes()
                                          for a, b in zip(cuts, ends)]})
        for batch in batches:
            docs = batch["doc_id"].to_numpy()
            for number, _, _, _, *hashes in anchors([t.encode() for t in batch["text"]]):
                held.append((*hashes, docs[number]))
                size += len(number)
                if size >= ANCHORS_AT_ONCE:
                    yield flushed()
                    held, size = [], 0
        if size:
            yield flushed()
    return rows


def _judged(group: pd.DataFrame) -> pd.DataFrame:
    """Per document of a bucket, contexts that an earlier document has, and contexts to compare with others."""
    key = np.concatenate([np.frombuffer(k, np.uint32) for k in group["keys"]])
    context = np.concatenate([np.frombuffer(c, np.uint64) for c in group["contexts"]])
    sides = [np.concatenate([np.frombuffer(c, np.uint32) for c in group[side]]) for side in ("lefts", "rights")]
    doc = np.concatenate([np.cumsum(np.frombuffer(d, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel())
                          for d in group["docs"]])
    order = np.lexsort((doc, context, key))
    key, context, doc = key[order], context[order], doc[order]
    new_key = np.concatenate([[True], key[1:] != key[:-1]])
    new_context = new_key | np.concatenate([[True], context[1:] != context[:-1]])
    first = doc[np.flatnonzero(new_context)][np.cumsum(new_context) - 1]
    repeated = doc > first
    heads = np.flatnonzero(new_context)
    compared = np.zeros(len(key), dtype=bool)
    for side in sides:
        side = side[order][heads]
        by = np.lexsort((side, key[heads]))
        same = (key[heads][by][1:] == key[heads][by][:-1]) & (side[by][1:] == side[by][:-1]) & (side[by][1:] > 0)
        compared[heads[by[1:][same]]] = compared[heads[by[:-1][same]]] = True
    kept = repeated | compared
    order = np.lexsort((context[kept], doc[kept]))
    doc, context, compared = doc[kept][order], context[kept][order], compared[kept][order]
    cuts = np.flatnonzero(np.diff(doc, prepend=doc[0] - 1 if len(doc) else 0))
    ends = [*cuts[1:].tolist(), len(doc)]
    return pd.DataFrame({"doc": doc[cuts],
                         "repeated": [context[a:b][~compared[a:b]].tobytes() for a, b in zip(cuts, ends)],
                         "compared": [context[a:b][compared[a:b]].tobytes() for a, b in zip(cuts, ends)]})


def _contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes of the contexts that documents have to compare."""
    for batch in batches:
        docs, texts = batch["doc_id"].to_numpy(), [t.encode() for t in batch["text"]]
        marks = [_joined(m, np.uint64) for m in batch["marks"]]
        for number, place, begin, end, key, context, *_ in anchors(texts):
            asked = _asked(number, context, marks)
            number, place, begin, end, key = (x[asked] for x in (number, place, begin, end, key))
            yield pd.DataFrame({"anchor": key.view(np.int64), "doc": docs[number], "begin": begin, "lead": place - begin,
                                "bytes": [texts[i][a:b] for i, a, b in zip(number.tolist(), begin.tolist(), end.tolist())]})


def _stretches(contexts: list[bytes], leads: np.ndarray, anchor: np.ndarray) -> tuple[np.ndarray, ...]:
    """Contexts cut where the set of those they agree with changes: context, start, end and a number for every stretch.

    Contexts lie side by side by their anchors, so strings can only be equal in equal places. Stretches have equal
    numbers if their bytes and places are equal; a string that contexts share runs over whole stretches of both.
    """
    size = np.array([len(c) for c in contexts])
    of = np.repeat(np.arange(len(contexts)), size)
    place = np.arange(len(of)) - (np.cumsum(size) - size + leads)[of] + REACH
    letters = np.zeros((REACH + LENGTH, len(contexts)), dtype=np.int64)  # 0 where a context does not reach
    letters[place, of] = np.frombuffer(b"".join(contexts), np.uint8).astype(np.int64) + 1
    every, anchor = np.unique(anchor, return_inverse=True)
    own, total = mix(np.arange(1, len(contexts) + 1, dtype=np.uint64)), np.zeros(257 * len(every), dtype=np.uint64)
    agreeing = np.zeros(letters.shape, dtype=np.uint64)  # a hash of the set of contexts with the same letter here
    for row, sets in zip(letters, agreeing):
        same = anchor * 257 + row
        np.add.at(total, same, own)
        sets[:] = total[same]
        total[same] = 0
    cut = letters > 0
    cut[1:] &= (agreeing[1:] != agreeing[:-1]) | (letters[:-1] == 0)
    of, place = np.nonzero(cut.T)
    number = np.unique(agreeing[place, of] + mix(place.astype(np.uint64)), return_inverse=True)[1]
    start = place - REACH + leads[of]
    end = np.where(np.diff(of, append=-1) == 0, np.append(start[1:], 0), size[of])
    return of, start, end, number


def _smaller_elsewhere(contexts: list[bytes], leads: np.ndarray, anchor: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(context, start) of every string of the length that also starts in a context of a smaller document."""
    of, start, end, number = _stretches(contexts, leads, anchor)
    # equal strings lie in runs of stretches that other contexts have too; shorter runs than the length hold none
    common = np.bincount(number)[number] > 1
    run = np.cumsum(~common | np.concatenate([[True], (of[1:] != of[:-1]) | ~common[:-1]])) - 1
    heads = np.flatnonzero(np.diff(run, prepend=-1))
    common &= (np.maximum.reduceat(end, heads) - start[heads] >= LENGTH)[run]
    of, start, end, run = of[common], start[common], end[common], run[common]
    number = np.unique(number[common], return_inverse=True)[1]
    order = np.array(suffix_array(number), dtype=np.int64)
    after = np.searchsorted(run, run, side="right") - np.arange(len(run))  # stretches from here to the run's end
    run, shared = np.zeros(len(of), dtype=np.int64), np.zeros(len(of), dtype=np.int64)
    taken = 0
    while len(order):
        # suffixes with equal beginnings stand side by side; one more stretch divides their runs further
        here, last = run[order], number[order + taken]
        new = np.concatenate([[True], (here[1:] != here[:-1]) | (last[1:] != last[:-1])])
        runs = np.flatnonzero(new)
        here = run[order] = np.cumsum(new) - 1
        gone = order[docs[of[order]] > np.minimum.reduceat(docs[of[order]], runs)[here]]
        shared[gone] = end[gone + taken] - start[gone]
        taken += 1
        order = order[(np.diff(runs, append=len(order))[here] > 1) & (after[order] > taken)]
    long = np.flatnonzero(shared >= LENGTH)
    strings = shared[long] - LENGTH + 1
    step = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
    found = np.unique(np.stack([np.repeat(of[long], strings), np.repeat(start[long], strings) + step]), axis=1)
    return found[0], found[1]


def _string_hashes(contexts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context, start and hash of every string of the length."""
    which, start, value = [], [], []
    for i in range(0, len(contexts), 4096):
        part = contexts[i:i + 4096]
        size = np.array([len(c) for c in part])
        begins = np.cumsum(size) - size
        of = np.repeat(np.arange(len(part)), size)
        at = np.arange(size.sum()) - begins[of]
        fits = at + LENGTH <= size[of]
        where = np.flatnonzero(fits)
        which.append(of[fits] + i)
        start.append(at[fits])
        value.append(Hashes(np.frombuffer(b"".join(part), np.uint8)).of(where, where + LENGTH))
    return np.concatenate(which), np.concatenate(start), np.concatenate(value)


def _smaller_by_hash(contexts: list[bytes], leads: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same for the contexts of one anchor, where strings can only be equal in equal places around it."""
    which, start, value = _string_hashes(contexts)
    order = np.lexsort((docs[which], value, start - leads[which]))
    which, start, value = which[order], start[order], value[order]
    place = start - leads[which]
    runs = np.flatnonzero(np.concatenate([[True], (value[1:] != value[:-1]) | (place[1:] != place[:-1])]))
    gone = docs[which] > np.repeat(docs[which][runs], np.diff(runs, append=len(which)))
    return which[gone], start[gone]


def _by_document(strings: np.ndarray) -> pd.DataFrame:
    """Starts of strings per document, from rows of a document and a start."""
    every = np.unique(strings, axis=0)
    cuts = np.flatnonzero(np.diff(every[:, 0], prepend=every[0, 0] - 1 if len(every) else 0))
    return pd.DataFrame({"doc": every[cuts, 0], "starts": [s.tobytes() for s in np.split(every[:, 1], cuts[1:])] if len(cuts) else []})


def _compared(group: pd.DataFrame) -> pd.DataFrame:
    """Starts, per document, of strings that also start in an earlier one, by the contexts of a bucket's anchors."""
    group = group.sort_values(["anchor", "doc", "begin"], ignore_index=True)
    anchor, doc, begin, lead = (group[c].to_numpy() for c in ("anchor", "doc", "begin", "lead"))
    data, size = group["bytes"].tolist(), group["bytes"].map(len).to_numpy()
    cuts = [*np.flatnonzero(group["anchor"].diff().ne(0)).tolist(), len(group)]
    found, low = [np.zeros((0, 2), dtype=np.int64)], 0
    for a, b in zip(cuts, cuts[1:]):
        large = size[a:b].sum() > SORTED_AT_ONCE
        full = size[low:b].sum() > SORTED_AT_ONCE
        runs = ([(low, a, False)] if (large or full) and a > low else []) + ([(a, b, True)] if large else [])
        low = b if large else a if full else low
        if b == len(group) and b > low:
            runs.append((low, b, False))
        for x, y, hashed in runs:
            of, at = _smaller_by_hash(data[x:y], lead[x:y], doc[x:y]) if hashed else _smaller_elsewhere(
                data[x:y], lead[x:y], anchor[x:y], doc[x:y])
            found.append(np.stack([doc[x:y][of], begin[x:y][of] + at], axis=1))
    return _by_document(np.concatenate(found))


def _spread_out(contexts: DataFrame) -> DataFrame:
    """The same as ``_compared`` for anchors with any number of contexts: no task needs all strings of one."""
    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                which, start, value = _string_hashes(batch["bytes"].tolist())
                anchor, doc, begin, lead = (batch[c].to_numpy()[which] for c in ("anchor", "doc", "begin", "lead"))
                yield pd.DataFrame({"anchor": anchor, "place": start - lead, "string": value.view(np.int64),
                                    "doc": doc, "start": begin + start})

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _by_document(batch[["doc", "start"]].to_numpy())
    same = ["anchor", "place", "string"]
    every = materialise(contexts.mapInPandas(strings, "anchor long, place long, string long, doc long, start long"), "strings")
    first = every.groupBy(same).agg(F.min("doc").alias("first"), F.max("doc").alias("last")).filter("first < last")
    first = materialise(first.drop("last"), "first")
    return every.join(first, same).filter("doc > first").select("doc", "start").mapInPandas(packed, "doc long, starts binary")


def removed_bytes(texts: list[bytes], repeated: list[np.ndarray], starts: list[np.ndarray]) -> Iterator[np.ndarray]:
    """For each text, whether each of its bytes goes: by repeated contexts and by the starts of repeated strings."""
    found = [np.zeros((3, 0), dtype=np.int64)]
    for number, _, begin, end, _, context, *_ in anchors([t if len(r) else b"" for t, r in zip(texts, repeated)]):
        found.append(np.stack([number, begin, end])[:, _asked(number, context, repeated)])
    number, begin, end = np.concatenate(found, axis=1)
    cuts = np.searchsorted(number, np.arange(len(texts) + 1)).tolist()
    for text, own, a, b in zip(texts, starts, cuts, cuts[1:]):
        edges = np.zeros(len(text) + 1, dtype=np.int32)
        np.add.at(edges, np.concatenate([begin[a:b], own]), 1)
        np.add.at(edges, np.concatenate([end[a:b], own + LENGTH]), -1)
        yield np.cumsum(edges[:-1]) > 0


def without_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of every document; ``kept`` holds the remaining bytes.

    A NULL text counts as empty. Keys are whole numbers.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col(key).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    buckets = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def gathered(rows: DataFrame, column: str, name: str) -> DataFrame:
        return rows.filter(F.length(column) > 0).groupBy("doc").agg(F.collect_list(column).alias(name))

    with small_batches(spark):
        marks = materialise(docs.mapInPandas(_anchor_rows(buckets), "bucket long, keys binary, contexts binary, lefts binary, rights binary, docs binary")
                            .groupBy("bucket").applyInPandas(_judged, "doc long, repeated binary, compared binary"), "marks")
        asked = docs.join(gathered(marks, "compared", "marks"), F.col("doc_id") == F.col("doc")).select("doc_id", "text", "marks")
        contexts = materialise(asked.mapInPandas(_contexts, "anchor long, doc long, begin long, lead long, bytes binary"), "contexts")
        crowded = F.broadcast(materialise(
            contexts.groupBy("anchor").agg(F.sum(F.length("bytes")).alias("size")).filter(F.col("size") > SPREAD_FROM).select("anchor"),
            "crowded"))
        starts = materialise(
            contexts.join(crowded, "anchor", "left_anti").groupBy(F.pmod("anchor", F.lit(buckets)).alias("bucket"))
            .applyInPandas(_compared, "doc long, starts binary")
            .unionByName(_spread_out(contexts.join(crowded, "anchor", "left_semi"))), "starts")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t.encode() for t in batch["text"]]
            repeated, own = [_joined(r, np.uint64) for r in batch["repeated"]], [_joined(o, np.int64) for o in batch["own"]]
            rows = []
            for doc, text, gone in zip(batch["doc_id"], texts, removed_bytes(texts, repeated, own)):
                n = int(np.count_nonzero(gone))
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[0]) if n else 0
                rows.append((doc, len(text), n, spans, np.frombuffer(text, np.uint8)[~gone].tobytes() if n else text))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    found = gathered(marks, "repeated", "repeated").join(
        gathered(starts, "starts", "own").withColumnRenamed("doc", "_doc"), F.col("doc") == F.col("_doc"), "full").select(
        F.coalesce("doc", "_doc").alias("doc"), "repeated", "own")
    return docs.join(found, F.col("doc_id") == F.col("doc"), "left").select("doc_id", "text", "repeated", "own").mapInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def without_repeated_passages(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with repeated passages cut from their texts; documents with nothing left go.

    Where a cut splits a character, its remaining bytes become replacement characters.
    """
    kept = without_repeats(documents, key, text).filter("n_bytes > n_removed OR n_removed = 0").select(
        F.col("doc_id").alias("_doc"), F.make_valid_utf8(F.col("kept").cast("string")).alias("_kept"))
    other = documents.drop(text).join(kept, F.col(key) == F.col("_doc"))
    return other.select(*[F.col("_kept").alias(c) if c == text else F.col(c) for c in documents.columns])


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was removed from every document, and the SHA-256 of what is left."""
    return without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
