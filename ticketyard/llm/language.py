"""Language identification from averaged embeddings of hashed subwords.

A text's subwords (3 and 4 bytes long, within a word and its edges) are hashed
to rows of an embedding table; their average goes through a linear softmax.
Both are trained together by stochastic gradient descent on short pieces of a
bounded sample of labelled documents. A part of the sample kept out of training
sets the temperature of the scores and the score below which a prediction is
rejected. Prediction reads every text whole, in batches, on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "und"
TABLE_BITS, DIMENSIONS = 15, 16
#: The training sample: about so many documents of each language, and of each so many pieces of so many characters.
SAMPLE_PER_LANGUAGE, PIECES, PIECE_LENGTH = 600, 4, 200
EPOCHS, RATE = 4, 2.0
#: Accuracy wanted among accepted predictions.
WANTED_ACCURACY = 0.98
CHARACTERS_AT_ONCE = 500_000

# Bytes other than letters stand for a word's edge.
_EDGE = np.array([not (chr(b).isalpha() or b >= 128) for b in range(256)])


def subwords(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of all subwords of all texts, and the text each belongs to."""
    encoded = [f" {t.lower()} ".encode() for t in texts]
    data = np.frombuffer(b"".join(encoded), dtype=np.uint8)
    of = np.repeat(np.arange(len(encoded)), [len(b) for b in encoded])
    edge = _EDGE[data]
    data = np.where(edge, 32, data).astype(np.uint32)
    rows, owners = [], []
    for n in (3, 4):
        size = max(0, len(data) - n + 1)
        value = np.zeros(size, dtype=np.uint32)
        inside = np.ones(size, dtype=bool)
        for i in range(n):
            value = (value << np.uint32(8)) | data[i:i + size]
            if 0 < i < n - 1:
                inside &= ~edge[i:i + size]
        inside &= of[:size] == of[n - 1:n - 1 + size]
        rows.append(((value[inside] + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(32 - TABLE_BITS))
        owners.append(of[:size][inside])
    return np.concatenate(rows).astype(np.int64), np.concatenate(owners)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # what each table row adds to each language's score
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def logits(self, texts: list[str]) -> np.ndarray:
        rows, of = subwords(texts)
        number = np.maximum(np.bincount(of, minlength=len(texts)), 1)
        return np.stack([np.bincount(of, weights=w[rows], minlength=len(texts)) / number for w in self.weights], axis=1) + self.bias

    def scores(self, texts: list[str]) -> np.ndarray:
        return softmax(self.logits(texts) / self.temperature)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(pieces: list[str], labels: list[str], seed: int = 0) -> LanguageModel | None:
    """A model of the languages in ``labels``; None without any labelled piece."""
    if not pieces:
        return None
    languages = sorted(set(labels))
    target = np.array([languages.index(x) for x in labels])
    r = np.random.default_rng(seed)
    embedding = r.normal(0, 0.1, (1 << TABLE_BITS, DIMENSIONS))
    linear, bias = r.normal(0, 0.1, (DIMENSIONS, len(languages))), np.zeros(len(languages))
    rows, of = subwords(pieces)
    order = np.argsort(of, kind="stable")
    ends = np.cumsum(np.bincount(of, minlength=len(pieces)))
    own = np.split(rows[order], ends[:-1])
    kept_out = r.random(len(pieces)) < 0.2
    training = np.flatnonzero(~kept_out) if (~kept_out).any() else np.arange(len(pieces))
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for i in r.permutation(training):
            if not len(own[i]):
                continue
            mean = embedding[own[i]].mean(axis=0)
            error = softmax(mean @ linear + bias)
            error[target[i]] -= 1
            back = linear @ error
            linear -= rate * 0.1 * np.outer(mean, error)
            bias -= rate * 0.01 * error
            np.subtract.at(embedding, own[i], rate * back / len(own[i]))
    model = LanguageModel(languages, (embedding @ linear).T.copy(), bias)
    if kept_out.any():
        calibrate(model, [p for p, k in zip(pieces, kept_out) if k], target[kept_out])
    return model


def calibrate(model: LanguageModel, pieces: list[str], target: np.ndarray) -> None:
    """Set the temperature of best likelihood, and the least score at which accepted predictions are accurate enough."""
    logits = model.logits(pieces)
    likelihood = {t: np.log(softmax(logits / t)[np.arange(len(target)), target] + 1e-12).sum() for t in np.geomspace(0.1, 10, 41)}
    model.temperature = float(max(likelihood, key=likelihood.get))
    scores = softmax(logits / model.temperature)
    top, right = scores.max(axis=1), scores.argmax(axis=1) == target
    order = np.argsort(-top)
    enough = np.flatnonzero(np.cumsum(right[order]) >= WANTED_ACCURACY * np.arange(1, len(order) + 1))
    model.least_score = float(top[order][enough[-1]]) if len(enough) else 1.0


def training_pieces(documents: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id") -> tuple[list[str], list[str]]:
    """Pieces spread evenly over the texts of a sample of labelled documents, with their labels."""
    labelled = documents.filter(F.col(label).isNotNull() & (F.length(text) > 0))
    counts = {r[0]: r[1] for r in labelled.groupBy(label).count().collect()}
    if not counts:
        return [], []
    share = F.create_map(*[x for lang, n in counts.items() for x in (F.lit(lang), F.lit(SAMPLE_PER_LANGUAGE / n))])
    draw = F.shiftrightunsigned(F.xxhash64(key), 11) / float(1 << 53)
    step = F.greatest(F.length(text) - PIECE_LENGTH, F.lit(0)) / PIECES
    pieces = F.array(*[F.substring(F.col(text), (step * i).cast("int") + 1, F.lit(PIECE_LENGTH)) for i in range(PIECES)])
    rows = labelled.filter(draw < share[F.col(label)]).select(F.col(label).alias("l"), F.col(key).alias("k"), pieces.alias("p")).collect()
    rows.sort(key=lambda r: (r["k"], r["l"]))
    return [p for r in rows for p in r["p"]], [r["l"] for r in rows for _ in r["p"]]


def predict(documents: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """``documents`` with a struct ``_language`` of lang_pred, score and accepted.

    A text that is NULL or has no letter is ``und`` with score 0, as is every text if no language was learned.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def judged(texts: list[str | None]) -> pd.DataFrame:
        out = pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0, "accepted": False})
        known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))] if shared.value else []
        if known:
            scores = shared.value.scores([texts[i] for i in known])
            best = scores.max(axis=1)
            out.iloc[known, 0] = np.array(shared.value.languages, dtype=object)[scores.argmax(axis=1)]
            out.iloc[known, 1] = best
            out.iloc[known, 2] = best >= shared.value.least_score
        return out

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held, size, out = [], 0, []
            for t in batch:
                held.append(t)
                size += len(t or "")
                if size >= CHARACTERS_AT_ONCE:
                    out.append(judged(held))
                    held, size = [], 0
            yield pd.concat([*out, judged(held)], ignore_index=True)
    return documents.withColumn("_language", language(text))


def is_held_out(key: str = "doc_id") -> Column:
    """One document in four, by the CRC-32 of its key, is never learned from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language and score of every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train(*training_pieces(documents.filter(~is_held_out())))
    return predict(documents.select("doc_id", "text"), model).select("doc_id", is_held_out().alias("held_out"), "_language.*")
