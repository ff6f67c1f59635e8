"""Recognise languages from averaged embeddings of hashed subwords.

A text is the average of the embeddings of its character n-grams, and a
linear softmax over it gives the languages' probabilities. Embeddings and
softmax are trained together by stochastic gradient descent on a bounded
sample of labelled texts, part of which calibrates the probabilities and the
score below which a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import slices, text_bytes

BUCKETS, DIMENSIONS, GRAMS = 4096, 16, (2, 3, 4)
UNKNOWN = "und"

#: ASCII letters lower-cased; other ASCII characters become blanks; bytes of other characters stay.
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[65:91] = _LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def subword_shares(texts: pa.Array) -> np.ndarray:
    """One row per text: how its n-grams share out over the buckets. Rows add up to 1, or 0 without n-grams."""
    data, offsets = text_bytes(texts)
    counts = np.zeros(len(texts) * BUCKETS, np.float32)
    letters = _LETTERS[data].astype(np.uint32)
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    for n in GRAMS:
        if len(letters) < n:
            break
        count = len(letters) - n + 1
        grams = np.zeros(count, np.uint32)
        for j in range(n):
            grams = grams * np.uint32(0x01000193) + letters[j : j + count]
        bucket = (grams * np.uint32(0x9E3779B1)) >> np.uint32(20)
        inside = (rows[:count] == rows[n - 1 :]) & ((letters[:count] != 32) | (letters[1 : count + 1] != 32))
        counts += np.bincount(rows[:count][inside] * BUCKETS + bucket[inside], minlength=len(counts))
    shares = counts.reshape(len(texts), BUCKETS)
    return shares / np.maximum(shares.sum(axis=1, keepdims=True), 1)


@dataclass
class LanguageModel:
    """A trained classifier. Scores under ``least_score`` count as rejected."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    least_score: float = 0.0

    def scores(self, shares: np.ndarray) -> np.ndarray:
        logits = self.sharpness * (shares @ self.embeddings @ self.weights)
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def fit(shares: np.ndarray, labels: list[str], epochs: int = 30, seed: int = 7) -> LanguageModel:
    """Train on four fifths of the rows and calibrate on the rest."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    wanted = np.searchsorted(languages, labels)
    order = rng.permutation(len(labels))
    held = order[: len(order) // 5] if len(order) >= 50 else order
    train = order[len(order) // 5 :] if len(order) >= 50 else order
    model = LanguageModel(
        languages, rng.normal(0, 1, (BUCKETS, DIMENSIONS)).astype(np.float32),
        np.zeros((DIMENSIONS, len(languages)), np.float32),
    )
    for epoch in range(epochs):
        rate = 20.0 * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(train), max(1, len(train) // 32)):
            x = shares[batch]
            error = model.scores(x)
            error[np.arange(len(batch)), wanted[batch]] -= 1
            error /= len(batch)
            averaged = x @ model.embeddings
            to_embeddings = x.T @ (error @ model.weights.T)
            model.weights -= 0.1 * rate * (averaged.T @ error)
            model.embeddings -= 10 * rate * to_embeddings
    rows, right = shares[held], wanted[held]
    chosen = lambda s: np.mean(np.log(np.maximum(_with(model, s).scores(rows)[np.arange(len(held)), right], 1e-9)))
    model.sharpness = float(max(2.0 ** np.arange(-4, 4.5, 0.5), key=chosen))
    scores = model.scores(rows)
    sure = scores.max(axis=1)[scores.argmax(axis=1) == right]
    # Halfway from a blind guess to the least certain right answer, so that unusual texts stay.
    guess = 1 / len(languages)
    model.least_score = guess + (float(sure.min()) - guess) / 2 if len(sure) else 0.0
    return model


def _with(model: LanguageModel, sharpness: float) -> LanguageModel:
    return LanguageModel(model.languages, model.embeddings, model.weights, sharpness)


def train_language_model(labelled: DataFrame, per_language: int = 600) -> LanguageModel | None:
    """A model from ``labelled`` (doc_id, text, lang), or None if no row has a text and a language.

    About ``per_language`` whole texts of each language are used, chosen by a
    hash of doc_id; their subword shares, 8 KB each, go to the driver.
    """
    told = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in labelled.where(F.col("lang").isNotNull()).groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.lit(0.0)
    for lang, count in counts.items():
        share = F.when(F.col("lang") == lang, F.lit(per_language / count)).otherwise(share)
    drawn = told.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) < share * (1 << 20))

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, most_rows=512):
                rows = [r.tobytes() for r in subword_shares(part.column(1)).astype(np.float16)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(rows, pa.binary())], ["lang", "shares"])

    rows = drawn.select("lang", "text").mapInArrow(shares, "lang string, shares binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r["lang"], bytes(r["shares"])))
    table = np.stack([np.frombuffer(r["shares"], np.float16) for r in rows]).astype(np.float32)
    return fit(table, [r["lang"] for r in rows])


def _predicted(model: LanguageModel | None, texts: pa.Array) -> pd.DataFrame:
    known = np.array([model is not None and any(map(str.isalpha, t.as_py() or "")) for t in texts], bool)
    names, best = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
    if known.any():
        scores = model.scores(subword_shares(texts))
        names = np.where(known, np.array(model.languages, object)[scores.argmax(axis=1)], UNKNOWN)
        best = np.where(known, scores.max(axis=1), 0.0).clip(0, 1)
    least = model.least_score if model else 0.0
    return pd.DataFrame({"lang_pred": names, "score": best.astype(float), "accepted": known & (best >= least)})


def language_of(text: Column, model: LanguageModel | None) -> Column:
    """lang_pred, score and accepted of a text, as one struct.

    A text that is null or has no letter is ``und`` with score 0 and not
    accepted, and so is every text if there is no model. Other texts get a
    learned language; they are accepted unless the score is far below those of
    right predictions in calibration. Whole texts are read.
    """

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
        parts = [_predicted(model, part.column(0)) for part in slices(batch, 0, most_rows=512)]
        return pd.concat(parts, ignore_index=True) if parts else _predicted(None, batch.column(0))

    return predict(text)


def recognised(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred, score and accepted for each row of ``documents`` (see ``language_of``)."""
    return documents.select("doc_id", language_of(F.col("text"), model).alias("language")).select("doc_id", "language.*")
