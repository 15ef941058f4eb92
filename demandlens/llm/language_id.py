"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of character 2- and 3-grams, hashed to a fixed
number of dimensions. Weights are trained with follow-the-regularised-leader
(FTRL-Proximal), whose L1 penalty keeps most of them at zero, next to an L2
penalty. A temperature fitted on texts left out of training calibrates scores.

Document frequencies cover every labelled text. The regression is fitted on a
bounded number of them per language, drawn by a seeded hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1 << 16
UNKNOWN = "und"
# Texts per language from which the regression learns, on average; a fifth of them calibrate scores.
TEXTS_PER_LANGUAGE = 1000
_CHARS_AT_ONCE = 1 << 20
# Term frequencies are shares of a text; times this, their gradients are of the order of one.
SCALE = 100.0


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def ngram_codes(text: str) -> Iterator[np.ndarray]:
    """Hashed 2- and 3-grams of the lower-case characters, in pieces that cover the whole text."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    for i in range(0, max(len(chars) - 2, 1), _CHARS_AT_ONCE):
        c = chars[i : i + _CHARS_AT_ONCE + 2] * np.uint32(0x9E3779B1)
        two = c[:-1] ^ (c[1:] >> np.uint32(7)) * np.uint32(0x85EBCA6B)
        three = two[:-1] ^ (c[2:] >> np.uint32(11)) * np.uint32(0xC2B2AE35)
        yield two >> np.uint32(16)
        yield three * np.uint32(0x27D4EB2F) >> np.uint32(16)


def term_frequencies(text: str) -> np.ndarray:
    """Share of each dimension among the n-grams of a text."""
    counts = sum(np.bincount(codes, minlength=DIMENSIONS) for codes in ngram_codes(text))
    return counts / counts.sum()


@dataclass
class LanguageModel:
    """``weights`` (dimensions x languages) already hold the inverse document frequencies."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        total, n = np.zeros(len(self.languages)), 0
        for codes in ngram_codes(text):
            total += self.weights[codes].sum(axis=0)
            n += len(codes)
        return total / n + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        scores = softmax(self.logits(text) / self.temperature)
        best = int(scores.argmax())
        return self.languages[best], float(scores[best])


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], classes: np.ndarray, n_classes: int, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.01, passes: int = 4, seed: int = 0) -> np.ndarray:
    """Weights (dimensions + bias x classes) by FTRL-Proximal with elastic-net penalties.

    A row is ``(dimensions, values)``; the last dimension is the bias, which has no penalty.
    """
    z = np.zeros((DIMENSIONS + 1, n_classes))
    squares = np.zeros_like(z)

    def weights(at) -> np.ndarray:
        free = at == DIMENSIONS
        penalty = np.where(free, 0.0, l1)[:, None]
        shrunk = np.sign(z[at]) * penalty - z[at]
        return np.where(np.abs(z[at]) <= penalty, 0.0, shrunk / ((beta + np.sqrt(squares[at])) / alpha + np.where(free, 0.0, l2)[:, None]))

    rng = np.random.default_rng(seed)
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            at, values = rows[i]
            w = weights(at)
            error = softmax(values @ w)
            error[classes[i]] -= 1
            gradient = values[:, None] * error
            new = squares[at] + gradient**2
            z[at] += gradient - (np.sqrt(new) - np.sqrt(squares[at])) / alpha * w
            squares[at] = new
    return weights(np.arange(DIMENSIONS + 1))


def fit_temperature(logits: np.ndarray, classes: np.ndarray) -> float:
    """The temperature with the least log loss, from 1/32 to 32."""
    if not len(logits):
        return 1.0
    choices = 2.0 ** np.linspace(-5, 5, 101)
    losses = [-np.log(softmax(logits / t)[np.arange(len(classes)), classes] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task: the number of texts, at dimension -1, and of texts with each dimension."""
    found, texts = np.zeros(DIMENSIONS, np.int64), 0
    for batch in batches:
        for text in batch.column(0):
            present = np.zeros(DIMENSIONS, bool)
            for codes in ngram_codes(text.as_py()):
                present[codes] = True
            found += present
            texts += 1
    at = np.flatnonzero(found)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1), pa.int64()), pa.array(np.append(found[at], texts), pa.int64())], names=["dimension", "n"])


def _sparse_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at, values = [], []
        for text in batch.column(1):
            frequencies = term_frequencies(text.as_py())
            at.append(np.flatnonzero(frequencies).astype(np.int32))
            values.append(frequencies[at[-1]].astype(np.float32))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(at, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32()))], names=["lang", "draw", "at", "values"])


def fit_language_model(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang", texts_per_language: int = TEXTS_PER_LANGUAGE, seed: int = 0) -> LanguageModel:
    """Fit a model on rows with a text and a language.

    The id only decides by its hash which texts the regression learns from.
    Rows with a null language or a text without letters teach nothing. With no
    other rows, the model knows no language and predicts ``und``.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_column)), F.lit(1_000_000)) / 1_000_000
    known = labelled.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text"), draw.alias("draw")).where("lang is not null and text rlike '\\\\p{L}'")
    frequencies = known.select("text").mapInArrow(_document_frequencies, "dimension long, n long").groupBy("dimension").agg(F.sum("n").alias("n"))
    counted = frequencies.toArrow()
    found = np.zeros(DIMENSIONS + 1)
    # Dimension -1 holds the number of texts and lands in the last place.
    found[counted["dimension"].to_numpy()] = counted["n"].to_numpy()
    n_texts = found[-1]
    if not n_texts:
        return LanguageModel([], np.zeros((DIMENSIONS, 0), np.float32), np.zeros(0))
    idf = np.log((1 + n_texts) / (1 + found[:-1])) + 1

    per_language = known.groupBy("lang").agg(F.count("*").alias("n"))
    drawn = known.join(per_language, "lang").where(F.col("draw") * F.col("n") < texts_per_language).select("lang", "text", "draw")
    rows = drawn.mapInArrow(_sparse_rows, "lang string, draw double, at array<int>, values array<float>").toArrow().sort_by([("lang", "ascending"), ("draw", "ascending")])
    languages = sorted(set(rows["lang"].to_pylist()))
    classes = np.array([languages.index(x) for x in rows["lang"].to_pylist()])
    # All rows lie in two large arrays, whose memory goes back to the system after the fit.
    at, values = (np.concatenate([c.flatten().to_numpy() for c in rows[name].chunks]) for name in ("at", "values"))
    ends = np.cumsum(pc.list_value_length(rows["at"]).to_numpy())
    values = np.insert(SCALE * values * idf[at], ends, 1.0)
    at = np.insert(at, ends, DIMENSIONS)
    cuts = (ends + np.arange(1, len(ends) + 1))[:-1]
    features = list(zip(np.split(at, cuts), np.split(values, cuts), strict=True))
    del rows, counted
    pa.default_memory_pool().release_unused()
    return _fit(languages, features, classes, idf)


def _fit(languages: list[str], features: list, classes: np.ndarray, idf: np.ndarray) -> LanguageModel:
    calibrates = np.arange(len(features)) % 5 == 4
    train = [f for f, c in zip(features, calibrates, strict=True) if not c]
    weights = fit_ftrl(train, classes[~calibrates], len(languages))
    logits = np.array([values @ weights[at] for (at, values), c in zip(features, calibrates, strict=True) if c])
    return LanguageModel(languages, (SCALE * weights[:-1] * idf[:, None]).astype(np.float32), weights[-1], fit_temperature(logits, classes[calibrates]))


def language_of(model: LanguageModel):
    """A column function from a text to ``(lang_pred, score)``."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(text) for text in texts], columns=["lang_pred", "score"])

    return predict


def predict_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row ``(id, lang_pred, score)`` per document, from the whole text alone.

    A null text or one without letters is ``und`` with score 0. Rows that
    repeat an id and null ids get a row each. Other columns are ignored.
    """
    return docs.select(F.col(id_column).alias("id"), language_of(model)(text_column).alias("found")).select("id", "found.*")
