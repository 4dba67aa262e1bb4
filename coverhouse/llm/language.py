"""Language identification by multinomial logistic regression.

Features are TF-IDF weights of hashed character n-grams (one to three
characters). The model is trained with follow-the-regularised-leader steps,
whose elastic-net penalty leaves most weights at zero, and its scores are
calibrated with one temperature. Training reads a bounded sample of labelled
documents; prediction reads every text in full.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "und"
PREDICTED = ("lang_pred", "score")
#: Features: n-grams are hashed to this many slots.
SLOTS = 1 << 13
ORDERS = (1, 2, 3)
#: At most about this many labelled documents are sampled for training, spread
#: evenly over the languages.
TRAIN_DOCUMENTS = 3000
PIECE = 1 << 18

_NOT_LETTERS = re.compile(r"[\W\d_]+")


def has_letter(text: str | None) -> bool:
    """Whether a text has anything to tell a language by."""
    return any(map(str.isalpha, text or ""))


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(slots, counts) of a text's hashed character n-grams, letters lower-cased
    and everything between words taken as one blank."""
    total = np.zeros(SLOTS)
    for at in range(0, len(text), PIECE):  # a long text in pieces that share their edges
        piece = text[max(0, at - 2):at + PIECE]
        points = np.frombuffer(f" {_NOT_LETTERS.sub(' ', piece.lower()).strip()} ".encode("utf-32-le"), dtype=np.uint32)
        points = points.astype(np.uint64)
        gram = np.zeros(len(points), dtype=np.uint64)
        for n in ORDERS:
            gram = gram[:len(points) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + points[n - 1:] + np.uint64(n)
            slots = ((gram * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(51)).astype(np.int64)
            total += np.bincount(slots, minlength=SLOTS)
    on = np.flatnonzero(total).astype(np.int32)
    return on, total[on].astype(np.float32)


@dataclass
class LanguageModel:
    """Weights of one row per language over the n-gram slots."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, slots: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slots and TF-IDF weights of unit length, with a constant in the last slot."""
        x = np.log1p(counts) * self.idf[slots]
        return np.append(slots, SLOTS), np.append(x / (np.linalg.norm(x) or 1.0), 1.0)

    def probabilities(self, slots: np.ndarray, x: np.ndarray) -> np.ndarray:
        z = self.weights[:, slots] @ x / self.temperature
        e = np.exp(z - z.max())
        return e / e.sum()

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its probability; ``und`` and 0 for a text without letters."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        p = self.probabilities(*self.features(*ngram_counts(text)))
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def train(texts: list[tuple[np.ndarray, np.ndarray]], labels: list[str], epochs: int = 4, alpha: float = 0.5,
          beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> LanguageModel:
    """Fit a model to the n-gram counts of texts and their languages.

    Every fifth text is kept back to choose the temperature.
    """
    languages = sorted(set(labels))
    held = np.zeros(SLOTS)
    for slots, _ in texts:
        held[slots] += 1
    idf = np.log((1 + len(texts)) / (1 + held)) + 1
    model = LanguageModel(languages, idf, np.zeros((len(languages), SLOTS + 1)))
    if not languages:
        return model
    y = np.array([languages.index(x) for x in labels])
    order = np.random.default_rng(7).permutation(len(y))
    kept_back, fitted = order[::5], [i for k, i in enumerate(order) if k % 5] or list(order)
    z, n = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for _ in range(epochs):
        for i in fitted:
            on, x = model.features(*texts[i])
            zi, ni = z[:, on], n[:, on]
            # Weights follow in closed form from the summed gradients and the penalties.
            w = np.where(np.abs(zi) <= l1, 0.0, -(zi - np.sign(zi) * l1) / ((beta + np.sqrt(ni)) / alpha + l2))
            score = w @ x
            p = np.exp(score - score.max())
            p /= p.sum()
            p[y[i]] -= 1.0
            g = p[:, None] * x[None, :]
            z[:, on] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / alpha * w
            n[:, on] = ni + g * g
    model.weights = np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))

    def score_of(i: int) -> np.ndarray:
        on, x = model.features(*texts[i])
        return model.weights[:, on] @ x

    scores = np.array([score_of(i) for i in kept_back])

    def loss(t: float) -> float:
        s = scores / t
        s = s - s.max(axis=1, keepdims=True)
        return float(np.mean(np.log(np.exp(s).sum(axis=1)) - s[np.arange(len(s)), y[kept_back]]))

    model.temperature = float(min(np.geomspace(0.2, 5.0, 50), key=loss))
    return model


def training_sample(labelled: DataFrame, limit: int = TRAIN_DOCUMENTS) -> DataFrame:
    """About ``limit`` labelled documents, as many of each language as can be.

    Documents are chosen by a hash of their contents, so a rerun takes the same.
    """
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count()
             .orderBy(F.desc("count"), "lang").limit(limit).collect()}
    each = limit / max(1, len(sizes))
    share: Column = F.lit(0.0)
    for lang, count in sizes.items():
        share = F.when(F.col("lang") == lang, min(1.0, each / count)).otherwise(share)
    chosen = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < share * (1 << 30)
    return labelled.where(chosen).select("lang", "text")


def fit_language_model(labelled: DataFrame, limit: int = TRAIN_DOCUMENTS) -> LanguageModel:
    """Train on a bounded sample of rows with ``doc_id``, ``text`` and ``lang``.

    Rows with a null text or language are left out. Without any labelled row
    the model knows no language and answers ``und``.
    """
    sample = training_sample(labelled.where("lang is not null and text is not null"), limit)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [(lang.as_py(), text.as_py()) for lang, text in zip(*batch.columns)]
            kept = [(lang, *ngram_counts(text)) for lang, text in kept if has_letter(text)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in kept], pa.string()), *[pa.array([r[k].tobytes() for r in kept], pa.binary())
                                                                for k in (1, 2)]], ["lang", "slots", "counts"])

    # Whole texts are counted in the tasks; the driver gets at most SLOTS counts of each.
    rows = sorted(tuple(r) for r in sample.mapInArrow(count, "lang string, slots binary, counts binary").collect())
    return train([(np.frombuffer(s, np.int32), np.frombuffer(c, np.float32)) for _, s, c in rows], [r[0] for r in rows])


def identify_languages(documents: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to the kept columns of every document.

    Only the text is read. A null text, or one without a letter, is ``und``
    with score 0. Repeated rows give repeated results.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())],
                [*batch.schema.names[1:], "lang_pred", "score"])

    kept = documents.select(F.col("text").alias("read_text"), *[F.col(c).alias(f"own_{i}") for i, c in enumerate(keep)])
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema.fields[1:])
    return kept.mapInArrow(predict, f"{schema}, lang_pred string, score double").toDF(*keep, *PREDICTED)


def held_out(doc_id: Column) -> Column:
    """The third of the documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from two thirds of the labels."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_language_model(documents.where(~held_out(F.col("doc_id"))))
    return identify_languages(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def keep_identified(documents: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Documents whose language is known with at least ``least_score``.

    Columns stay as they are; the given ``lang`` column is only used for training.
    """
    model = fit_language_model(documents.where(~held_out(F.col("doc_id"))))
    names = documents.columns
    plain = documents.toDF(*[c if c == "text" else f"kept_{i}" for i, c in enumerate(names)])
    found = identify_languages(plain, model, tuple(plain.columns))
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score)).drop(*PREDICTED).toDF(*names)
