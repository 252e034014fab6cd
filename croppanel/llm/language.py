"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character n-grams of one to three
letters.  The document frequencies cover all labelled documents that may be
learned from; the weights are learned from a bounded sample of them with
follow-the-regularised-leader updates and an elastic-net penalty, which leaves
most weights at zero.
A temperature, chosen on a part of the sample that the updates did not see,
calibrates the probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 14
#: Most documents of one language that the training sample holds, about.
SAMPLE_PER_LANGUAGE = 1000
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1
UNKNOWN = "und"

_LETTER = np.zeros(0, bool)
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)


def _letters() -> np.ndarray:
    global _LETTER
    if not len(_LETTER):
        _LETTER = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return _LETTER


def ngram_counts(text: str | None) -> np.ndarray | None:
    """How often each bucket of n-grams occurs; None for a text without letters.

    Everything but letters counts as one kind of gap between words.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return None
    codes = np.where(letter, codes, np.uint32(32))
    codes = np.concatenate([codes[:1] * 0 + np.uint32(32), codes[np.r_[True, letter[1:] | letter[:-1]]], np.array([32], np.uint32)])
    counts = np.zeros(BUCKETS, np.int64)
    hashed = np.zeros(len(codes), np.uint32)
    for n, multiplier in enumerate(_MULTIPLIERS):
        hashed = (hashed[: len(codes) - n] + codes[n:]) * multiplier
        hashed ^= hashed >> np.uint32(15)
        counts += np.bincount(hashed & np.uint32(BUCKETS - 1), minlength=BUCKETS)
    return counts


@dataclass
class LanguageModel:
    """Learned weights, one column for each language."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, at: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Buckets and TF-IDF weights of a text whose n-grams fall ``counts`` times into the buckets ``at``."""
        values = np.log1p(counts) * self.idf[at]
        return at, values / max(np.sqrt((values**2).sum()), 1e-9)

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        filled = np.flatnonzero(counts)
        at, values = self.features(filled, counts[filled])
        return softmax(values @ self.weights[at] / self.temperature)


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


def _document_frequencies(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total, docs = np.zeros(BUCKETS, np.int64), 0
    for frame in frames:
        for text in frame.text:
            if (counts := ngram_counts(text)) is not None:
                total += counts > 0
                docs += 1
    yield pd.DataFrame({"bucket": np.arange(-1, BUCKETS), "docs": np.r_[docs, total]})


def _sample_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for lang, text in zip(frame.lang, frame.text, strict=True):
            if (counts := ngram_counts(text)) is not None:
                at = np.flatnonzero(counts)
                rows.append((lang, at.astype(np.uint16).tobytes(), counts[at].astype(np.uint32).tobytes()))
        yield pd.DataFrame(rows, columns=["lang", "buckets", "counts"])


def _fit(model: LanguageModel, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> None:
    """Set the weights by follow-the-regularised-leader, then the temperature."""
    held = max(1, len(rows) // 5)
    features = [model.features(at, counts) for at, counts in rows]
    z, n = np.zeros((BUCKETS, len(model.languages))), np.zeros((BUCKETS, len(model.languages)))

    def current(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * L1 - z[at]
        return np.where(np.abs(z[at]) > L1, shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2), 0.0)

    for _ in range(EPOCHS):
        for (at, values), label in zip(features[held:], labels[held:], strict=True):
            weights = current(at)
            error = softmax(values @ weights)
            error[label] -= 1
            gradient = values[:, None] * error
            squared = gradient**2
            z[at] += gradient - (np.sqrt(n[at] + squared) - np.sqrt(n[at])) / ALPHA * weights
            n[at] += squared
    model.weights = current(np.arange(BUCKETS)).astype(np.float32)

    scores = np.array([values @ model.weights[at] for at, values in features[:held]])
    choices = np.geomspace(0.02, 10, 60)
    loss = [-np.log(softmax(scores / t)[np.arange(held), labels[:held]] + 1e-12).mean() for t in choices]
    model.temperature = float(choices[int(np.argmin(loss))])


def train(docs: DataFrame, labelled: Column | None = None) -> LanguageModel:
    """Learn from the documents with a ``lang`` that ``labelled`` admits (all by default); no other text has a say."""
    known = docs.where(F.col("lang").isNotNull() & (labelled if labelled is not None else F.lit(True)))
    frequencies = known.select("text").mapInPandas(_document_frequencies, "bucket int, docs long").groupBy("bucket").agg(F.sum("docs"))
    found = np.zeros(BUCKETS + 1)
    for bucket, count in frequencies.collect():
        found[bucket + 1] = count
    idf = np.log((1 + found[0]) / (1 + found[1:])) + 1

    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    model = LanguageModel(sorted(sizes), idf, np.zeros((BUCKETS, max(1, len(sizes))), np.float32))
    if not sizes:
        return model
    share = F.create_map(*(F.lit(x) for lang, size in sizes.items() for x in (lang, min(1.0, SAMPLE_PER_LANGUAGE / size))))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)
    sample = known.where(drawn).select("lang", "text").mapInPandas(_sample_counts, "lang string, buckets binary, counts binary").toPandas()
    if len(sample):
        sample = sample.sort_values(["buckets", "counts", "lang"]).sample(frac=1, random_state=5)
        rows = [(np.frombuffer(b, np.uint16), np.frombuffer(c, np.uint32)) for b, c in zip(sample.buckets, sample.counts, strict=True)]
        _fit(model, rows, sample.lang.map(model.languages.index).to_numpy())
    return model


def _guess(spark: SparkSession, model: LanguageModel) -> Column:
    """``lang_pred`` and ``score`` of the column ``text``."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def guess(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        rows = []
        for text in texts:
            counts = ngram_counts(text) if model.languages else None
            if counts is None:
                rows.append((UNKNOWN, 0.0))
            else:
                chances = model.probabilities(counts)
                rows.append((model.languages[int(chances.argmax())], float(chances.max())))
        return pd.DataFrame(rows, columns=["lang_pred", "score"])

    return guess("text")


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, and ``lang_pred`` with its probability ``score``, of every document.

    A null text, one without letters, and any text when nothing could be
    learned get ``und`` and score 0.  Repeated rows give repeated results, an
    empty table an empty one, and further columns of ``docs`` are ignored.
    """
    return docs.select("doc_id", _guess(docs.sparkSession, model).alias("guess")).select("doc_id", "guess.lang_pred", "guess.score")


def with_known_language(docs: DataFrame, model: LanguageModel, min_score: float) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose language has a probability of ``min_score`` or more."""
    rows = docs.select(F.struct(*docs.columns).alias("doc"), _guess(docs.sparkSession, model).alias("guess"))
    return rows.where((F.col("guess.lang_pred") != UNKNOWN) & (F.col("guess.score") >= min_score)).select("doc.*")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: one in four, by a checksum of its id."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every row of the ``documents`` table, learned from the rows that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train(docs, ~held_out(F.col("doc_id")))
    return predict(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
