"""Toxicity scores from a factorization machine over hashed terms.

A text is the set of its terms: words, and the first letters of words, which
catch inflected forms.  The factorization machine gives each term a weight and
each pair of terms an interaction, the product of two small vectors, so that a
combination (an insult next to the mention of a group) can weigh more than the
sum of its parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from croppanel.llm.words import ASCII_LOWER, IS_PUNCTUATION, blocks, span_hashes, text_bytes, word_spans

BUCKETS = 1 << 20
#: Bytes of a word's start that also count as terms.
PREFIXES = (4, 5, 6, 7)
#: Most documents of each label that the training sample holds, about.
SAMPLE_PER_LABEL = 4000
#: Terms that the model uses, the most telling ones of the sample.
TERMS = 2048
FACTORS, EPOCHS, BATCH, RATE, PENALTY = 4, 30, 256, 0.05, 1e-4
THRESHOLD = 0.3


def terms(data: np.ndarray) -> np.ndarray:
    """The distinct term buckets of a text."""
    found = [np.zeros(0, np.int32)]
    for block in blocks(data):
        lowered = ASCII_LOWER[block]
        starts, ends = word_spans(lowered, IS_PUNCTUATION)
        spans = [(starts, ends)] + [(s := starts[ends - starts >= n], s + n) for n in PREFIXES]
        starts, ends = (np.concatenate(x) for x in zip(*spans, strict=True))
        found.append((span_hashes(lowered, starts, ends) % np.uint64(BUCKETS)).astype(np.int32))
    return np.unique(np.concatenate(found))


@dataclass
class ToxicityModel:
    """Weights of the chosen terms; ``position`` gives the place of each bucket, -1 if it is not used."""

    position: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, buckets: np.ndarray) -> float:
        at = self.position[buckets]
        at = at[at >= 0]
        vectors = self.factors[at]
        pairs = 0.5 * ((vectors.sum(0) ** 2).sum() - (vectors**2).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[at].sum() + pairs, -30, 30))))


def _fit(rows: list[np.ndarray], labels: np.ndarray, share: float) -> ToxicityModel:
    """Learn from term sets; ``share`` is the share of toxic documents outside the sample."""
    count = np.zeros((2, BUCKETS), np.int32)
    for row, label in zip(rows, labels, strict=True):
        count[int(label)][row] += 1
    size = np.maximum(np.bincount(labels.astype(int), minlength=2), 1)[:, None]
    rate = count / size
    telling = (rate[1] - rate[0]) ** 2 / (rate.sum(0) + 1e-3)
    chosen = np.argsort(-telling, kind="stable")[:TERMS]
    position = np.full(BUCKETS, -1, np.int16)
    position[chosen] = np.arange(len(chosen))

    x = np.zeros((len(rows), TERMS), np.float32)
    for k, row in enumerate(rows):
        at = position[row]
        x[k, at[at >= 0]] = 1
    random = np.random.default_rng(3)
    bias, weights, factors = 0.0, np.zeros(TERMS, np.float32), random.normal(0, 0.01, (TERMS, FACTORS)).astype(np.float32)
    seen_w, seen_v = np.full(TERMS, 1e-6, np.float32), np.full((TERMS, FACTORS), 1e-6, np.float32)
    for _ in range(EPOCHS):
        order = random.permutation(len(rows))
        for start in range(0, len(rows), BATCH):
            part = order[start : start + BATCH]
            now = x[part]
            sums = now @ factors
            logit = bias + now @ weights + 0.5 * ((sums**2).sum(1) - now @ (factors**2).sum(1))
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[part]).astype(np.float32) / len(part)
            slope_w = now.T @ error + PENALTY * weights
            slope_v = now.T @ (error[:, None] * sums) - (now.T @ error)[:, None] * factors + PENALTY * factors
            seen_w += slope_w**2
            seen_v += slope_v**2
            weights -= RATE * slope_w / np.sqrt(seen_w)
            factors -= RATE * slope_v / np.sqrt(seen_v)
            bias -= RATE * float(error.sum())
    sampled = float(np.clip(labels.mean(), 1e-6, 1 - 1e-6))
    share = float(np.clip(share, 1e-6, 1 - 1e-6))
    bias += np.log(share / (1 - share)) - np.log(sampled / (1 - sampled))
    return ToxicityModel(position, float(bias), weights, factors)


def _sample_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [terms(data).tobytes() for data in text_bytes(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["toxic", "terms"])


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the texts whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Without both labels there is nothing to tell apart, and every text gets
    the share of toxic labels as its score.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = sizes.get(1, 0) / max(1, sum(sizes.values()))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.when(
        F.col("toxic") == 1, min(1.0, SAMPLE_PER_LABEL / max(1, sizes.get(1, 0)))
    ).otherwise(min(1.0, SAMPLE_PER_LABEL / max(1, sizes.get(0, 0)))) * (1 << 20)
    drawn_labels = F.broadcast(known.where(drawn))  # about SAMPLE_PER_LABEL rows of each label at most
    sample = (
        docs.select("doc_id", "text").join(drawn_labels, "doc_id").select("toxic", "text").mapInArrow(_sample_terms, "toxic int, terms binary")
    ).toPandas()
    if len(set(sample.toxic)) < 2:
        empty = np.zeros(0, np.float32)
        bias = np.log((share + 1e-6) / (1 - share + 1e-6))
        return ToxicityModel(np.full(BUCKETS, -1, np.int16), float(bias), empty, empty.reshape(0, FACTORS))
    sample = sample.sort_values(["terms", "toxic"])
    return _fit([np.frombuffer(t, np.int32) for t in sample.terms], sample.toxic.to_numpy(np.float32), share)


def predict(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and the toxicity ``score`` of every whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(terms(data)) for data in text_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: one in four, by a checksum of its id."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every row of the ``documents`` table, learned from the labels that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    return predict(docs, train(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
