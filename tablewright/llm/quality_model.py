"""A text quality classifier: logistic regression on hashed word n-grams.

Words and word pairs are hashed to ``2 ** BUCKET_BITS`` weights. The weights
are learned one document at a time with follow-the-regularised-leader updates,
which keep a step size per weight and leave rare features at exactly zero. A
document's score is the logistic function of one sparse dot product.

The model is fitted in one task on at most ``most_rows`` labelled documents;
scoring reads every document in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.word_hashes import sequence_hashes, word_slices

BUCKET_BITS = 18


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text the hashed n-grams it has and their weight (unit length)."""
    shift = np.uint64(64 - BUCKET_BITS)
    for _, words, bounds in word_slices(texts):
        single = (words >> shift).astype(np.int32)
        double = (sequence_hashes(words, 2) >> shift).astype(np.int32)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            both = np.concatenate((single[start:end], double[start : max(end - 1, start)]))
            bucket, count = np.unique(both, return_counts=True)
            value = np.sqrt(count)
            yield bucket, (value / max(np.sqrt(count.sum()), 1.0)).astype(np.float32)


def follow_the_leader(buckets: list[np.ndarray], values: list[np.ndarray], labels: np.ndarray, epochs: int = 10,
                      alpha: float = 2.0, beta: float = 1.0, l1: float = 0.1, l2: float = 0.1) -> np.ndarray:
    """Weights (the last one is the intercept) after ``epochs`` passes in order."""
    size = (1 << BUCKET_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(at):
        zi = z[at]
        lead = -(zi - np.sign(zi) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2)
        return np.where(np.abs(zi) <= l1, 0.0, lead)

    for _ in range(epochs):
        for bucket, value, label in zip(buckets, values, labels):
            at, x = np.append(bucket, size - 1), np.append(value, 1.0)
            w = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            step = (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / alpha
            z[at] += slope - step * w
            n[at] += slope**2
    return weights(np.arange(size)).astype(np.float32)


def fit_quality(documents: DataFrame, labels: DataFrame, label: str, most_rows: int = 10_000) -> np.ndarray:
    """Learn ``label`` (0 or 1) of the table ``labels`` (doc_id, label) from texts.

    Rows with a null label or doc_id are ignored, as are labels without a
    document. Beyond ``most_rows`` labelled rows, those with the smallest hash
    of doc_id are used. Without any, all weights are zero (every score is 0.5).
    """
    seed = F.xxhash64("doc_id", F.lit(11))
    rows = (labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
            .select("doc_id", F.col(label).cast("double").alias("label"), seed.alias("seed"))
            .orderBy("seed", "doc_id", "label").limit(most_rows))
    # At most most_rows small rows, so the texts stay where they are.
    known = documents.select("doc_id", "text").join(F.broadcast(rows), "doc_id")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_features(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("seed"), batch.column("label"),
                 pa.array([b for b, _ in found], pa.list_(pa.int32())), pa.array([v for _, v in found], pa.list_(pa.float32()))],
                names=["seed", "label", "bucket", "value"])

    def learn(sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.sort_values(["seed", "label"], kind="stable")
        w = follow_the_leader(list(sample["bucket"]), list(sample["value"]), sample["label"].to_numpy())
        return pd.DataFrame({"weights": [w.tobytes()]})

    features = known.select("seed", "label", "text").mapInArrow(
        read, "seed long, label double, bucket array<int>, value array<float>")
    fitted = features.groupBy().applyInPandas(learn, "weights binary").collect()
    if not fitted:
        return np.zeros((1 << BUCKET_BITS) + 1, dtype=np.float32)
    return np.frombuffer(fitted[0]["weights"], np.float32)


def score_quality(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """``documents`` with ``score`` (0 to 1) of each whole text; a column of that
    name is replaced. Null and empty texts get the score of the intercept."""
    shared = documents.sparkSession.sparkContext.broadcast(weights)
    others = [c for c in documents.columns if c not in ("text", "score")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        for batch in batches:
            sums = np.array([w[b] @ v for b, v in _features(batch.column("text"))], dtype=np.float64) + w[-1]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in others], pa.array(1 / (1 + np.exp(-sums)))], names=[*others, "score"])

    schema = T.StructType([documents.schema[c] for c in others] + [T.StructField("score", T.DoubleType())])
    return documents.select(*others, "text").mapInArrow(score, schema)
