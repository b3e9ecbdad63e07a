"""Toxicity scores of texts from averaged subword embeddings.

Every word gives its character n-grams of three to five characters, word edges included.  Each
n-gram has a small vector; a text's vectors are averaged and go into a softmax over the two labels.
Vectors and softmax weights are trained together.  A misspelt word shares most n-grams with the
word it comes from, so it scores alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.texts import closed, code_points, fold_of, letter_scripts, mixed, read_table, slices

BUCKETS = 1 << 20
SIZES = (3, 4, 5)
DIMENSIONS = 4
# The largest number of labelled texts that a model is fitted on; up to a third of them are toxic.
MAX_LABELLED = 3000
THRESHOLD = 0.7
# A text's mean vector is scaled by this, since a few words among hundreds must decide.
GAIN = 32.0
# Adam's step size, and the share of it by which every vector is shortened after a step.  Only the
# vectors of n-grams that tell the labels apart steadily stay longer than nothing.
RATE = 0.03
SHRINK = 1.0


@dataclass
class ToxicityModel:
    """The log-odds that an n-gram bucket adds when averaged, and the log-odds of the rest."""

    weights: np.ndarray
    bias: float


def subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram of the texts, and the row of each, in no order within a text."""
    points, bounds = code_points(closed(texts))
    inside = (letter_scripts()[0][points] > 0) | ((points >= ord("0")) & (points <= ord("9")))
    codes = np.where(inside, points, 0).astype(np.uint64)
    row = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))
    key = codes * np.uint64(0x9E3779B97F4A7C15)
    valid = np.ones(len(codes), bool)
    buckets, rows = [], []
    for n in range(2, SIZES[-1] + 1):
        key = key[:-1] * np.uint64(0xD6E8FEB86659FD93) + codes[n - 1 :] if len(codes) >= n else key[:0]
        valid = valid[: len(key)] & (inside[n - 2 : n - 2 + len(key)] if n > 2 else True)
        if n in SIZES:
            at = np.flatnonzero(valid)
            buckets.append((mixed(key[at] + np.uint64(n)) & np.uint64(BUCKETS - 1)).astype(np.int32))
            rows.append(row[at])
    return np.concatenate(buckets), np.concatenate(rows)


def sample_labels(labels: DataFrame, limit: int) -> DataFrame:
    """Up to ``limit`` labelled ids, a third of them toxic if there are enough.

    The choice follows a hash of the id, so it is the same on every run.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    parts = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for k, n in ((1, limit // 3), (0, limit - limit // 3))]
    return parts[0].unionByName(parts[1])


def _features(docs: DataFrame, sample: DataFrame) -> pa.Table:
    """Label, n-gram buckets and their shares, one row per sampled text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bucket, row = subwords(batch["text"])
            keys, counts = np.unique(row.astype(np.int64) * BUCKETS + bucket, return_counts=True)
            rows = keys // BUCKETS
            shares = counts / np.bincount(rows, counts, batch.num_rows)[rows]
            bounds = pa.array(np.searchsorted(rows, np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["toxic"].cast(pa.int32()), pa.ListArray.from_arrays(bounds, pa.array(keys % BUCKETS, pa.int32())), pa.ListArray.from_arrays(bounds, pa.array(shares, pa.float32()))],
                ["toxic", "bucket", "share"],
            )

    # The sample has at most MAX_LABELLED rows of two numbers.
    texts = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")
    return texts.mapInArrow(run, "toxic int, bucket array<int>, share array<float>").toArrow()


def train(labels: np.ndarray, first: np.ndarray, bucket: np.ndarray, share: np.ndarray, epochs: int = 12, shrink: float = SHRINK, seed: int = 7) -> ToxicityModel:
    """Fit vectors and softmax weights by Adam on mini-batches.

    Text i has label ``labels[i]`` and the entries from ``first[i]`` to ``first[i + 1]`` of
    ``bucket`` and ``share``.  N-grams of a single text are left out: they tell nothing of others.
    """
    rng = np.random.default_rng(seed)
    used, index, seen = np.unique(bucket, return_inverse=True, return_counts=True)
    keep = seen[index] > 1
    names = np.cumsum(seen > 1) - 1
    rows = np.repeat(np.arange(len(labels)), np.diff(first))[keep]
    index, share, used = names[index[keep]], share[keep] * GAIN, used[seen > 1]
    first = np.searchsorted(rows, np.arange(len(labels) + 1))
    params = [rng.normal(0, 0.1, (len(used), DIMENSIONS)).astype(np.float32), rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32)]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in params]
    step = 0
    for _ in range(epochs if len(used) and len(labels) else 0):
        order = rng.permutation(len(labels))
        for batch in np.array_split(order, max(1, len(order) // 128)):
            step += 1
            sizes = first[batch + 1] - first[batch]
            local = np.repeat(np.arange(len(batch)), sizes)
            at = np.repeat(first[batch] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
            own, weight = index[at], share[at]
            vectors = params[0][own] * weight[:, None]
            mean = np.stack([np.bincount(local, vectors[:, d], len(batch)) for d in range(DIMENSIONS)], axis=1)
            logits = mean @ params[1] + params[2]
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(len(batch)), labels[batch]] -= 1
            error /= len(batch)
            back = error @ params[1].T
            slopes = [
                np.stack([np.bincount(own, weight * back[local, d], len(used)) for d in range(DIMENSIONS)], axis=1),
                mean.T @ error,
                error.sum(axis=0),
            ]
            for p, (m, v), slope in zip(params, moments, slopes):
                m += 0.1 * (slope - m)
                v += 0.01 * (slope * slope - v)
                p -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
            params[0] *= np.maximum(0, 1 - RATE * shrink / (np.linalg.norm(params[0], axis=1, keepdims=True) + 1e-9))
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = GAIN * (params[0] @ (params[1][:, 1] - params[1][:, 0]))
    return ToxicityModel(weights, float(params[2][1] - params[2][0]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """A model from the texts of ``docs`` that ``labels`` (doc_id, toxic) marks, at most ``max_labelled`` of them."""
    found = _features(docs, sample_labels(labels, max_labelled)).combine_chunks()
    if not found.num_rows:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 0.0)
    lists = found["bucket"].combine_chunks()
    return train(found["toxic"].to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]), lists.flatten().to_numpy(), found["share"].combine_chunks().flatten().to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``, higher where toxic is likelier.

    A text without words, null and empty ones included, scores 0.  Rows repeat as in ``docs``.
    """
    # The model's size is fixed: one number per bucket.
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value.weights, shared.value.bias
        for batch in slices(batches):
            bucket, row = subwords(batch["text"])
            n = np.bincount(row, minlength=batch.num_rows)
            mean = np.bincount(row, weights[bucket], batch.num_rows) / np.maximum(n, 1)
            score = np.where(n > 0, 1 / (1 + np.exp(-np.clip(mean + bias, -30, 30))), 0.0)
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(score, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def document_toxicity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every text of ``documents``, learning from the ``labels`` of two of their three folds."""
    docs = read_table(spark, source_dir, "documents")
    labels = read_table(spark, source_dir, "labels")
    scores = score_toxicity(docs, fit_toxicity(docs, labels.where(fold_of("doc_id", 3) != 1)))
    return scores.select("doc_id", (fold_of("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
