"""Quality of documents, judged by the text and by the site that it comes from.

A logistic classifier reads simple marks of the text: letters, capitals, digits, signs, repeated
words.  Its probabilities, and labels where there are any, are summed per host and per path of a
host.  Each path's mean is shrunk towards its host's, and each host's towards the corpus, the more
the fewer documents it has; the shrinkage follows from how much the sites differ.  A document's
score joins its own evidence with the odds of its path.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.texts import Words, read_table, slices, stored

MAX_LABELLED = 20_000
KEEP = 0.5
# A site's odds never count more than this many times for or against its documents.
MAX_SITE_ODDS = 4.0
MARKS = 10


def text_marks(texts: pa.Array) -> np.ndarray:
    """One row of ``MARKS`` numbers from 0 to about 1 for each text; an empty text has zeros."""
    words = Words(texts, lower=False)
    raw, bounds = words.raw, words.bounds
    n = len(bounds) - 1
    sizes = np.maximum(np.diff(bounds), 2) - 1
    share = lambda inside: np.diff(np.concatenate([[0], np.cumsum(inside)])[bounds]) / sizes
    capital = (raw >= 65) & (raw <= 90)
    digit = (raw >= 48) & (raw <= 57)
    stop = (raw == 46) | (raw == 44)
    sign = (raw > 32) & (raw < 127) & ~capital & ~digit & ~stop & ~((raw >= 97) & (raw <= 122))
    counts = np.diff(words.first)
    distinct = np.bincount((np.unique(np.stack([words.doc.astype(np.uint64), words.hashes]), axis=1)[0]).astype(int), minlength=n) if len(words.doc) else np.zeros(n)
    again = np.zeros(len(words.doc), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (words.doc[1:] == words.doc[:-1])
    lengths = np.bincount(words.doc, words.ends - words.starts, n)
    per_word = np.maximum(counts, 1)
    marks = [share(capital), share(digit), share(stop) * 5, share(sign), share(sign) > 0.03, share(capital) > 0.3]
    marks += [np.minimum(lengths / per_word / 10, 2), np.where(counts, 1 - distinct / per_word, 0), np.bincount(words.doc, again, n) / per_word, np.log1p(counts) / 10]
    return np.stack([m.astype(float) for m in marks], axis=1)


def train(marks: np.ndarray, good: np.ndarray, steps: int = 40) -> np.ndarray:
    """Weights of a logistic regression with a small ridge, by Newton's method; the last is the bias."""
    x = np.column_stack([marks, np.ones(len(marks))])
    weights = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], 1e-2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - good) + ridge * weights
        change = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), slope)
        weights -= np.clip(change, -5, 5)
        if np.abs(change).max() < 1e-6:
            break
    return weights


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> np.ndarray:
    """Weights from at most ``max_labelled`` labelled texts, chosen by a hash of their ids."""
    chosen = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("_good")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            marks = pa.FixedSizeListArray.from_arrays(pa.array(text_marks(batch["text"]).reshape(-1)), MARKS).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["_good"].cast(pa.int32()), marks], ["good", "marks"])

    found = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "_good").mapInArrow(run, "good int, marks array<double>").toArrow()
    if not found.num_rows:
        return np.zeros(MARKS + 1)
    return train(found["marks"].combine_chunks().flatten().to_numpy().reshape(-1, MARKS), found["good"].to_numpy())


def _shrunk(groups: DataFrame, prior: Column, strength: float) -> Column:
    return (F.col("good") + prior * strength) / (F.col("n") + strength)


def _strength(groups: DataFrame, prior: Column) -> float:
    """How many documents the prior is worth, by the spread of the groups' means beyond chance."""
    mean = F.col("good") / F.col("n")
    noise = F.sum(prior * (1 - prior))
    spread, chance, inner = groups.agg(F.sum(F.col("n") * (mean - prior) ** 2), noise, F.sum(F.col("n") * prior * (1 - prior))).first()
    n = groups.agg(F.sum("n")).first()[0]
    if not n or not inner:
        return 1.0
    between = max(0.0, (spread - chance) / n)
    return float(min(1e6, max(1.0, inner / n / max(between, 1e-9))))


def score_quality(docs: DataFrame, labels: DataFrame, weights: np.ndarray, host: str = "host", path: str = "path") -> DataFrame:
    """``doc_id``, ``score``, ``keep``, and the means of host and path, for every document with an id.

    ``score`` is the probability of good quality, ``keep`` whether it reaches ``KEEP``.  A null host or
    path is a site of its own; a null text counts as empty.  ``labels`` (doc_id, quality) may cover
    any part of the documents; a document with several labels has the lowest.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            odds = np.column_stack([text_marks(batch["text"]), np.ones(batch.num_rows)]) @ weights
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), batch["host"], batch["path"], pa.array(np.clip(odds, -12, 12))], ["doc_id", "host", "path", "odds"])

    named = docs.where("doc_id is not null").select("doc_id", "text", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"))
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = stored(named.mapInArrow(run, "doc_id long, host string, path string, odds double").join(known, "doc_id", "left"), "text-quality")
    # Sums per path, then per host: no site's documents come together.
    good = F.coalesce(F.col("quality").cast("double"), 1 / (1 + F.exp(-F.col("odds"))))
    paths = stored(rows.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum(good).alias("good")), "paths")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total = hosts.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    corpus = min(1 - 1e-6, max(1e-6, (total["good"] or 0.0) / (total["n"] or 1)))
    hosts = hosts.select("host", _shrunk(hosts, F.lit(corpus), _strength(hosts, F.lit(corpus))).alias("host_mean"))
    paths = paths.join(hosts, "host")
    paths = paths.select("host", "path", "host_mean", _shrunk(paths, F.col("host_mean"), _strength(paths, F.col("host_mean"))).alias("path_mean"))
    logit = lambda p: F.log(p / (1 - p))
    bounded = lambda p: F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    limit = float(np.log(MAX_SITE_ODDS))
    site = F.greatest(F.lit(-limit), F.least(F.lit(limit), logit(bounded(F.col("path_mean"))) - logit(F.lit(corpus))))
    score = 1 / (1 + F.exp(-(F.col("odds") + site)))
    return rows.join(paths, ["host", "path"]).select("doc_id", score.alias("score"), (score >= KEEP).alias("keep"), "host_mean", "path_mean")


def document_quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge ``documents``, with ``source`` as the host and the language section as the path."""
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    return score_quality(docs, labels, fit_quality(docs, labels), host="source", path="lang")
