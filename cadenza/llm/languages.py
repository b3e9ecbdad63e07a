"""Language of texts, also where one text mixes several.

A word's script narrows the languages it can belong to.  Letter trigrams score the word under
each of those, and a Viterbi pass over the words, with a penalty for every change of language,
labels spans.  The document takes the language of most of its letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.texts import closed, code_points, fold_of, letter_scripts, mixed, read_table, slices

BUCKETS = 1 << 15
SWITCH_PENALTY = 12.0
# Texts whose words are labelled together; their scores must fit into memory.
BATCH_BYTES = 4 << 20
UNDETERMINED = "und"
# A language is written in a script if that script has at least this share of its letters.
SCRIPT_SHARE = 0.01


@dataclass
class LanguageModel:
    """Languages in order; log probability of each trigram bucket, and the scripts, by language."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per letter of the texts its position, trigram bucket and script; and the texts' bounds.

    The neighbours of a letter that are no letters count as one and the same boundary.
    """
    points, bounds = code_points(closed(texts))
    scripts = letter_scripts()[0][points]
    letters = np.where(scripts > 0, points, 0).astype(np.uint64)
    at = np.flatnonzero(scripts)
    # The last character is always a line end, so index -1 is a boundary as well.
    key = (letters[at - 1] << np.uint64(42)) | (letters[at] << np.uint64(21)) | letters[at + 1]
    return at, (mixed(key) & np.uint64(BUCKETS - 1)).astype(np.int64), scripts[at], bounds


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Count the letter trigrams of every language over all rows of ``labelled`` (text, lang).

    Rows with a null text or language teach nothing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            at, bucket, script, bounds = _trigrams(batch["text"])
            names = batch["lang"].dictionary_encode()
            row = np.searchsorted(bounds, at, side="right") - 1
            lang = names.indices.to_numpy(zero_copy_only=False)[row]
            for k, name in enumerate(names.dictionary.to_pylist()):
                own = lang == k
                found = np.bincount(bucket[own], minlength=BUCKETS + 256)
                found[BUCKETS:] += np.bincount(script[own], minlength=256)
                totals[name] = totals.get(name, 0) + found
        for name, found in totals.items():
            keys = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(keys), pa.string()), pa.array(keys, pa.int32()), pa.array(found[keys], pa.int64())], ["lang", "key", "n"])

    rows = labelled.where("lang is not null and text is not null").select("lang", "text")
    counts = rows.mapInArrow(count, "lang string, key int, n long").groupBy("lang", "key").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), BUCKETS + 256))
    table[np.searchsorted(languages, counts["lang"]) if languages else [], counts["key"].astype(int)] = counts["n"]
    grams, scripts = table[:, :BUCKETS] + 0.5, table[:, BUCKETS:]
    scores = np.log(grams / grams.sum(axis=1, keepdims=True)).T.astype(np.float32)
    return LanguageModel(languages, np.ascontiguousarray(scores), scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=1, keepdims=True), 1))


def best_paths(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """For each word its language on the best path through its document.

    ``scores`` has a row per word and a column per language; document d has the words from
    ``first[d]`` to ``first[d + 1]``.  All documents advance together, one word a step.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = first[:-1][order], lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), side="left")
    switched = np.zeros(scores.shape, bool)
    previous = np.zeros(len(scores), np.int16)
    best = np.zeros((len(lengths), scores.shape[1]), np.float32)
    for t in range(steps):
        k = active[t]
        word = starts[:k] + t
        top = best[:k].argmax(axis=1)
        moved = best[np.arange(k), top][:, None] - penalty
        change = moved > best[:k]
        switched[word] = change
        previous[word] = top
        best[:k] = np.where(change, moved, best[:k]) + scores[word]
    path = np.zeros(len(scores), np.int16)
    state = best.argmax(axis=1) if len(best) else np.zeros(0, np.int64)
    for t in range(steps - 1, -1, -1):
        k = active[t]
        word = starts[:k] + t
        path[word] = state[:k]
        state[:k] = np.where(switched[word, state[:k]], previous[word], state[:k])
    return path


def _word_scores(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, ...]:
    """Scores, first character, length and document of every word."""
    at, bucket, script, bounds = _trigrams(texts)
    row = np.searchsorted(bounds, at, side="right") - 1
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) > 1) | (np.diff(row) > 0)
    starts = np.flatnonzero(new)
    if not len(starts):
        return np.zeros((0, len(model.languages)), np.float32), starts, starts, starts
    scores = np.add.reduceat(model.scores[bucket], starts, axis=0)
    allowed = model.scripts[:, script[starts]].T
    scores[~allowed & allowed.any(axis=1, keepdims=True)] = -1e9
    return scores, at[starts] - bounds[row[starts]], np.diff(starts, append=len(at)), row[starts]


def _labelled(texts: pa.Array, model: LanguageModel, penalty: float) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Language, score and spans of each text."""
    names = np.array([*model.languages, UNDETERMINED], dtype=object)
    width, rows = len(model.languages), len(texts)
    found, offset = [], 0
    for part in slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])])):
        scores, start, size, row = _word_scores(part["text"], model)
        found.append((scores, start, size, row + offset))
        offset += part.num_rows
    scores, start, size, row = (np.concatenate(x) for x in zip(*found))
    if not width:
        scores, start, size, row = scores[:0], start[:0], size[:0], row[:0]
    path = best_paths(scores, np.searchsorted(row, np.arange(rows + 1)), penalty)
    letters = np.bincount(row * (width + 1) + path, size, rows * (width + 1)).reshape(rows, width + 1)
    total = letters.sum(axis=1)
    best = np.where(total > 0, letters.argmax(axis=1), width)
    share = np.where(total > 0, letters.max(axis=1) / np.maximum(total, 1), 0.0)
    new = np.ones(len(path), bool)
    new[1:] = (np.diff(path) != 0) | (np.diff(row) != 0)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(path)) - 1 if len(first) else first
    ends = pa.array(start[last] + size[last], pa.int32())
    spans = pa.StructArray.from_arrays([pa.array(names[path[first]], pa.string()), pa.array(start[first], pa.int32()), ends], ["lang", "start", "end"])
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(row[first], np.arange(rows + 1)), pa.int32()), spans)
    return pa.array(names[best], pa.string()), pa.array(share, pa.float64()), lists


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``spans`` of every row of ``docs``.

    ``score`` is the share of the text's letters in spans of ``lang_pred``.  ``spans`` lists the
    language and the first and last (exclusive) character of each span.  A text that is null or has no
    letter, or any text under a model without languages, is ``und`` with score 0 and no spans.
    Equal shares go to the language that sorts first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=BATCH_BYTES):
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), *_labelled(batch["text"], model, penalty)], ["doc_id", "lang_pred", "score", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double, spans array<struct<lang string, start int, end int>>")


def language_of(text: str, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> Column:
    """The language of a text column, as ``lang_pred`` above."""

    def run(texts: pa.Array) -> pa.Array:
        parts = slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), size=BATCH_BYTES)
        found = [_labelled(part["text"], model, penalty)[0] for part in parts]
        return pa.concat_arrays(found) if found else pa.array([], pa.string())

    return F.arrow_udf(run, "string")(text)


def document_languages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label every text of ``documents``, learning from three of its four folds."""
    docs = read_table(spark, source_dir, "documents")
    model = fit_languages(docs.where(fold_of("doc_id", 4) != 2))
    found = identify_languages(docs, model)
    return found.select("doc_id", (fold_of("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "spans")
