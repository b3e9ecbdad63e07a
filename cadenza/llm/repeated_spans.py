"""Removal of passages that occur more than once in a corpus.

A text is cut at the ends of sentences, and where none is near, between two words that their hashes
choose.  Of any ``REACH`` places between words that follow each other at least one is a cut, and which
one depends on the words around it only, so copies of a passage are cut alike.  From every cut on and
up to every cut a run of at least twenty words is hashed, so that runs cover a passage to its outermost
cuts; every passage of 51 words has one.  A run that some other place in the corpus has first is a
repeat, and every piece that a repeat covers is removed; the first occurrence stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.texts import Words, mixed, range_hashes, read_table, slices, stored

MIN_WORDS = 20
# A run within one sentence has at least so many words: shorter sentences may recur by themselves.
MIN_WORDS_INSIDE = 25
# The first cut of a passage comes after REACH words at most, the run's end REACH - 1 words after its
# least length at most: 13 + 25 + 12 = 50 words.
REACH = 13


def _least(values: np.ndarray) -> np.ndarray:
    """The least of every ``REACH`` neighbouring values."""
    size = 1
    while size < REACH:
        step = min(size, REACH - size)
        values = np.minimum(values[:-step], values[step:])
        size += step
    return values


def _merged(*places: np.ndarray) -> np.ndarray:
    """All places in ascending order, each once."""
    joined = np.sort(np.concatenate(places), kind="stable")
    return joined[np.diff(joined, prepend=-1) > 0]


class Sentences:
    """Sentences, or pieces of them, of a slice of texts: ``cuts`` bounds them in the bytes ``raw``, ``first`` in each row.

    Each run goes from sentence ``start`` to ``end`` (exclusive) and has a hash of its words.
    """

    def __init__(self, texts: pa.Array):
        words = Words(texts, lower=False)
        self.raw, self.bounds = words.raw, words.bounds
        blank = (self.raw == 10) | (self.raw == 32) | (self.raw == 9) | (self.raw == 13)
        stop = (self.raw == ord(".")) | (self.raw == ord("!")) | (self.raw == ord("?"))
        # Closing signs between a stop and the next blank belong to the sentence.
        blanks, stops = np.flatnonzero(blank), np.flatnonzero(stop)
        after = blanks[np.searchsorted(blanks, stops)]
        closed = np.searchsorted(words.starts, stops) == np.searchsorted(words.starts, after)
        cuts = _merged(self.bounds, after[closed] + 1, np.flatnonzero(self.raw == 10) + 1)
        # The weight of the place before each word and after the last: 0 at the end of a sentence.
        size = len(words.hashes)
        weight = np.zeros(size + 1, np.uint64)
        if size:
            weight[1:-1] = mixed(words.hashes[:-1] * np.uint64(3) + words.hashes[1:]) | np.uint64(1)
        ends = np.searchsorted(words.starts, cuts)
        weight[ends] = 0
        beyond = np.full(MIN_WORDS_INSIDE + REACH, np.iinfo(np.uint64).max)
        padded = np.concatenate([beyond, weight, beyond])
        # A place is a cut if it has the least weight of any REACH places around it.
        least = _least(np.concatenate([beyond[1:REACH], weight, beyond[1:REACH]]))
        chosen = weight == ~_least(~least)
        self.cuts = _merged(cuts, words.starts[np.flatnonzero(chosen[:-1] & (weight[:-1] > 0))])
        word = np.searchsorted(words.starts, self.cuts)
        self.first = np.searchsorted(self.cuts, self.bounds)
        n = len(self.cuts) - 1
        self.row = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.first))
        # A sentence without a word would start or end the same run as its neighbour.
        at = np.flatnonzero(np.diff(word) > 0)
        ended = np.cumsum(weight == 0)

        def partner(places: np.ndarray, way: int) -> np.ndarray:
            """The other end of the run that starts (``way`` 1) or ends (-1) at each place."""

            def cut_after(length: int) -> np.ndarray:
                window = places[:, None] + way * (length + np.arange(REACH)) + len(beyond)
                return places + way * (length + np.argmin(padded[np.clip(window, 0, len(padded) - 1)], axis=1))

            other = cut_after(MIN_WORDS)
            low, high = np.minimum(places, other), np.maximum(places, other)
            inside = ended[np.clip(high - 1, 0, size)] == ended[np.clip(low, 0, size)]
            return np.where(inside, cut_after(MIN_WORDS_INSIDE), other)

        low, high = word[self.first[self.row[at]]], word[self.first[self.row[at] + 1]]
        end, start = partner(word[at], 1), partner(word[at + 1], -1)
        onward, backward = end <= high, start >= low
        end = np.searchsorted(word, end[onward])
        start = np.searchsorted(word, start[backward], side="right") - 1
        runs = _merged(at[onward] * (n + 1) + end, start * (n + 1) + at[backward] + 1)
        self.start, self.end = runs // (n + 1), runs % (n + 1)
        self.hashes = range_hashes(words.hashes, word[self.start], word[self.end])


def _runs(docs: DataFrame) -> DataFrame:
    """``hash``, ``doc_id``, a hash of the whole text, first sentence and sentence after the last of every run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = Sentences(batch["text"])
            row = found.row[found.start]
            own = batch.select(["doc_id", "whole"]).take(pa.array(row))
            places = [pa.array((at - found.first[row]).astype(np.int32)) for at in (found.start, found.end)]
            yield pa.RecordBatch.from_arrays([pa.array(found.hashes.view(np.int64)), *own.columns, *places], ["hash", "doc_id", "whole", "start", "end"])

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("whole"), "text")
    return texts.mapInArrow(run, "hash long, doc_id long, whole long, start int, end int")


def _without(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    """The texts without the sentences that ``repeats`` covers, a list of pairs (start, end) per text."""
    out = []
    for batch in slices(iter([pa.RecordBatch.from_arrays([texts, repeats], ["text", "repeats"])])):
        found = Sentences(batch["text"])
        lists = batch["repeats"]
        sizes = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(int)
        offset, pairs = np.repeat(found.first[:-1], sizes), lists.flatten()
        change = np.zeros(len(found.cuts), np.int64)
        np.add.at(change, offset + pairs.field("start").to_numpy(), 1)
        np.add.at(change, offset + pairs.field("end").to_numpy(), -1)
        keep = np.repeat(np.cumsum(change[:-1]) == 0, np.diff(found.cuts))
        keep[found.bounds[1:] - 1] = False
        kept = np.concatenate([[0], np.cumsum(keep)])[found.bounds]
        cut = pa.LargeStringArray.from_buffers(batch.num_rows, pa.py_buffer(kept.astype(np.int64).tobytes()), pa.py_buffer(found.raw[keep].tobytes()))
        out.append(cut.cast(pa.string()))
    return pa.concat_arrays(out) if out else pa.array([], pa.string())


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with every repeated passage removed from ``text`` but where it stands first.

    First is the least ``doc_id``, then the earliest sentence.  A text of repeats only becomes
    empty; a null text stays null.  Rows with a null id stay as they are and hold no first
    occurrence.  Rows that repeat an id with the same text keep the same sentences, those that repeat it
    with another text are judged by their own.  All other columns pass through.
    """
    runs = _runs(docs)
    # Most runs occur once: the count takes their hashes only, and places are compared for the rest.
    # Both aggregates are stored before they are joined, so that Spark can split a hash that is everywhere.
    repeated = stored(runs.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"), "repeated-hashes")
    again = stored(runs.join(repeated, "hash", "left_semi"), "repeated-runs")
    place = F.struct("doc_id", "whole", "start")
    first = stored(again.groupBy("hash").agg(F.min(place).alias("first")), "first-runs")
    later = again.join(first, "hash").where(place > F.col("first"))
    # At most two entries for each of the document's sentences.
    repeats = later.groupBy(F.col("doc_id").alias("_id"), F.col("whole").alias("_whole")).agg(F.collect_set(F.struct("start", "end")).alias("_repeats"))
    joined = docs.join(repeats, (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_whole")), "left")
    text = F.when(F.col("_repeats").isNotNull(), F.arrow_udf(_without, "string")("text", "_repeats")).otherwise(F.col("text"))
    return joined.select(*[text.alias("text") if name == "text" else F.col(name) for name in docs.columns])


def documents_without_repeats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """``documents`` without repeated passages: id, remaining text and number of characters removed."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", F.length("text").alias("before"))
    return remove_repeats(docs).select("doc_id", "text", (F.col("before") - F.length("text")).alias("n_removed"))
