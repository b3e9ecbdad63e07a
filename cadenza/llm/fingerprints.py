"""Fingerprints of documents from their least probable stretches of bytes.

Every window of a few dozen bytes has an entropy.  Windows whose entropy is rare in the corpus are
improbable and so characteristic.  The rarest window of each neighbourhood is hashed into a chain
of small Bloom filters, in text order.  Two fingerprints are alike as far as the filters of the
shorter one overlap with filters of the other beyond what chance gives.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.texts import filled, mixed, range_hashes, read_table, slices, utf8_bytes

WINDOW = 32
# A window is selected if none of this many windows before and after it is rarer.
REACH = 24
LEVELS = 256
FILTER_BITS = 2048
FILTER_FEATURES = 128
PROBES = 5

_COUNTS = np.arange(WINDOW + 2)
_TERMS = np.round(_COUNTS * np.log2(np.maximum(_COUNTS, 1)) * (1 << 16)).astype(np.int32)
# What the sum of n log n grows by when a byte's count in the window grows to n.
_GROWTH = np.diff(_TERMS, prepend=0).astype(np.int32)


def entropy_levels(raw: np.ndarray) -> np.ndarray:
    """The entropy of every window of ``raw``, in ``LEVELS`` steps from one repeated byte to all distinct.

    A byte entering or leaving the window changes one term of the sum, which depends only on how
    often the byte occurs in the window already; a running sum of the changes gives all windows.
    """
    n = len(raw) - WINDOW + 1
    if n < 1:
        return np.zeros(0, np.uint8)
    after, before = np.ones(len(raw), np.uint8), np.ones(len(raw), np.uint8)
    block = 1 << 15
    for start in range(0, len(raw), block):
        own = raw[start : start + block]
        for k in range(1, WINDOW):
            ahead = raw[start + k : start + k + block]
            same = own[: len(ahead)] == ahead
            after[start : start + len(ahead)] += same
            before[start + k : start + k + len(ahead)] += same
    change = np.zeros(n, np.int32)
    change[0] = _TERMS[np.bincount(raw[:WINDOW])].sum()
    change[1:] = _GROWTH[before[WINDOW:]] - _GROWTH[after[: n - 1]]
    total = np.cumsum(change, dtype=np.int64)
    return ((LEVELS - 1) - total * (LEVELS - 1) // int(_TERMS[WINDOW])).astype(np.uint8)


def fit_rarity(docs: DataFrame) -> np.ndarray:
    """The rank of each entropy level, 0 for the rarest, over all windows of all texts of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS, np.int64)
        for batch in slices(batches):
            raw, bounds = utf8_bytes(batch["text"])
            total += np.bincount(entropy_levels(raw)[_whole_windows(bounds)], minlength=LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS), pa.int32()), pa.array(total)], ["level", "n"])

    counts = docs.select("text").mapInArrow(count, "level int, n long").groupBy("level").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(LEVELS, np.int64)
    for row in counts:
        total[row["level"]] = row["n"]
    return np.argsort(np.argsort(total, kind="stable"), kind="stable").astype(np.uint8)


def _whole_windows(bounds: np.ndarray) -> np.ndarray:
    """For every window start whether the window ends within its text."""
    end = np.repeat(bounds[1:], np.diff(bounds))[: max(0, int(bounds[-1]) - WINDOW + 1)]
    return end - np.arange(len(end)) >= WINDOW


def features(texts: pa.Array, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the selected windows in text order, and the row of each.

    A text shorter than one window is its own only feature; an empty one has none.
    """
    raw, bounds = utf8_bytes(texts)
    sizes = np.diff(bounds)
    short = np.flatnonzero((sizes > 0) & (sizes < WINDOW))
    levels = entropy_levels(raw)
    row = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[: len(levels)]
    # Ranks: rarer entropy first, then the hash of the window's first bytes breaks ties alike everywhere.
    tie = _rolling_tie(raw)[: len(levels)]
    rank = (rarity[levels].astype(np.uint32) << np.uint32(24)) | tie
    whole = _whole_windows(bounds)
    rank = np.where(whole, rank, np.uint32(0xFFFFFFFF))
    least = _least_around(rank, REACH)
    at = np.flatnonzero(whole & (rank == least))
    hashes = range_hashes(raw, np.concatenate([at, bounds[short]]), np.concatenate([at + WINDOW, bounds[short + 1]]))
    rows = np.concatenate([row[at], short]).astype(np.int64)
    order = np.argsort(rows, kind="stable")
    return hashes[order], rows[order]


def _rolling_tie(raw: np.ndarray) -> np.ndarray:
    """24 bits from the eight bytes at every position."""
    padded = np.concatenate([raw, np.zeros(8, np.uint8)]).astype(np.uint32)
    value = np.zeros(len(raw), np.uint32)
    for k in range(8):
        value = value * np.uint32(0x01000193) + padded[k : k + len(raw)]
    return (value * np.uint32(0x9E3779B1)) >> np.uint32(8)


def _least_around(values: np.ndarray, reach: int) -> np.ndarray:
    """The least value among each one's ``reach`` neighbours on both sides, by doubling windows."""
    width = 2 * reach + 1
    padded = np.concatenate([np.full(reach, 0xFFFFFFFF, np.uint32), values, np.full(reach, 0xFFFFFFFF, np.uint32)])
    span = 1
    while span * 2 <= width:
        padded = np.minimum(padded[: len(padded) - span], padded[span:])
        span *= 2
    rest = width - span
    return np.minimum(padded[: len(padded) - rest], padded[rest:]) if rest else padded


def bloom_chains(hashes: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Bloom filters of the features of ``n`` texts, and the first filter of each text.

    Each distinct feature of a text counts once, where it occurs first; every filter takes
    ``FILTER_FEATURES`` of them in order, the last one the rest.
    """
    order = np.lexsort((np.arange(len(hashes)), hashes, rows))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(hashes[order]) != 0) | (np.diff(rows[order]) != 0)
    keep = np.sort(order[new])
    hashes, rows = hashes[keep], rows[keep]
    counts = np.bincount(rows, minlength=n)
    filters = -(-counts // FILTER_FEATURES)
    first = np.concatenate([[0], np.cumsum(filters)])
    place = np.arange(len(rows)) - np.concatenate([[0], np.cumsum(counts)])[rows]
    own = first[rows] + place // FILTER_FEATURES
    bits = np.zeros((first[-1], FILTER_BITS), bool)
    for k in range(PROBES):
        bits[own, (hashes >> np.uint64(11 * k)) & np.uint64(FILTER_BITS - 1)] = True
    return np.packbits(bits, axis=1), first


_ONES = np.array([bin(b).count("1") for b in range(256)], np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """From 0 to 1: how far the filters of the shorter chain are found in the other one.

    For each filter the best overlap counts, measured between what chance gives and the most
    that the two filters allow, and weighted by the filter's bits.  Two chains without a filter
    are alike, one such chain is unlike any other.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if len(a) > len(b) or (len(a) == len(b) and a.tobytes() > b.tobytes()):
        a, b = b, a
    ones_a, ones_b = _ONES[a].sum(axis=1).astype(float), _ONES[b].sum(axis=1).astype(float)
    best = np.zeros(len(a))
    for k, filter_ in enumerate(a):
        common = _ONES[filter_ & b].sum(axis=1)
        chance = ones_a[k] * ones_b / FILTER_BITS
        most = np.minimum(ones_a[k], ones_b)
        # A filter with few features fits into any fuller one too easily; scale by the fuller one's size.
        fit = np.clip((common - chance) / np.maximum(most - chance, 1e-9), 0, 1) * np.minimum(1, ones_b / ones_a[k])
        best[k] = fit.max()
    return float((best * ones_a).sum() / ones_a.sum())


def _encoded(chain: np.ndarray) -> str:
    return base64.b64encode(chain.tobytes()).decode()


def decoded(fingerprint: str) -> np.ndarray:
    """The Bloom filters of a fingerprint string, one row each."""
    return np.frombuffer(base64.b64decode(fingerprint), np.uint8).reshape(-1, FILTER_BITS // 8)


def _chains(texts: list[str], rarity: np.ndarray) -> list[np.ndarray]:
    filters, first = bloom_chains(*features(pa.array(texts, pa.large_string()), rarity), len(texts))
    return [filters[a:b] for a, b in zip(first, first[1:])]


def fingerprint_documents(docs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row of ``docs``; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = [_encoded(chain) for chain in _chains(filled(batch["text"]).to_pylist(), rarity)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(prints, pa.string())], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint string")


def _in_descending_order(docs: DataFrame) -> DataFrame:
    """``docs`` in parts of descending ``doc_id``, each part followed by the first row of the next.

    A part's last row (``tail``) is a copy, so that every row has its successor in its own part;
    the last part ends with the first row of all.  Rows with a null id are left out.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The highest id of each part, one number a part.
    edges = sorted(set(docs.select(F.percentile_approx("doc_id", [(k + 1) / parts for k in range(parts)], 100 * parts)).first()[0] or []))
    if not edges:
        return docs.limit(0).select("doc_id", "text", F.lit(False).alias("tail"))
    bounds = F.lit(edges)
    own = F.size(F.filter(bounds, lambda edge: edge < F.col("doc_id"))).cast("int")
    # Twice the part's number, and one more for a copy.
    place = F.when(F.array_contains(bounds, F.col("doc_id")), F.array(2 * own, 2 * ((own + 1) % len(edges)) + 1)).otherwise(F.array(2 * own))
    placed = docs.withColumn("place", F.explode(place))
    placed = placed.select("doc_id", "text", F.shiftright("place", 1).alias("part"), (F.col("place") % 2 == 1).alias("tail"))
    ordered = placed.repartitionById(len(edges), F.col("part")).sortWithinPartitions("part", "tail", F.desc("doc_id"), "text")
    return ordered.select("doc_id", "text", "tail")


def compare_with_edits(docs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """Fingerprint each text, its edited form and its likeness to both that form and the next text.

    The edited form keeps the first half of the text (the longer half) and continues with as many
    characters of the next document, in descending ``doc_id``; the first document follows the last.
    A null text counts as empty, rows with a null id are left out, and a document that repeats an
    id stands next to its namesake.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: tuple[int, str] | None = None
        for batch in slices(batches):
            rows = [waiting] if waiting else []
            closing = bool(rows)
            pairs = []
            for doc_id, text, tail in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), batch["tail"].to_pylist()):
                if closing:
                    pairs.append(len(rows) - 1)
                if tail and not closing:
                    continue
                rows.append((doc_id, text))
                closing = not tail
            waiting = rows[-1] if rows and closing else None
            if not pairs:
                continue
            edited = [rows[i][1][: len(rows[i][1]) - len(rows[i][1]) // 2] + rows[i + 1][1][: len(rows[i][1]) // 2] for i in pairs]
            chains, edited_chains = _chains([text for _, text in rows], rarity), _chains(edited, rarity)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([rows[i][0] for i in pairs], pa.int64()),
                    pa.array([len(rows[i][1]) for i in pairs], pa.int64()),
                    pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited]),
                    pa.array([_encoded(chains[i]) for i in pairs]),
                    pa.array([_encoded(chain) for chain in edited_chains]),
                    pa.array([likeness(chains[i], chain) for i, chain in zip(pairs, edited_chains)], pa.float64()),
                    pa.array([likeness(chains[i], chains[i + 1]) for i in pairs], pa.float64()),
                ],
                ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return _in_descending_order(docs).mapInArrow(run, schema)


def document_fingerprints_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint every text of ``documents`` and its edited form."""
    docs = read_table(spark, source_dir, "documents")
    return compare_with_edits(docs, fit_rarity(docs))
