"""Vectorised access to text columns inside tasks.

Arrow keeps a column of strings as one run of UTF-8 bytes.  The helpers here hand that run to
numpy as bytes, code points or word hashes, so that per-character work needs no Python loop.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.storage import fresh_dir

SLICE_BYTES = 1 << 20


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One input table of a folder."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def fold_of(key: str, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its key, as decimal text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def filled(column: pa.Array) -> pa.Array:
    """The column as large strings, nulls as empty texts."""
    return pc.fill_null(column.cast(pa.large_string()), "")


def closed(texts: pa.Array, lower: bool = True) -> pa.Array:
    """Every text, lower-cased if asked, with a line end after it: no word runs into the next text."""
    texts = pc.utf8_lower(filled(texts)) if lower else filled(texts)
    return pc.binary_join_element_wise(texts, pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds about ``size`` bytes of text (one long text stays whole)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)
    # Worker processes live on after a task; they give back what Arrow holds for reuse.
    pa.default_memory_pool().release_unused()


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of bytes, and the bounds of each text in it."""
    texts = filled(texts)
    _, offsets, data = texts.buffers()
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of code points, and the bounds of each text in it."""
    raw, bounds = utf8_bytes(texts)
    points = np.frombuffer(raw.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    starts = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    return points, starts[bounds]


@functools.cache
def letter_scripts() -> tuple[np.ndarray, list[str]]:
    """For every code point the number of its script (0: not a letter), and the scripts' names.

    The script is the first word of the letter's Unicode name: LATIN, GREEK, CJK, ...
    """
    names: dict[str, int] = {"": 0}
    table = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            script = unicodedata.name(char, "OTHER").split(" ")[0].split("-")[0]
            table[point] = min(names.setdefault(script, len(names)), 255)
    return table, list(names)[:256]


def mixed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values with every bit spread over all others (multiply and xor-shift)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(32))


def run_bounds(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the runs of true values."""
    steps = np.diff(inside.astype(np.int8), prepend=0, append=0)
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


class Words:
    """The words of a slice of texts: runs of letters, digits and characters beyond ASCII.

    ``hashes`` holds one 64-bit hash per word, ``doc`` the row that the word is in, ``starts`` and
    ``ends`` its bytes in ``raw`` (the texts, each with a line end), ``first`` the first word of each row.
    """

    def __init__(self, texts: pa.Array, lower: bool = True):
        self.raw, self.bounds = utf8_bytes(closed(texts, lower))
        self.starts, self.ends = run_bounds(word_bytes()[self.raw])
        self.hashes = range_hashes(self.raw, self.starts, self.ends)
        self.first = np.searchsorted(self.starts, self.bounds)
        self.doc = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.first))


@functools.cache
def word_bytes() -> np.ndarray:
    table = np.zeros(256, bool)
    table[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True
    return table


@functools.lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, ``2**bits`` of each."""
    base = 0x5851F42D4C957F2D
    inverse = pow(base, -1, 1 << 64)
    out = []
    for b in (base, inverse):
        powers = np.ones(1, np.uint64)
        for k in range(bits):
            powers = np.concatenate([powers, powers * np.uint64(pow(b, 1 << k, 1 << 64))])
        out.append(powers)
    return out[0], out[1]


@functools.cache
def _byte_values() -> np.ndarray:
    return mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of bytes or hashes, equal for equal ranges wherever they stand.

    One running sum of value times power serves all ranges: the difference of two sums, divided
    by the power at the start, is the polynomial hash of the range.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    power, inverse = _powers(max(21, len(values).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((_byte_values()[values] if values.dtype == np.uint8 else values) * power[: len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a text, and the row of each.

    A text of fewer words has one shingle, all of its words; a text without words has none.
    """
    n = len(words.hashes)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        inside = words.doc[k:] == words.doc[: n - k] if k < n else np.zeros(0, bool)
        part = words.hashes[k:] * np.uint64(2 * (k * 0x2545F4914F6CDD1D & 0xFFFFFFFFFFFFFF) + 1)
        total[: n - k] += np.where(inside, part, 0)
    counts = np.diff(words.first)
    keep = np.arange(n) <= np.maximum(words.first[1:] - size, words.first[:-1])[words.doc] if n else np.zeros(0, bool)
    return mixed(total[keep] + np.uint64(1)), words.doc[keep] if n else np.zeros(0, np.int64)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the session's shared folder and read back: computed once, its lineage cut."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Rows that come sorted by ``column``, in tables that never part the rows of one value."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch[column].to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(values, values[-1]))
        if held and (last or held[-1][column][-1].as_py() != values[-1]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = [batch.slice(last)]
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
            held = [batch.slice(last)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)
