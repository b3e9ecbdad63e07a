"""Texts that share most of their word shingles, found by recursive splitting.

Every text is the set of its five-word runs.  A run of the join sends each set down a path: at
every step it follows one of its own shingles, sampled by a hash that all sets share, so similar
sets mostly go the same way.  A bucket that is small is searched at once, a large one is split
again.  Runs repeat until a pair at the threshold has met with the wanted probability.

Pairs are never written out.  Within a bucket the sets are compared exactly, and each set leaves
with the number of its links and one link to its group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.components import connected_components
from cadenza.llm.texts import Words, mixed, read_table, shingles, slices, stored, whole_groups

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
DEPTH = 3
# Buckets of more sets than this are split further; after the last split they are searched in blocks.
SMALL_BUCKET = 256
BLOCK_SETS = 1024
FILTER_BITS = 1 << 25


def runs_needed(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """Runs after which two sets of that similarity have shared a bucket of the deepest level."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**DEPTH))


def _multipliers(n: int) -> np.ndarray:
    return mixed(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).astype(np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as 32-bit hashes in ascending order, and their rows.

    Two of a text's own few hundred shingles share a hash once in tens of thousands of texts, and
    then the similarity moves by less than one shingle.
    """
    hashes, row = shingles(Words(texts), SHINGLE_WORDS)
    keys = np.unique((row.astype(np.uint64) << np.uint64(32)) | (hashes >> np.uint64(32)))
    return keys.astype(np.uint32), (keys >> np.uint64(32)).astype(np.int64)


def _samples(docs: DataFrame, picks: int) -> DataFrame:
    """Per document a hash of its shingle set and ``picks`` shingles, each sampled by its own hash."""
    factors = _multipliers(picks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            tokens, row = shingle_sets(batch["text"])
            if not len(tokens):
                continue
            first = np.flatnonzero(np.diff(row, prepend=-1))
            names = np.add.reduceat(mixed(tokens.astype(np.uint64) + np.uint64(1)), first)
            found = np.stack([np.minimum.reduceat(tokens * factor + (factor >> np.uint32(7)), first) for factor in factors], axis=1)
            ids = batch["doc_id"].cast(pa.int64()).take(pa.array(row[first]))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(first) + 1) * picks, pa.int32()), pa.array(found.reshape(-1).view(np.int32)))
            sketch = np.ascontiguousarray((found * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8))
            sketches = pa.array([row.tobytes() for row in sketch], pa.binary())
            yield pa.RecordBatch.from_arrays([ids, pa.array(mixed(names).view(np.int64)), lists, sketches], ["doc_id", "set_id", "picks", "sketch"])

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(run, "doc_id long, set_id long, picks array<int>, sketch binary")


def _split(sets: DataFrame, runs: int) -> DataFrame:
    """``set_id``, ``run``, ``bucket`` and the bucket's ``size``, for buckets of two sets or more."""
    own = F.slice("picks", F.col("run") * DEPTH + 1, DEPTH)
    rows = sets.select("set_id", "picks", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run")).select("set_id", "run", own.alias("path"))
    rows = rows.withColumn("bucket", F.xxhash64("run", F.col("path")[0]))
    for level in range(1, DEPTH):
        large = rows.groupBy("bucket").count().where(F.col("count") > SMALL_BUCKET)
        further = F.when(F.col("count").isNotNull(), F.xxhash64("bucket", F.col("path")[level])).otherwise(F.col("bucket"))
        rows = stored(rows.join(large, "bucket", "left").select("set_id", "run", "path", further.alias("bucket")), "buckets")
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return rows.join(sizes, "bucket").select("set_id", "run", "bucket", "size")


def _blocks(sets: DataFrame, runs: int) -> DataFrame:
    """One row per set and block that it is searched in.

    A bucket is one block; the sets of a large one are dealt to parts, and each two parts meet in a
    block of their own.  ``buckets`` lists the set's bucket in every run (0: alone there), which
    tells whether two sets have met before.
    """
    split = _split(sets, runs)
    of_run = lambda value, k: F.max(F.when(F.col("run") == k, F.col(value)))
    met = split.groupBy("set_id").agg(
        F.array(*[F.coalesce(of_run("bucket", k), F.lit(0)) for k in range(runs)]).alias("buckets"),
        F.array(*[F.coalesce(of_run("size", k), F.lit(0)) for k in range(runs)]).alias("sizes"),
    )
    rows = met.join(sets.select("set_id", "doc_id", "copies", "sketch"), "set_id")
    rows = rows.select("*", F.posexplode("buckets").alias("run", "bucket")).where("bucket <> 0")
    parts = F.ceil(F.col("sizes")[F.col("run")] / BLOCK_SETS).cast("int")
    rows = rows.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    block = F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other"))
    crossing = F.when(F.col("part") == F.col("other"), -1).otherwise(F.col("part"))
    return rows.select(block.alias("block"), "run", crossing.alias("side"), "set_id", "doc_id", "copies", "buckets", "sketch")


def _matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """Equally long lists or byte strings as the rows of a matrix."""
    column = column.combine_chunks()
    if pa.types.is_binary(column.type):
        return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)
    return column.flatten().to_numpy().reshape(len(column), -1)


def _first_meetings(pairs: tuple[np.ndarray, np.ndarray], buckets: np.ndarray, side: np.ndarray, run: int) -> np.ndarray:
    """Which pairs are to be judged here: of different sides, and never together in an earlier run."""
    a, b = pairs
    new = (side[a] != side[b]) | (side[a] == -1)
    for k in range(run):
        new &= (buckets[a, k] != buckets[b, k]) | (buckets[a, k] == 0)
    return new


def _likely(blocks: DataFrame, picks: int, similarity: float) -> DataFrame:
    """The rows of ``blocks`` that may have a partner there, by the share of equal samples.

    The share's lower limit lies five standard deviations under the wanted similarity.
    """
    least = math.floor(picks * similarity - 5 * math.sqrt(picks * similarity * (1 - similarity)))
    names = ["block", "run", "side", "set_id", "doc_id", "copies", "buckets"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            first = np.flatnonzero(np.diff(table["block"].to_numpy(), prepend=np.nan))
            ends = np.append(first[1:], table.num_rows)
            sketch, buckets = _matrix(table["sketch"], np.uint8), _matrix(table["buckets"], np.int64)
            side, runs = table["side"].to_numpy(), table["run"].to_numpy()
            keep = np.zeros(table.num_rows, bool)
            for start, end in zip(first[ends - first > 1], ends[ends - first > 1]):
                for low in range(start, end, 128):
                    own = sketch[low : min(low + 128, end)]
                    equal = np.zeros((len(own), end - low), np.uint8)
                    for k in range(picks):
                        equal += own[:, k, None] == sketch[None, low:end, k]
                    a, b = np.nonzero(equal >= least)
                    a, b = a[a < b] + low, b[a < b] + low
                    new = _first_meetings((a, b), buckets, side, runs[start])
                    keep[a[new]] = keep[b[new]] = True
            if keep.any():
                yield from table.select(names).filter(pa.array(keep)).combine_chunks().to_batches()

    schema = "block long, run int, side int, set_id long, doc_id long, copies long, buckets array<long>"
    return blocks.repartition("block").sortWithinPartitions("block").mapInArrow(run, schema)


def _common(tokens: np.ndarray, row: np.ndarray, n: int) -> np.ndarray:
    """For each two of ``n`` sets the number of their common tokens."""
    _, column, seen = np.unique(tokens, return_inverse=True, return_counts=True)
    shared = seen[column] > 1
    column, row = (np.cumsum(seen > 1) - 1)[column[shared]], row[shared]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    found = np.zeros((n, n), np.float32)
    width = max(256, min(1 << 13, (8 << 20) // max(n, 1)))
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        part = np.zeros((n, int(column[b - 1]) - low + 1), np.float32)
        part[row[a:b], column[a:b] - low] = 1
        found += part @ part.T
    return found


def _filter_place(doc_id: str) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(FILTER_BITS)) + 1


def _id_filter(rows: DataFrame) -> np.ndarray:
    """One bit for each hash value that an id of ``rows`` has: ``FILTER_BITS`` bits, however many ids."""
    place = _filter_place("doc_id")
    parts = rows.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    size = 4096
    found = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in parts.toLocalIterator():
        found[(row["part"] - 1) * size : row["part"] * size] = np.frombuffer(row["bits"], np.uint8)
    return found


def _judged(likely: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """Per set and block the number of documents it is linked with and the least set of its group."""
    # Lets nearly only the wanted texts through, so that the others are not shuffled.
    wanted = docs.sparkSession.sparkContext.broadcast(_id_filter(likely))

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            place = batch["place"].to_numpy() - 1
            batch = batch.filter(pa.array((wanted.value[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1))
            if not batch.num_rows:
                continue
            tokens, row = shingle_sets(batch["text"])
            bounds = np.searchsorted(row, np.arange(batch.num_rows + 1))
            names = np.array([np.add.reduce(mixed(tokens[a:b].astype(np.uint64) + np.uint64(1))) for a, b in zip(bounds, bounds[1:])], np.uint64)
            sets = pa.array([tokens[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(mixed(names).view(np.int64)), batch["doc_id"], sets], ["set_id", "doc_id", "tokens"])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            first = np.flatnonzero(np.diff(table["block"].to_numpy(), prepend=np.nan))
            side, runs, ids, copies = (table[c].to_numpy() for c in ("side", "run", "set_id", "copies"))
            buckets, sets = _matrix(table["buckets"], np.int64), table["tokens"]
            out: list[list[np.ndarray]] = []
            for start, end in zip(first, np.append(first[1:], table.num_rows)):
                # A document that is listed twice brings its set twice.
                own = start + np.unique(ids[start:end], return_index=True)[1]
                if len(own) < 2:
                    continue
                tokens = [np.frombuffer(sets[int(i)].as_py(), np.uint32) for i in own]
                size = np.array([len(t) for t in tokens])
                common = _common(np.concatenate(tokens), np.repeat(np.arange(len(own)), size), len(own))
                near = np.triu(common >= similarity * (size[:, None] + size - common) - 1e-3, 1)
                a, b = np.nonzero(near)
                new = _first_meetings((own[a], own[b]), buckets, side, runs[start])
                a, b = a[new], b[new]
                links = np.bincount(a, copies[own[b]], len(own)) + np.bincount(b, copies[own[a]], len(own))
                group = np.arange(len(own))
                while True:
                    low = np.minimum(group[a], group[b])
                    after = group.copy()
                    np.minimum.at(after, a, low)
                    np.minimum.at(after, b, low)
                    after = after[after]
                    if (after == group).all():
                        break
                    group = after
                met = links > 0
                out.append([ids[own][met], links[met].astype(np.int64), ids[own][group][met]])
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["set_id", "links", "root"])

    sets = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), _filter_place("doc_id").alias("place"), "text").mapInArrow(load, "set_id long, doc_id long, tokens binary")
    return likely.join(sets, ["set_id", "doc_id"]).repartition("block").sortWithinPartitions("block").mapInArrow(judge, "set_id long, links long, root long")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` of every document with an id.

    Two documents are linked if their sets of five-word shingles have a Jaccard similarity of at
    least ``similarity``; case and punctuation do not count.  ``n_links`` counts a document's links,
    copies included, and ``class_id`` is the least id that links lead to, its own if it has none.  A
    text of one to four words is one shingle.  A text without a word, null and empty ones included,
    has no links.  Rows that repeat an id count as documents of their own.
    """
    runs = runs_needed(similarity, recall)
    samples = stored(_samples(docs, runs * DEPTH), "shingle-samples")
    sets = samples.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("picks").alias("picks"), F.first("sketch").alias("sketch"))
    sets = stored(sets, "shingle-sets")
    likely = stored(_likely(_blocks(sets, runs), runs * DEPTH, similarity), "likely-sets")
    judged = stored(_judged(likely, docs, similarity), "linked-sets")
    groups = connected_components(judged.select(F.col("set_id").alias("a"), F.col("root").alias("b")))
    links = judged.groupBy("set_id").agg(F.sum("links").alias("links"))
    placed = sets.select("set_id", "copies", "doc_id").join(links, "set_id", "left").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    placed = placed.select("set_id", "doc_id", F.coalesce("root", "set_id").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    least = placed.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    placed = placed.join(least, "root").select("set_id", "class_id", "n_links")
    found = samples.select("doc_id", "set_id").join(placed, "set_id").select("doc_id", "class_id", "n_links")
    # Texts without words have no sample.
    rest = docs.where("doc_id is not null and not coalesce(text, '') rlike '[0-9A-Za-z\\\\x{80}-\\\\x{10FFFF}]'")
    return found.unionByName(rest.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("doc_id").cast("long").alias("class_id"), F.lit(0).cast("long").alias("n_links")))


def near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the near duplicates among ``documents``."""
    return near_duplicates(read_table(spark, source_dir, "documents"))
