"""Approximate nearest neighbours by inner product, from several hash tables with many probes.

Vectors are parted into bands of similar length, for a long vector may turn far from the query and
still be among its best, a short one may not.  A table projects their directions on random axes, each
cut in two at the mean; the cells of all axes together name a bucket.  The more vectors a band has, the
more axes it uses, so buckets keep their size.  The product to beat and a band's length give the angle
within which the band's neighbours lie.  Their projections are normal around those of the query, the
wider the larger the angle, so a query knows how likely a neighbour lies in any bucket.  In every band
it visits the likeliest buckets until they hold a neighbour with the wanted probability; only bands too
short for any result are left out.

The first table's results raise the score to beat for the others.  Candidates of all tables are ranked
by their exact inner products.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.texts import read_table, stored

TABLES = 4
# Probability that a neighbour at the expected angle lies in a visited bucket of some table.
SUCCESS = 0.95
# Vectors in a bucket, about; a band of fewer is one bucket.
BUCKET = 256
# Buckets that differ in the last axes only lie together in a region.
REGION_AXES = 5
# A neighbour may be on the other side than expected of so many axes, those that are least certain.
UNCERTAIN = 10
# Lengths in a band differ by this factor at most; the last band takes all that are shorter still.
BAND_RATIO = 1.2
BANDS = 32
# Rows that the axes' mean, the expected angle and the first score to beat are measured on.
SAMPLE = 4096
# Larger regions are searched in several parts.
CHUNK = 16384
QUERY_ROWS = 512


@dataclass
class Index:
    """Directions by table and where each is cut, the bands and the sampled vectors.

    ``longest`` has the greatest length in each band, ascending, and ``axes`` the number of directions
    that it uses.  The sample's vector of rank ``expected`` scores about as much as a query's last result.
    """

    directions: np.ndarray
    edges: np.ndarray
    longest: np.ndarray
    axes: np.ndarray
    expected: int
    sample_ids: np.ndarray
    sample: np.ndarray


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _distinct(values: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Which rows don't repeat the id and vector of the row before."""
    repeats = (names[1:] == names[:-1]) & (values[1:] == values[:-1]).all(axis=1)
    return np.flatnonzero(~np.concatenate([[False] * min(1, len(names)), repeats]))


def fit_index(vectors: DataFrame, k: int, seed: int = 11, sample_rows: int = SAMPLE) -> Index | None:
    """An index for ``vectors`` (vec_id, vector); ``sample_rows`` of them, chosen by a hash, set its scale."""
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    step = F.round(F.log(length) / math.log(BAND_RATIO))
    # One row per band: a few thousand at most, whatever numbers the vectors hold.
    bands = sorted((row["longest"], row["n"]) for row in vectors.select(length.alias("length"), step.alias("step")).groupBy("step").agg(F.max("length").alias("longest"), F.count("*").alias("n")).collect())
    if not bands:
        return None
    size = sum(n for _, n in bands)
    short, bands = bands[: 1 - BANDS], bands[1 - BANDS :]
    if short:
        bands = [(short[-1][0], sum(n for _, n in short)), *bands]
    axes = np.array([max(0, round(math.log2(n / BUCKET))) for _, n in bands])
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toArrow()
    values, names = _matrix(sample["vector"]), sample["vec_id"].to_numpy()
    distinct = _distinct(values, names)
    values, names = values[distinct], names[distinct]
    directions = np.random.default_rng(seed).normal(size=(TABLES, axes.max(), values.shape[1]))
    edges = directions @ _units(values).mean(axis=0)
    # So many of a query's k results are in the sample, and two standard deviations more.
    share = k * len(values) / size
    expected = math.ceil(share + 2 * math.sqrt(share))
    return Index(directions, edges, np.array([x for x, _ in bands]), axes, expected, names, values)


def _units(values: np.ndarray) -> np.ndarray:
    return values / np.maximum(np.linalg.norm(values, axis=1, keepdims=True), 1e-300)


def _name(band: np.ndarray | int, table: int, region: np.ndarray) -> np.ndarray:
    return (band * TABLES + table << 48) + region


def _places(values: np.ndarray, index: Index, table: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows that have a bucket of their own in a table, its region and its cell there."""
    # Lengths summed in another order may differ in the last digits.
    band = np.searchsorted(index.longest, np.linalg.norm(values, axis=1) * (1 - 1e-12))
    band = np.minimum(band, len(index.longest) - 1)
    weights = np.where(np.arange(index.axes.max()) < index.axes[band][:, None], 1 << np.arange(index.axes.max()), 0)
    bucket = ((_units(values) @ index.directions[table].T >= index.edges[table]) * weights).sum(axis=1)
    # A band of one bucket is the same in all tables.
    rows = np.flatnonzero(index.axes[band] > 0) if table else np.arange(len(values))
    return rows, _name(band, table, bucket >> REGION_AXES)[rows], (bucket & (1 << REGION_AXES) - 1)[rows]


def _likely(units: np.ndarray, cosine: np.ndarray, index: Index, table: int, axes: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of queries and the buckets that each visits in a table, for neighbours at its ``cosine``."""
    at = cosine[:, None] * (units @ index.directions[table, :axes].T) - index.edges[table, :axes]
    above = 0.5 * (1 + np.vectorize(math.erf, otypes=[float])(at / np.sqrt(np.maximum(1e-12, 2 - 2 * cosine**2))[:, None]))
    chance = np.maximum(above, 1 - above)
    buckets = ((above > 0.5) @ (1 << np.arange(axes)))[:, None]
    success = chance.prod(axis=1)[:, None]
    for axis in np.argsort(chance, axis=1)[:, :UNCERTAIN].T:
        other = 1 / np.take_along_axis(chance, axis[:, None], axis=1) - 1
        success = np.concatenate([success, success * other], axis=1)
        buckets = np.concatenate([buckets, buckets ^ (1 << axis)[:, None]], axis=1)
    order = np.argsort(-success, axis=1)
    before = np.cumsum(np.take_along_axis(success, order, axis=1), axis=1) - np.take_along_axis(success, order, axis=1)
    rows, place = np.nonzero(before < 1 - (1 - SUCCESS) ** (1 / TABLES))
    return rows, buckets[rows, order[rows, place]]


def _visits(values: np.ndarray, near: np.ndarray, least: np.ndarray, index: Index, table: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of queries, a region that each visits, and the cells there as bits of a number.

    ``near`` is the score that a query's last result is expected to have, ``least`` what it has at least.
    """
    lengths, units = np.linalg.norm(values, axis=1), _units(values)
    for band, (longest, axes) in enumerate(zip(index.longest, index.axes)):
        rows = np.flatnonzero(longest * lengths * (1 + 1e-9) >= least)
        if not len(rows) or table and not axes:
            continue
        row, bucket = _likely(units[rows], np.clip(near[rows] / lengths[rows] / longest, 0, 1), index, table, axes)
        order = np.lexsort((bucket, row))
        row, bucket = row[order], bucket[order]
        region = bucket >> REGION_AXES
        first = np.flatnonzero(np.diff(row, prepend=-1) | np.diff(region, prepend=-1))
        yield rows[row[first]], _name(band, table, region[first]), np.bitwise_or.reduceat(1 << (bucket & (1 << REGION_AXES) - 1), first)


def _first(row: np.ndarray, names: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Which of the candidates are among the k best of their row, ties by name."""
    order = np.lexsort((names, -score, row))
    return order[np.arange(len(row)) - np.searchsorted(row[order], row[order]) < k]


def _best(queries: np.ndarray, ids: np.ndarray, least: np.ndarray, vectors: np.ndarray, names: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query row, vector row and score of the k best vectors of each query with at least its least score."""
    products = queries @ vectors.T
    products[ids[:, None] == names[None]] = -np.inf
    if products.shape[1] > k:
        least = np.maximum(least, np.partition(products, -k, axis=1)[:, -k])
    # Products of a matrix may differ from single ones in the last digits; ties are settled below.
    least = np.where(np.isfinite(least), least - 1e-9 * (1 + np.abs(np.nan_to_num(least))), -1e300)
    row, column = np.nonzero(products >= least[:, None])
    score = np.einsum("ij,ij->i", queries[row], vectors[column])
    best = _first(row, names[column], score, k)
    return row[best], column[best], score[best]


class Region:
    """The vectors of a region, searched by the queries that visit it."""

    def __init__(self, parts: list[pa.RecordBatch]):
        table = pa.Table.from_batches(parts)
        cells, names, vectors = table["cells"].to_numpy(), table["vec_id"].to_numpy(), _matrix(table["vector"])
        order = np.lexsort((names, cells))
        order = order[_distinct(vectors[order], names[order])]
        self.vectors, self.names = vectors[order], names[order]
        self.bounds = np.searchsorted(cells[order], np.arange((1 << REGION_AXES) + 1))

    def search(self, visitors: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """The k best vectors in the visited cells for every visitor."""
        queries, ids, least, cells = _matrix(visitors["vector"]), visitors["vec_id"].to_numpy(), visitors["least"].to_numpy(), visitors["cells"].to_numpy()
        found = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        for cell, (start, end) in enumerate(zip(self.bounds, self.bounds[1:])):
            rows = np.flatnonzero(cells >> cell & 1)
            if end > start and len(rows):
                row, column, score = _best(queries[rows], ids[rows], least[rows], self.vectors[start:end], self.names[start:end], k)
                found.append((rows[row], column + start, score))
        row, column, score = map(np.concatenate, zip(*found))
        best = _first(row, self.names[column], score, k)
        return pa.RecordBatch.from_arrays([pa.array(ids[row[best]]), pa.array(self.names[column[best]]), pa.array(score[best])], ["query_id", "vec_id", "score"])


def _search_regions(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Search regions that come one after another, in each the vectors first and then their visitors."""
    key, held, region = None, [], None
    for batch in batches:
        marks = np.stack([batch[name].to_numpy() for name in ("region", "chunk", "visitor")])
        cuts = [0, *(np.flatnonzero((np.diff(marks) != 0).any(axis=0)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end == start:
                continue
            *own, visitor = marks[:, start].tolist()
            if own != key:
                key, held, region = own, [], None
            if not visitor:
                held.append(batch.slice(start, end - start))
            elif held:
                region = region or Region(held)
                for at in range(start, end, QUERY_ROWS):
                    yield region.search(batch.slice(at, min(QUERY_ROWS, end - at)), k)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, sample_rows: int = SAMPLE) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest vectors found per query.

    Both tables have ``vec_id`` and ``vector``; a query never finds a row with its own id.  Nearest is
    the largest inner product in double precision, ties go to the smaller id.  Null and zero
    vectors, and those with a null or non-finite component, take no part; all others must have the
    same number of components.  Repeated rows count once; of an id with several vectors the best counts.
    """
    clean = lambda df: df.where(F.col("vec_id").isNotNull() & usable(F.col("vector"))).select(F.col("vec_id").cast("long").alias("vec_id"), "vector")
    vectors, queries = clean(vectors), clean(queries)
    index = fit_index(vectors, k, sample_rows=sample_rows)
    if not index:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    # The sample's size is fixed.
    shared = vectors.sparkSession.sparkContext.broadcast(index)
    kind = vectors.schema["vector"].dataType.simpleString()
    result = "query_id long, vec_id long, score double"

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table in range(TABLES if batch.num_rows else 0):
                rows, regions, cells = _places(_matrix(batch["vector"]), shared.value, table)
                own = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), table), pa.int32()), pa.array(regions), pa.array(cells), own["vec_id"], own["vector"]], ["table", "region", "cells", "vec_id", "vector"])

    def search_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for whole in batches:
            for start in range(0, whole.num_rows, QUERY_ROWS):
                batch = whole.slice(start, QUERY_ROWS)
                ids = batch["vec_id"].to_numpy()
                row, column, score = _best(_matrix(batch["vector"]), ids, np.full(len(ids), -np.inf), index.sample, index.sample_ids, k)
                yield pa.RecordBatch.from_arrays([pa.array(ids[row]), pa.array(index.sample_ids[column]), pa.array(score)], ["query_id", "vec_id", "score"])

    def visit(tables: range) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for start in range(0, whole.num_rows, QUERY_ROWS):
                    batch = whole.slice(start, QUERY_ROWS)
                    values, least = _matrix(batch["vector"]), batch["least"].to_numpy()
                    for table in tables:
                        for row, regions, cells in _visits(values, batch["near"].to_numpy(), least, shared.value, table):
                            own = batch.take(pa.array(row))
                            yield pa.RecordBatch.from_arrays([pa.array(regions), pa.array(cells), own["vec_id"], own["least"], own["vector"]], ["region", "cells", "vec_id", "least", "vector"])

        return run

    placed = stored(vectors.mapInArrow(place, f"table int, region long, cells long, vec_id long, vector {kind}"), "vector-regions")
    # Stored, so that Spark sees how few large regions there are and needn't bring each region together for the join.
    sizes = stored(placed.groupBy("region").agg(F.ceil(F.count("*") / CHUNK).alias("chunks")).where("chunks > 1"), "large-regions")

    def search(found: DataFrame, tables: range) -> DataFrame:
        """The best of what was found and what the tables add."""
        score = F.sort_array(F.collect_list("score"), asc=False)
        # A query with fewer than k results so far takes any score.
        reached = found.groupBy(F.col("query_id").alias("vec_id")).agg(score.alias("scores"))
        last = F.when(F.size("scores") >= k, F.get("scores", F.lit(k - 1))).otherwise(float("-inf"))
        expected = F.get("scores", F.lit(min(index.expected, k) - 1)) if tables[0] == 0 else last
        asked = queries.join(reached, "vec_id", "left").select("vec_id", "vector", last.alias("least"), F.coalesce(expected, F.lit(0.0)).alias("near"))
        asked = asked.mapInArrow(visit(tables), f"region long, cells long, vec_id long, least double, vector {kind}")
        chunks = F.coalesce("chunks", F.lit(1))
        own = placed.where(F.col("table").isin(list(tables))).join(sizes, "region", "left").withColumn("chunk", F.pmod(F.xxhash64("vec_id"), chunks))
        # Every part of a large region is searched.
        met = asked.join(sizes, "region", "left").withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)))
        columns = ["region", "chunk", "visitor", "cells", "vec_id", "least", "vector"]
        both = own.withColumns({"visitor": F.lit(0), "least": F.lit(0.0)}).select(columns).union(met.withColumn("visitor", F.lit(1)).select(columns))
        sorted_regions = both.repartition("region", "chunk").sortWithinPartitions("region", "chunk", "visitor")
        new = sorted_regions.mapInArrow(lambda batches: _search_regions(batches, k), result)
        # Tables and sample may find the same pair.
        return found.unionByName(new).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    best = lambda found: found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    # The sampled vectors are candidates of every query, so none ends with fewer than k for their sake.
    found = queries.mapInArrow(search_sample, result).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    found = stored(found, "sampled-neighbours")
    found = stored(best(search(found, range(1))).drop("rank"), "first-neighbours")
    return best(search(found, range(1, TABLES)))


def nearest_vectors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every twentieth id."""
    vectors = read_table(spark, source_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
