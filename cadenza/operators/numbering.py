"""Consecutive surrogate keys in a total order, without a single-task sort.

A global ``row_number()`` runs in one task, and ``monotonically_increasing_id``
leaves gaps.  ``number_rows`` gives ids ``start .. start+n-1`` in the requested
order instead:

1. Identical rows are counted first (a hash aggregation with map-side
   combine), so a group of copies, however large, becomes one row.
2. A count above ``chunk_rows`` is split into chunks, each no larger, so even
   one hot group spreads over many range partitions.
3. The chunks are range-partitioned on the order (plus the chunk number) and
   sorted within each partition; partition ``i`` then holds only rows that
   sort before those of partition ``i+1``.
4. Every row's partition and position are stored with it in the checkpoint folder.  The totals per
   partition (one row each, a bounded table) give each partition's first id by a running sum; that
   small table is broadcast back, and a row's id is its partition's offset plus its position.

Identical rows are interchangeable, so it does not matter which copy gets
which of their consecutive ids.  Offsets and ids both come from the stored
rows, so they agree however Spark plans or repeats the work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.storage import checkpointed

DEFAULT_CHUNK_ROWS = 1_000_000

_N = "_copies"
_CHUNK = "_chunk"
_LEN = "_chunk_len"
_PID = "_pid"
_POS = "_pos"
_OFF = "_offset"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    id_col: str,
    start: int = 0,
    partitions: int | None = None,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    distinct: bool = False,
) -> DataFrame:
    """Add ``id_col`` numbering the rows of ``df`` from ``start`` in ascending ``order`` (nulls first).

    ``df`` must hold exactly the columns that identify a row; rows equal in all of them are
    treated as copies.  With ``distinct=True`` the caller promises no copies exist, and the
    counting step is skipped.  ``start`` is the first id, for example a stored maximum plus one.
    """
    cols = list(df.columns)
    n_parts = _partitions(df, partitions)
    if distinct:
        chunks = df.select(*cols, F.lit(0).alias(_CHUNK), F.lit(1).cast("long").alias(_LEN))
    else:
        counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias(_N))
        chunks = counted.select(
            *cols,
            F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col(_N) - 1) / chunk_rows).cast("long"))).alias(_CHUNK),
            _N,
        ).select(*cols, _CHUNK, F.least(F.lit(chunk_rows).cast("long"), F.col(_N) - F.col(_CHUNK) * chunk_rows).alias(_LEN))

    sort_keys = [F.col(c).asc_nulls_first() for c in order] + [F.col(_CHUNK).asc()]
    ranged = chunks.repartitionByRange(n_parts, *sort_keys).sortWithinPartitions(*sort_keys)
    if not distinct:
        ranged = ranged.select(*cols, F.explode(F.sequence(F.lit(1).cast("long"), F.col(_LEN))).alias("_k"))
    placed = ranged.select(*cols, F.spark_partition_id().alias(_PID), F.monotonically_increasing_id().alias(_POS))
    return _with_ids(checkpointed(placed), cols, id_col, start)


def number_stored(df: DataFrame, id_col: str, start: int = 0) -> DataFrame:
    """Add ``id_col`` numbering the rows of a checkpointed ``df`` from ``start`` as they lie, without a shuffle.

    ``df`` may select from the checkpointed rows, nothing more: their places must not change between reads."""
    placed = df.select("*", F.spark_partition_id().alias(_PID), F.monotonically_increasing_id().alias(_POS))
    return _with_ids(placed, df.columns, id_col, start)


def _with_ids(placed: DataFrame, cols: Sequence[str], id_col: str, start: int) -> DataFrame:
    """Ids from each row's partition and its place there."""
    rows = placed.withColumn(_POS, F.col(_POS) - F.shiftleft(F.col(_PID).cast("long"), 33))
    totals = rows.groupBy(_PID).agg(F.count(F.lit(1)).alias(_LEN))
    w = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_PID, (F.coalesce(F.sum(_LEN).over(w), F.lit(0)) + F.lit(int(start))).alias(_OFF))
    numbered = rows.join(F.broadcast(offsets), _PID)
    return numbered.select((F.col(_OFF) + F.col(_POS)).alias(id_col), *cols)
