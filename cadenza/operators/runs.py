"""Numbering runs of a per-key sequence without a per-key window.

Sessions (a new one after an inactivity gap) and level periods (a new one
when the level changes) both compare each row with the key's previous row in
time order, then count the starts so far.  A window partitioned by the key
alone would hold a heavy listener's whole history in one task.  Here the
time axis is cut into buckets (one hour by default) and each step touches
either one (key, bucket) or one small row per (key, bucket):

1. within each (key, bucket), ``lag`` gives the previous row;
2. the first row of a bucket takes as previous the last row of the key's
   preceding non-empty bucket, from a summary with one row per (key, bucket);
3. a row starts a run when it has no previous row or ``is_start`` holds;
4. a run's number is the starts in earlier buckets (a running sum over the
   summaries) plus the starts so far within its own bucket.

The input should already be reduced to distinct points (for example one row
per key and timestamp with a count), so copies never enlarge a bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def number_runs(
    points: DataFrame,
    key: str,
    ts: str,
    order: Sequence[str],
    is_start: Callable[[Column, Column], Column],
    run_col: str = "run",
    bucket_ms: int = HOUR_MS,
) -> DataFrame:
    """Add ``run_col`` (1, 2, ... per key in time order) to ``points``.

    ``ts`` is an epoch-millisecond column (never null); ``order`` lists the ordering columns,
    ``ts`` first.  ``is_start(prev, cur)`` receives structs of the ``order`` columns of the previous
    and the current point and tells whether the current point begins a new run.
    """
    order = list(order)
    cur = F.struct(*[F.col(c) for c in order])
    bucketed = points.withColumn("_b", F.floor(F.col(ts) / F.lit(bucket_ms)).cast("long"))

    last = bucketed.groupBy(key, "_b").agg(F.max(cur).alias("_last"))
    by_bucket = Window.partitionBy(key).orderBy("_b")
    carry = last.select(key, "_b", F.lag("_last").over(by_bucket).alias("_prev_bucket_last"))

    within = Window.partitionBy(key, "_b").orderBy(*order)
    flagged = bucketed.join(carry, [key, "_b"]).withColumn(
        "_prev", F.coalesce(F.lag(cur).over(within), F.col("_prev_bucket_last"))
    )
    flagged = flagged.withColumn(
        "_start", F.when(F.col("_prev").isNull() | is_start(F.col("_prev"), cur), 1).otherwise(0)
    ).drop("_prev", "_prev_bucket_last")
    flagged = flagged.withColumn(
        "_starts_here", F.sum("_start").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )

    totals = flagged.groupBy(key, "_b").agg(F.sum("_start").alias("_starts"))
    earlier = totals.select(
        key,
        "_b",
        F.coalesce(F.sum("_starts").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
    )
    out = flagged.join(earlier, [key, "_b"]).withColumn(run_col, (F.col("_before") + F.col("_starts_here")).cast("int"))
    return out.drop("_b", "_start", "_starts_here", "_before")
