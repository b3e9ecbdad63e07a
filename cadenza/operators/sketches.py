"""Heavy hitters with bounded count error, in one pass over the data.

A Misra-Gries summary with ``k`` counters undercounts any item by at most
``n / (k + 1)`` of the ``n`` items it has seen and never overcounts, and two
summaries merge by adding counts and pruning again.  Each partition
summarises its own rows (``mapInPandas``: a vectorised value count, then the
prune), so only ``k`` rows per partition cross the shuffle; the summaries
are then added per item.  The total undercount is at most the sum of the
partitions' bounds, ``n / (k + 1)``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _prune(counts: pd.Series, k: int) -> pd.Series:
    """Keep the k largest counts, each reduced by the (k+1)-th largest (the Misra-Gries prune)."""
    if len(counts) <= k:
        return counts
    ordered = counts.sort_values(ascending=False, kind="stable")
    cut = ordered.iloc[k]
    kept = ordered.iloc[:k] - cut
    return kept[kept > 0]


def _partition_summary(items: Sequence[str], k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: pd.Series | None = None
        seen = 0
        for pdf in batches:
            seen += len(pdf)
            c = pdf.groupby(list(items), dropna=False, sort=False).size()
            total = c if total is None else total.add(c, fill_value=0)
            total = _prune(total, k)
        if total is not None and len(total):
            out = total.rename("_count").reset_index()
            out["_count"] = out["_count"].astype("int64")
            out["_rows"] = False
            yield out
        # One more row carries the number of items this partition has seen.
        marker = pd.DataFrame({c: [None] for c in items})
        marker["_count"] = pd.Series([seen], dtype="int64")
        marker["_rows"] = True
        yield marker

    return summarise


def _summaries(df: DataFrame, items: Sequence[str], counters: int) -> DataFrame:
    fields = [df.schema[c] for c in items]
    schema = T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in fields]
        + [T.StructField("_count", T.LongType()), T.StructField("_rows", T.BooleanType())]
    )
    local = df.select(*items).mapInPandas(_partition_summary(items, counters), schema)
    return local.groupBy("_rows", *[F.col(c) for c in items]).agg(F.sum("_count").alias("estimate"))


def heavy_hitters(df: DataFrame, items: Sequence[str], counters: int) -> DataFrame:
    """Items (tuples of ``items`` columns, nulls as values) with their Misra-Gries estimates.

    Each estimate is at most the item's true count and at least the true count minus
    ``n / (counters + 1)``, where ``n`` is the number of rows of ``df``.  At most
    ``counters`` rows per partition are shuffled.
    """
    merged = _summaries(df, items, counters)
    return merged.filter(~F.col("_rows")).select(*items, "estimate")


def frequent_items(df: DataFrame, items: Sequence[str], counters: int, share: float) -> DataFrame:
    """Items whose estimate reaches ``share`` of all rows, from a single pass over ``df``.

    The row count comes from the same summaries (one extra row per partition), read through a
    scalar subquery over the same aggregate, whose exchange Spark reuses.
    """
    merged = _summaries(df, items, counters)
    # Both the total and the filter read the aggregate's output, so neither is pushed below it and
    # the two plans share one exchange.
    total = merged.agg(F.sum(F.when(F.col("_rows"), F.col("estimate")))).scalar()
    item_estimate = F.when(~F.col("_rows"), F.col("estimate"))
    return merged.filter(item_estimate >= total * F.lit(share)).select(*items, "estimate")
