"""Repeated rows found by a short number per row, so that few whole rows are ever shuffled.

Activity records are wide and seldom repeated.  Rows are first counted by a 64-bit hash.  A row whose hash
occurs once has no copy; only the others are compared in all columns, so the result is exact even where
different rows share a hash.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.storage import checkpointed

# So many repeated hashes are sent to every task; with more, all rows are compared.
MOST_HASHES = 2_000_000
_HASH = "_row_hash"


def part_copies(df: DataFrame, most_hashes: int = MOST_HASHES, columns: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` that certainly have no copy in it, and its other rows.

    Copies are equal in ``columns``, by default in all."""
    hashed = df.select("*", F.xxhash64(*(columns or df.columns)).alias(_HASH))
    repeated = checkpointed(hashed.groupBy(_HASH).agg(F.count("*").alias("n")).where("n > 1").select(_HASH))
    if repeated.count() > most_hashes:
        return df.limit(0), df
    pick = lambda how: hashed.join(F.broadcast(repeated), _HASH, how).drop(_HASH)
    return pick("left_anti"), pick("left_semi")


def distinct_rows(df: DataFrame, most_hashes: int = MOST_HASHES) -> DataFrame:
    """Each distinct row of ``df`` once, nulls equal to nulls."""
    single, others = part_copies(df, most_hashes)
    return single.unionAll(others.distinct())
