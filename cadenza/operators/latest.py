"""The latest row per key, as one aggregation instead of a window.

A window partitioned by the key sends all rows of one key to one task, and a
heavy listener may own a large share of all rows.  An aggregation combines
partially on the map side, so no task ever holds a whole key, and the same
aggregation also runs as a Structured Streaming stateful aggregation.

The winner is the row with the greatest ranking struct: (time is not null,
time, then for each descending tie-breaker (is not null, value), then for each
ascending tie-breaker (is not null, inverted value)).  Struct comparison is
field by field, so nulls rank last everywhere.  A string is inverted by
complementing the hex digits of its UTF-8 bytes and appending a character
above every hex digit: byte-wise (code-point) order reverses, and a prefix
now ranks above its extensions, as the original prefix ranks below them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HEX_DIGITS = "0123456789ABCDEF"


def inverted(c: Column, dtype: T.DataType) -> Column:
    """A value whose ascending order is the descending order of ``c``."""
    if isinstance(dtype, T.StringType):
        return F.concat(F.translate(F.hex(F.encode(c, "UTF-8")), HEX_DIGITS, HEX_DIGITS[::-1]), F.lit("~"))
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)):
        return -c
    raise TypeError(f"cannot rank {dtype} ascending")


def ranking(df: DataFrame, time_col: str, desc: Sequence[str] = (), asc: Sequence[str] = ()) -> Column:
    """The struct whose maximum is the winning row (see the module notes)."""
    fields = [F.col(time_col).isNotNull().alias("_t0"), F.col(time_col).alias("_t1")]
    for i, c in enumerate(desc):
        fields += [F.col(c).isNotNull().alias(f"_d{i}0"), F.col(c).alias(f"_d{i}1")]
    for i, c in enumerate(asc):
        fields += [F.col(c).isNotNull().alias(f"_a{i}0"), inverted(F.col(c), df.schema[c].dataType).alias(f"_a{i}1")]
    return F.struct(*fields)


def latest_per_key(
    df: DataFrame,
    key: str,
    time_col: str,
    desc: Sequence[str] = (),
    asc: Sequence[str] = (),
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``time_col`` (null last), ties broken by
    ``desc`` columns descending and then ``asc`` columns ascending, nulls last throughout.

    Returns ``key``, ``time_col``, the ``desc`` and the ``asc`` columns.
    """
    payload = F.struct(*[F.col(c) for c in (time_col, *desc, *asc)])
    best = df.groupBy(key).agg(F.max_by(payload, ranking(df, time_col, desc, asc)).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in (time_col, *desc, *asc)])
