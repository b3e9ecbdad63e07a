"""Activity log loading: JSON lines into the typed staging events table.

Each line is one JSON object with camelCase keys, mapped to snake_case
columns by the explicit pairs in ``EVENT_JSON_KEYS`` (never by position).
Lines keep their ``file_path`` and 1-based ``line_no``.

``read_log_files`` reads raw log files from a folder tree at any depth and
numbers each file's lines.  A large file is split over several tasks, so
the number of a line is its position within its file block plus the lines
of the file's earlier blocks; the per-block totals are one row per input
split.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.schemas import EVENT_JSON_KEYS, STAGING_EVENTS
from cadenza.sources.json_records import (
    Loaded,
    parse_records,
    rejects_select_sql,
    split_records,
    staged_select_sql,
    staging_ctes_sql,
)

LINE_COLUMNS = ["file_path", "line_no"]


def stage_log_lines(lines: DataFrame, starttime: dt.datetime | None = None) -> Loaded:
    """Typed staging rows (plus file_path, line_no) and rejects from (file_path, line_no, line) rows."""
    parsed = parse_records(lines, "line", STAGING_EVENTS, EVENT_JSON_KEYS, keep=LINE_COLUMNS)
    return split_records(parsed, STAGING_EVENTS, LINE_COLUMNS, "file_path", starttime or dt.datetime.now())


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as the fully qualified URI that file metadata reports."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString().rstrip("/")


def number_lines(raw: DataFrame, relative_to: str | None = None) -> DataFrame:
    """(file_path, line_no, line) from rows of (line, file_path, _block) read straight from text
    files, before any shuffle: a line's number is its position in its file block plus the lines of
    the file's earlier blocks.  With ``relative_to`` (a qualified folder URI) paths are given
    relative to that folder."""
    rows = raw.withColumn("_pos", F.monotonically_increasing_id())
    blocks = rows.groupBy("file_path", "_block").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file_path", "_block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = rows.join(blocks, ["file_path", "_block"])
    path = F.col("file_path")
    if relative_to:
        prefix = relative_to.rstrip("/") + "/"
        path = F.when(path.startswith(prefix), F.expr(f"substring(file_path, {len(prefix) + 1})")).otherwise(path)
    return numbered.select(
        path.alias("file_path"), (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("int").alias("line_no"), "line"
    )


def text_lines(reader, root: str) -> DataFrame:
    """Raw (line, file_path, _block) rows of a text reader (batch or streaming) over ``root``."""
    return reader.text(root).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
    )


def read_log_files(spark: SparkSession, root: str, glob: str = "*", relative: bool = False) -> DataFrame:
    """(file_path, line_no, line) for every line of every matching file under ``root``, at any
    depth; with ``relative`` the paths are relative to ``root``."""
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
    return number_lines(text_lines(reader, root), qualified(spark, root) if relative else None)


# ---------------------------------------------------------------- equivalent SQL (DuckDB)

_LOG_CTES = staging_ctes_sql("log_lines", "line", STAGING_EVENTS, EVENT_JSON_KEYS, LINE_COLUMNS)

LOAD_ACTIVITY_LOGS_SQL = f"WITH {_LOG_CTES}\n{staged_select_sql(STAGING_EVENTS, LINE_COLUMNS)}"


def log_rejects_sql(starttime_sql: str) -> str:
    """Rejects of the activity log load, with ``starttime_sql`` as the load start."""
    return f"WITH {_LOG_CTES}\n{rejects_select_sql(STAGING_EVENTS, 'file_path', starttime_sql)}"
