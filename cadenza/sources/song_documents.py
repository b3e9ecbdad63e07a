"""Song catalog loading: one JSON document per file into the typed staging songs table.

Documents may be pretty-printed over many lines and list their keys in any
order, so files are read whole (``wholetext``), at any folder depth.  Keys
equal the column names exactly; other keys are ignored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.schemas import STAGING_SONGS
from cadenza.sources.json_records import (
    Loaded,
    parse_records,
    rejects_select_sql,
    split_records,
    staged_select_sql,
    staging_ctes_sql,
)

SONG_JSON_KEYS = {c: c for c in STAGING_SONGS.names}


def stage_song_documents(docs: DataFrame, starttime: dt.datetime | None = None) -> Loaded:
    """Typed staging rows (plus file_path) and rejects from (file_path, body) rows."""
    parsed = parse_records(docs, "body", STAGING_SONGS, SONG_JSON_KEYS, keep=["file_path"])
    return split_records(parsed, STAGING_SONGS, ["file_path"], "file_path", starttime or dt.datetime.now())


def read_song_documents(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """(file_path, body) for every matching file under ``root``, each file read whole."""
    return (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .text(root, wholetext=True)
        .select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("body"))
    )


# ---------------------------------------------------------------- equivalent SQL (DuckDB)

_SONG_CTES = staging_ctes_sql("song_files", "body", STAGING_SONGS, SONG_JSON_KEYS, ["file_path"])

LOAD_SONG_FILES_SQL = f"WITH {_SONG_CTES}\n{staged_select_sql(STAGING_SONGS, ['file_path'])}"


def song_rejects_sql(starttime_sql: str) -> str:
    """Rejects of the song load, with ``starttime_sql`` as the load start."""
    return f"WITH {_SONG_CTES}\n{rejects_select_sql(STAGING_SONGS, 'file_path', starttime_sql)}"
