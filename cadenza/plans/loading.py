"""Load jobs: raw JSON in, staged tables and a rejects table out.

Staging keeps accepted records only; every refused record leaves one row per
failed field (or one per unparsable record) in the rejects table, stamped
with the load's start time.  The load itself never fails on bad input: the
rejects table is the place to look afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from cadenza.plans import star
from cadenza.plans.warehouse import read_star, row_counts, store_star
from cadenza.schemas import PLAY_LOG_COLUMNS, REJECTS, STAGING_EVENTS, STAGING_SONGS
from cadenza.sources.activity_logs import EVENT_JSON_KEYS, LINE_COLUMNS, read_log_files, stage_log_lines
from cadenza.sources.json_records import Loaded, staged_select_sql, staging_ctes_sql
from cadenza.sources.song_documents import SONG_JSON_KEYS, read_song_documents, stage_song_documents
from cadenza.storage import checkpointed, fresh_dir, read_source, table_path, write_parquet


def _start(starttime: dt.datetime | None) -> dt.datetime:
    return starttime or dt.datetime.now().replace(microsecond=0)


class TooManyRejects(RuntimeError):
    """A load refused more records than its ``max_errors`` allowance."""


def _store_loaded(loaded: Loaded, warehouse_dir: str, table: str, mode: str = "overwrite", max_errors: int | None = None) -> DataFrame:
    """Store the rejects under ``rejects/<table>`` and the accepted rows as ``<table>``, from one parse."""
    loaded.parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        path = table_path(table_path(warehouse_dir, "rejects"), table)
        rejects = write_parquet(loaded.rejects, path, mode)
        if max_errors is not None:
            refused = rejects.select("file_path", "raw_record").distinct().count()
            if refused > max_errors:
                raise TooManyRejects(f"{refused} records refused (allowed {max_errors}); see {path}")
        return write_parquet(loaded.staged, table_path(warehouse_dir, table), mode)
    finally:
        loaded.parsed.unpersist()


def read_rejects(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The stored rejects of every table loaded into a warehouse."""
    return spark.read.schema(REJECTS.struct).option("recursiveFileLookup", "true").parquet(table_path(warehouse_dir, "rejects"))


def load_activity_logs(
    lines: DataFrame,
    warehouse_dir: str,
    starttime: dt.datetime | None = None,
    mode: str = "overwrite",
    max_errors: int | None = None,
) -> DataFrame:
    """Stage (file_path, line_no, line) rows into ``staging_events``; rejects go to ``rejects/staging_events``.

    The rejects are always written first.  With ``max_errors`` set, more refused records than
    that stop the load before the staging table is written."""
    return _store_loaded(stage_log_lines(lines, _start(starttime)), warehouse_dir, "staging_events", mode, max_errors)


def load_song_files(
    docs: DataFrame,
    warehouse_dir: str,
    starttime: dt.datetime | None = None,
    mode: str = "overwrite",
    max_errors: int | None = None,
) -> DataFrame:
    """Stage (file_path, body) documents into ``staging_songs``; rejects go to ``rejects/staging_songs``."""
    return _store_loaded(stage_song_documents(docs, _start(starttime)), warehouse_dir, "staging_songs", mode, max_errors)


def load_activity_logs_job(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None, starttime: dt.datetime | None = None
) -> DataFrame:
    """Load the raw log lines table into the staging events table."""
    base = warehouse_dir or fresh_dir(spark, "staging-events")
    return load_activity_logs(read_source(spark, source_dir, "log_lines"), base, starttime)


def load_song_files_job(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None, starttime: dt.datetime | None = None
) -> DataFrame:
    """Load the raw song documents table into the staging songs table."""
    base = warehouse_dir or fresh_dir(spark, "staging-songs")
    return load_song_files(read_source(spark, source_dir, "song_files"), base, starttime)


def load_rejects(lines: DataFrame, docs: DataFrame, starttime: dt.datetime | None = None) -> DataFrame:
    """Every record the two staging loads refuse, one row per failed field or bad record."""
    start = _start(starttime)
    return stage_log_lines(lines, start).rejects.unionByName(stage_song_documents(docs, start).rejects)


def load_rejects_job(spark: SparkSession, source_dir: str, starttime: dt.datetime | None = None) -> DataFrame:
    return load_rejects(read_source(spark, source_dir, "log_lines"), read_source(spark, source_dir, "song_files"), starttime)


def recent_load_errors(rejects: DataFrame, k: int = 10) -> DataFrame:
    """The k newest load errors, all columns; ties in time broken by table, file, column, record."""
    order = [F.desc("starttime")] + [F.asc_nulls_first(c) for c in ("table_name", "file_path", "column_name", "raw_record")]
    return rejects.orderBy(*order).limit(k)


def recent_load_errors_job(spark: SparkSession, source_dir: str, starttime: dt.datetime | None = None) -> DataFrame:
    return recent_load_errors(load_rejects_job(spark, source_dir, starttime))


def staging_column_profile(df: DataFrame) -> DataFrame:
    """(ordinal_position, column_name, null_count) for every column of a table, in schema order.

    One aggregation counts the nulls of all columns together; the one-row result is then turned
    into one row per column.
    """
    names = df.columns
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"c{i}") for i, c in enumerate(names)])
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(i + 1).alias("ordinal_position"), F.lit(c).alias("column_name"), F.col(f"c{i}").alias("null_count"))
                for i, c in enumerate(names)
            ]
        )
    )
    return counts.select(stacked.alias("p")).select("p.*")


def staging_column_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging_column_profile(read_source(spark, source_dir, "play_log"))


def load_and_build_star(
    lines: DataFrame, docs: DataFrame, warehouse_dir: str, starttime: dt.datetime | None = None
) -> DataFrame:
    """Stage both raw inputs, write the rejects, then build and store the five star tables from the
    staged tables.  Everything is overwritten, so a rerun gives the same tables."""
    spark = lines.sparkSession
    start = _start(starttime)
    play_log = _store_loaded(stage_log_lines(lines, start), warehouse_dir, "staging_events")
    catalog = _store_loaded(stage_song_documents(docs, start), warehouse_dir, "staging_songs")
    counts = {"staging_events": play_log.count(), "staging_songs": catalog.count(), "rejects": read_rejects(spark, warehouse_dir).count()}
    play_log, catalog = play_log.select(*STAGING_EVENTS.names), catalog.select(*STAGING_SONGS.names)
    counts.update(store_star(star.build_star(play_log, catalog, materialize=checkpointed), warehouse_dir))
    return row_counts(spark, counts)


def load_and_build_star_job(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The whole load: raw log lines and song files in; staging, rejects and the star out."""
    base = warehouse_dir or fresh_dir(spark, "full-load")
    return load_and_build_star(read_source(spark, source_dir, "log_lines"), read_source(spark, source_dir, "song_files"), base)


def load_json_folders(
    spark: SparkSession,
    log_dir: str,
    song_dir: str,
    warehouse_dir: str,
    starttime: dt.datetime | None = None,
    glob: str = "*",
) -> DataFrame:
    """Load every log and song file below two folders, at any depth, into staging tables, rejects and
    the star; returns the stored fact.  A rerun replaces all of them.

    Files count whatever their name, unless ``glob`` says otherwise; Spark leaves out hidden ones, whose
    names start with a dot or an underscore."""
    load_and_build_star(read_log_files(spark, log_dir, glob), read_song_documents(spark, song_dir, glob), warehouse_dir, starttime)
    return read_star(spark, warehouse_dir)["fact_songplays"]


def load_json_folders_job(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the folders ``log_data`` and ``song_data`` of ``source_dir``."""
    base = warehouse_dir or fresh_dir(spark, "folder-load")
    return load_json_folders(spark, table_path(source_dir, "log_data"), table_path(source_dir, "song_data"), base)


# ---------------------------------------------------------------- equivalent SQL (DuckDB)

STAGING_COLUMN_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS ordinal_position, '{c}' AS column_name,"
    f" count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM play_log"
    for i, c in enumerate(PLAY_LOG_COLUMNS)
)


def _load_and_build_star_sql() -> str:
    events = staging_ctes_sql("log_lines", "line", STAGING_EVENTS, EVENT_JSON_KEYS, LINE_COLUMNS, prefix="ev_")
    songs = staging_ctes_sql("song_files", "body", STAGING_SONGS, SONG_JSON_KEYS, ["file_path"], prefix="so_")
    return f"""WITH {events}, {songs},
play_log AS ({staged_select_sql(STAGING_EVENTS, [], prefix="ev_")}),
song_catalog AS ({staged_select_sql(STAGING_SONGS, [], prefix="so_")}),
{star.FACT_CTE}, {star.USERS_LATEST_CTE}, {star.SONGS_CTE}, {star.ARTISTS_CTE}, {star.TIMES_CTE},
reject_rows AS (
    SELECT (SELECT count(*) FROM ev_src WHERE NOT _ok) + (SELECT count(*) FROM so_src WHERE NOT _ok)
         + (SELECT coalesce(sum({" + ".join(f"CAST(_f_{c} AS INTEGER)" for c in STAGING_EVENTS.names)}), 0) FROM ev_typed)
         + (SELECT coalesce(sum({" + ".join(f"CAST(_f_{c} AS INTEGER)" for c in STAGING_SONGS.names)}), 0) FROM so_typed) AS n
)
SELECT 'staging_events' AS table_name, (SELECT count(*) FROM play_log) AS row_count
UNION ALL SELECT 'staging_songs', (SELECT count(*) FROM song_catalog)
UNION ALL SELECT 'rejects', (SELECT CAST(n AS BIGINT) FROM reject_rows)
UNION ALL SELECT 'fact_songplays', (SELECT count(*) FROM fact)
UNION ALL SELECT 'dim_users', (SELECT count(*) FROM dim_users)
UNION ALL SELECT 'dim_songs', (SELECT count(*) FROM dim_songs)
UNION ALL SELECT 'dim_artists', (SELECT count(*) FROM dim_artists)
UNION ALL SELECT 'dim_times', (SELECT count(*) FROM dim_times)"""


LOAD_AND_BUILD_STAR_SQL = _load_and_build_star_sql()
