"""Jobs that store star tables: full builds, appends and physical layouts.

A full build overwrites every table, so a rerun replaces rather than
duplicates.  An append numbers new fact rows from the stored maximum plus
one and never rewrites earlier files.  Quarantined rows go to
``<warehouse>/quarantine/<table>`` with the list of rules they break.

Layouts:

* sorted: the fact range-partitioned and sorted on ``start_time``, so each
  file covers a start_time range no other file overlaps and parquet
  statistics let time-range reads skip files;
* bucketed: the song dimension hashed into a fixed number of buckets on
  ``artist_id`` and sorted by title, stored as a catalog table so that
  joins and groupings on ``artist_id`` need no exchange;
* balanced: staged activity rows dealt round-robin into files of near-equal
  row counts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cadenza.functions.time import epoch_ms_to_timestamp
from cadenza.plans import star
from cadenza.plans.star import Split
from cadenza.storage import checkpointed, fresh_dir, read_source, read_version, session_setting, table_path, write_counted, write_parquet, write_version

STAR_NAMES = ("fact_songplays", "dim_users", "dim_songs", "dim_artists", "dim_times")


def _sources(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_source(spark, source_dir, "play_log"), read_source(spark, source_dir, "song_catalog")


def quarantine_path(warehouse_dir: str, name: str) -> str:
    return table_path(table_path(warehouse_dir, "quarantine"), name)


class RuleViolation(RuntimeError):
    """A strict write found rows that break the table's rules."""


def store_split(split: Split, warehouse_dir: str, name: str, mode: str = "overwrite", strict: bool = False) -> DataFrame:
    """Write kept rows to ``<warehouse>/<name>`` and rule breakers to its quarantine; return the
    stored table.  With ``strict`` a non-empty quarantine stops the write of the table itself
    (the quarantine is still written, to show what broke)."""
    quarantined = write_parquet(split.quarantined, quarantine_path(warehouse_dir, name), mode)
    if strict and quarantined.limit(1).count():
        raise RuleViolation(f"{name}: rows break the table rules; see {quarantine_path(warehouse_dir, name)}")
    return write_parquet(split.kept, table_path(warehouse_dir, name), mode)


def _warehouse(spark: SparkSession, warehouse_dir: str | None, label: str) -> str:
    return warehouse_dir or fresh_dir(spark, label)


def fact_songplays_job(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Build and store the song-play fact; rule breakers go to the quarantine."""
    pl, sc = _sources(spark, source_dir)
    return store_split(star.fact_songplays(pl, sc, materialize=checkpointed), _warehouse(spark, warehouse_dir, "fact"), "fact_songplays")


def fact_songplays_tolerance_job(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None, tolerance: float = 2.0
) -> DataFrame:
    """The fact where a play also needs a length within ``tolerance`` seconds of the duration."""
    pl, sc = _sources(spark, source_dir)
    split = star.fact_songplays(pl, sc, tolerance=tolerance, materialize=checkpointed)
    return store_split(split, _warehouse(spark, warehouse_dir, "fact-tolerance"), "fact_songplays")


def dim_users_latest_job(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Store one user row per listener, from the listener's latest play."""
    pl = read_source(spark, source_dir, "play_log")
    split = star.dim_users_latest(pl, materialize=checkpointed)
    return store_split(split, _warehouse(spark, warehouse_dir, "users"), "dim_users")


def dim_users_distinct_job(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Store every distinct user tuple seen in a play."""
    pl = read_source(spark, source_dir, "play_log")
    return store_split(star.dim_users_distinct(pl), _warehouse(spark, warehouse_dir, "users-distinct"), "dim_users")


def dim_songs_job(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Store the song dimension: catalog records with a song id, duplicates kept."""
    sc = read_source(spark, source_dir, "song_catalog")
    return store_split(star.dim_songs(sc), _warehouse(spark, warehouse_dir, "songs"), "dim_songs")


def dim_artists_job(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Store the artist dimension: one row per distinct artist tuple."""
    sc = read_source(spark, source_dir, "song_catalog")
    split = star.dim_artists(sc, materialize=checkpointed)
    return store_split(split, _warehouse(spark, warehouse_dir, "artists"), "dim_artists")


def dim_times_job(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Store the calendar: one row per distinct event time."""
    pl = read_source(spark, source_dir, "play_log")
    base = _warehouse(spark, warehouse_dir, "times")
    return write_parquet(star.dim_times(pl), table_path(base, "dim_times"))


def row_counts(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """A small (table_name, row_count) frame from counts taken of stored tables."""
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count long")


def store_star(s: star.Star, warehouse_dir: str) -> dict[str, int]:
    """Write the five star tables (overwriting) and return each stored table's row count, counted
    during the writes."""
    counts = {}
    splits = {
        "fact_songplays": s.fact_songplays,
        "dim_users": s.dim_users,
        "dim_songs": s.dim_songs,
        "dim_artists": s.dim_artists,
    }
    for name in STAR_NAMES:
        if name in splits:
            splits[name].quarantined.write.mode("overwrite").parquet(quarantine_path(warehouse_dir, name))
            counts[name] = write_counted(splits[name].kept, table_path(warehouse_dir, name))
        else:
            counts[name] = write_counted(s.dim_times, table_path(warehouse_dir, name))
    return counts


def build_star_schema(play_log: DataFrame, catalog: DataFrame, warehouse_dir: str) -> DataFrame:
    """Fill all five star tables, replacing earlier contents; one (table_name, row_count) row each."""
    counts = store_star(star.build_star(play_log, catalog, materialize=checkpointed), warehouse_dir)
    return row_counts(play_log.sparkSession, counts)


def build_star_schema_job(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    pl, sc = _sources(spark, source_dir)
    return build_star_schema(pl, sc, _warehouse(spark, warehouse_dir, "star"))


def read_star(spark: SparkSession, warehouse_dir: str) -> dict[str, DataFrame]:
    return {n: spark.read.parquet(table_path(warehouse_dir, n)) for n in STAR_NAMES}


def stored_max_id(spark: SparkSession, path: str, id_col: str) -> int | None:
    """Largest id of a stored table, or None when the table is absent or empty."""
    try:
        stored = spark.read.parquet(path)
    except AnalysisException:
        return None
    return stored.agg(F.max(id_col)).first()[0]


def append_fact_batch(play_batch: DataFrame, catalog: DataFrame, warehouse_dir: str) -> int:
    """Append the fact rows of a batch of plays, numbered from the stored maximum plus one.

    Earlier rows are never rewritten.  Returns the number of appended rows.
    """
    spark = play_batch.sparkSession
    path = table_path(warehouse_dir, "fact_songplays")
    top = stored_max_id(spark, path, "songplay_id")
    start = 0 if top is None else top + 1
    split = star.fact_split(play_batch, catalog, materialize=checkpointed)
    numbered = star.number_fact(split.kept, start=start)
    split.quarantined.write.mode("append").parquet(quarantine_path(warehouse_dir, "fact_songplays"))
    return write_counted(numbered, path, mode="append")


def write_fact_sorted(fact: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Store the fact clustered on start_time: files with disjoint start_time ranges, each sorted.

    Ranges come from Spark's sampled range partitioning, so files have similar sizes; rows of one
    start_time must share a file for the ranges to stay disjoint, so a single timestamp is never
    split."""
    n = partitions or int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = fact.repartitionByRange(n, F.col("start_time")).sortWithinPartitions("start_time")
    return write_parquet(laid, path)


def write_fact_sorted_job(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    pl, sc = _sources(spark, source_dir)
    base = _warehouse(spark, warehouse_dir, "fact-sorted")
    return write_fact_sorted(star.fact_songplays(pl, sc).kept, table_path(base, "fact_songplays"))


def write_songs_bucketed(songs: DataFrame, table_name: str, path: str, buckets: int = 16) -> DataFrame:
    """Store songs as a catalog table bucketed on artist_id and sorted by title within buckets."""
    (
        songs.repartition(buckets, "artist_id")
        .write.mode("overwrite")
        .bucketBy(buckets, "artist_id")
        .sortBy("title")
        .option("path", path)
        .saveAsTable(table_name)
    )
    return songs.sparkSession.table(table_name)


def write_songs_bucketed_job(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    sc = read_source(spark, source_dir, "song_catalog")
    base = _warehouse(spark, warehouse_dir, "songs-bucketed")
    name = "dim_songs_by_artist_" + base.rstrip("/").rsplit("-", 1)[-1]
    return write_songs_bucketed(star.dim_songs(sc).kept, name, table_path(base, "dim_songs"))


def write_balanced(df: DataFrame, path: str, rows_per_file: int = 1_000_000, min_files: int | None = None) -> DataFrame:
    """Store rows round-robin in files of near-equal row counts: at most ``rows_per_file`` rows a
    file, and at least ``min_files`` files (default: the cluster's default parallelism, so a later
    scan keeps every core busy), never more files than rows.  Rows are dealt out as they come, not sorted
    first, so they keep their order and large tables don't spill."""
    rows = df.count()
    floor = df.sparkSession.sparkContext.defaultParallelism if min_files is None else min_files
    n = max(1, min(rows, max(math.ceil(rows / rows_per_file), floor)))
    with session_setting(df.sparkSession, "spark.sql.execution.sortBeforeRepartition", "false"):
        return write_parquet(df.repartition(n), path)


def write_staging_balanced_job(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None, rows_per_file: int = 1_000_000
) -> DataFrame:
    pl = read_source(spark, source_dir, "play_log")
    base = _warehouse(spark, warehouse_dir, "staging-balanced")
    return write_balanced(pl, table_path(base, "staging_events"), rows_per_file)


def merge_user_snapshot(users_path: str, play_log: DataFrame) -> DataFrame:
    """Upsert the versioned user table at ``users_path`` with each listener's latest play.

    A listener's latest play (the user dimension's tie rules) yields first_name, last_name,
    gender, level and last_seen.  A listener without stored rows gets one new row; a listener whose
    stored rows are all older than that play has them all replaced by it; anyone else keeps their
    stored rows, duplicates included.  Applying the same plays twice changes nothing more.
    The result is written as the table's next version; an interrupted merge leaves the stored one.
    """
    spark = play_log.sparkSession
    stored = read_version(spark, users_path)
    if stored is None:
        raise ValueError(f"no stored version of the user table: {users_path}")
    latest = star.latest_plays(play_log).select(
        "user_id", "first_name", "last_name", "gender", "level", epoch_ms_to_timestamp("ts").alias("last_seen")
    )
    newest_stored = stored.groupBy("user_id").agg(F.max("last_seen").alias("_stored_max"))
    replacing = latest.join(newest_stored, "user_id", "left").filter(
        F.col("_stored_max").isNull() | (F.col("_stored_max") < F.col("last_seen"))
    )
    replacing = replacing.select(*USER_SNAPSHOT_COLUMNS)
    kept = stored.join(replacing.select("user_id"), "user_id", "left_anti").select(*USER_SNAPSHOT_COLUMNS)
    return write_version(kept.unionByName(replacing), users_path)


USER_SNAPSHOT_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level", "last_seen"]


# ---------------------------------------------------------------- equivalent SQL (DuckDB)

BUILD_STAR_SCHEMA_SQL = f"""WITH {star.FACT_CTE}, {star.USERS_LATEST_CTE}, {star.SONGS_CTE}, {star.ARTISTS_CTE}, {star.TIMES_CTE}
SELECT 'fact_songplays' AS table_name, (SELECT count(*) FROM fact) AS row_count
UNION ALL SELECT 'dim_users', (SELECT count(*) FROM dim_users)
UNION ALL SELECT 'dim_songs', (SELECT count(*) FROM dim_songs)
UNION ALL SELECT 'dim_artists', (SELECT count(*) FROM dim_artists)
UNION ALL SELECT 'dim_times', (SELECT count(*) FROM dim_times)"""

WRITE_STAGING_BALANCED_SQL = "SELECT * FROM play_log"


# ---------------------------------------------------------------- catalog tables

STAGING_AND_STAR = ("staging_events", "staging_songs", "fact_songplays", "dim_users", "dim_songs", "dim_artists", "dim_times")


def _spec(name: str):
    from cadenza import schemas

    specs = {s.name: s for s in (schemas.STAGING_EVENTS, schemas.STAGING_SONGS, *schemas.STAR_TABLES)}
    return specs[name]


def create_tables(spark: SparkSession, warehouse_dir: str, database: str = "default") -> list[str]:
    """Create the seven typed tables (staging and star) as empty parquet catalog tables under
    ``warehouse_dir``, if they do not exist yet.  Returns the qualified table names."""
    names = []
    for name in STAGING_AND_STAR:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in _spec(name).struct.fields)
        location = table_path(warehouse_dir, name)
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({cols}) USING parquet LOCATION '{location}'")
        names.append(f"{database}.{name}")
    return names


def drop_tables(spark: SparkSession, database: str = "default") -> None:
    """Drop the seven tables from the catalog (fact first); their files stay where they are."""
    for name in ("fact_songplays", *[n for n in STAGING_AND_STAR if n != "fact_songplays"]):
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")


def append_to_table(df: DataFrame, table: str) -> None:
    """Append ``df`` to a catalog table, matching columns by name.

    ``insertInto`` matches by position, so the frame is first put in the table's column order;
    a table column missing from the frame is an error.
    """
    target = df.sparkSession.table(table).columns
    missing = [c for c in target if c not in df.columns]
    if missing:
        raise ValueError(f"columns missing for {table}: {missing}")
    df.select(*target).write.insertInto(table)
