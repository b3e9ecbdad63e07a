"""Plays matched to a song catalog that is delivered in pieces, some of them after the plays.

A play waits for its song for some days.  Every batch stores the plays and catalog records that arrived, once each
and in few columns, and joins only what is new with what it can match.  Plays whose time is up are written out
as expired, so that nothing is lost without notice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.time import file_date
from cadenza.plans import star
from cadenza.schemas import SOURCE_SCHEMAS
from cadenza.storage import path_exists, session_setting, table_path
from cadenza.streaming.plays import BATCH_COL, _run, play_log_stream, read_batches, write_batch

WAIT_DAYS = 14
DELIVERED = "delivered_on"
PLAY_COLUMNS = ["start_time", "user_id", "session_id", "song", "artist"]
RESULT = "start_time timestamp_ntz, user_id long, session_id int, song string, artist string, song_id string, artist_id string, status string"
# Plays and songs as they are kept; ``arrived`` is also the date of a song's delivery.
KEPT = f"start_time timestamp_ntz, user_id long, session_id int, song string, artist string, arrived date, song_id string, artist_id string, {BATCH_COL} long, kind string"
# Plays of every date wait at first.
BEGINNING = dt.date(1000, 1, 1)
PROGRESS = f"open_from date, wait_days int, {BATCH_COL} long"


def catalog_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Catalog records from parquet files below ``landing_dir``, each with the date of its delivery, ``delivered_on``."""
    schema = T.StructType([*SOURCE_SCHEMAS["song_catalog"].fields, T.StructField(DELIVERED, T.DateType())])
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing_dir)


def plays_and_songs(play_log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Both streams as one, so that a batch and its progress cover both; ``kind`` is 'play' or 'song'.

    Plays arrive on the date in their log file's name."""
    plays = star.play_rows(play_log).select(*PLAY_COLUMNS, file_date("log_file").alias("arrived"), F.lit("play").alias("kind"))
    songs = catalog.where("song_id IS NOT NULL AND artist_id IS NOT NULL").select(
        F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col(DELIVERED).alias("arrived"), "song_id", "artist_id", F.lit("song").alias("kind")
    )
    return plays.unionByName(songs, allowMissingColumns=True)


def _join(plays: DataFrame, songs: DataFrame, wait_days: int, how: str) -> DataFrame:
    songs = songs.select(F.col("song").alias("title"), F.col("artist").alias("artist_name"), F.col("arrived").alias(DELIVERED), "song_id", "artist_id")
    same = (F.col("song") == F.col("title")) & (F.col("artist") == F.col("artist_name"))
    return plays.select(*PLAY_COLUMNS, "arrived").join(songs, same & (F.col(DELIVERED) <= F.date_add("arrived", wait_days)), how)


def match_late_songs(plays: DataFrame, songs: DataFrame, wait_days: int = WAIT_DAYS) -> DataFrame:
    """One row per play and song with its title and artist, delivered ``wait_days`` after the play at most."""
    return _join(plays, songs, wait_days, "inner").select(*PLAY_COLUMNS, "song_id", "artist_id")


def unmatched_plays(plays: DataFrame, songs: DataFrame, wait_days: int = WAIT_DAYS) -> DataFrame:
    """Plays without any such song, with a null ``song_id``.

    Those that name no song skip the join, where they would all meet in one task."""
    named = F.col("song").isNotNull() & F.col("artist").isNotNull()
    others = plays.where(~named).select(*PLAY_COLUMNS, "arrived")
    nothing = F.lit(None).cast("string")
    return _join(plays.where(named), songs, wait_days, "left_anti").unionAll(others).select(*PLAY_COLUMNS, nothing.alias("song_id"), nothing.alias("artist_id"))


def _kept(spark: SparkSession, checkpoint_dir: str, last: int) -> tuple[DataFrame, DataFrame]:
    """All plays and songs that arrived up to batch ``last``."""
    kept = read_batches(spark, table_path(checkpoint_dir, "kept"), KEPT).where(F.col(BATCH_COL) <= last)
    return kept.where("kind = 'play'"), kept.where("kind = 'song'")


def _progress(spark: SparkSession, checkpoint_dir: str, before: int | None = None) -> Row | None:
    """The last finished batch, of those ``before`` one if given: plays that arrived from ``open_from`` on still wait."""
    path = table_path(checkpoint_dir, "progress")
    if not path_exists(spark, path):
        return None
    found = read_batches(spark, path, PROGRESS)
    return (found if before is None else found.where(F.col(BATCH_COL) < before)).orderBy(F.desc(BATCH_COL)).first()


def run_late_songs(
    spark: SparkSession, plays_dir: str, catalog_dir: str, output_dir: str, checkpoint_dir: str, wait_days: int = WAIT_DAYS, delay_days: int = 1
) -> None:
    """Match newly arrived plays and catalog records with all that wait for them.

    A play expires ``delay_days`` after its time is up, by how much the files of one stream may lag behind those
    of the other.  A job keeps the ``wait_days`` of its first batch."""

    def take_in(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        with session_setting(session, "spark.sql.maxConcurrentOutputFileWriters", "2"):
            batch.write.mode("overwrite").partitionBy("kind").parquet(f"{table_path(checkpoint_dir, 'kept')}/{BATCH_COL}={batch_id}")
        earlier = _progress(session, checkpoint_dir, batch_id)
        wait, open_from = (earlier.wait_days, earlier.open_from) if earlier else (wait_days, BEGINNING)
        plays, songs = _kept(session, checkpoint_dir, batch_id)
        is_new, was_open = F.col(BATCH_COL) == batch_id, F.col("arrived") >= F.lit(open_from)
        newest = {row.kind: row.day for row in plays.unionAll(songs).where(is_new).groupBy("kind").agg(F.max("arrived").alias("day")).collect() if row.day}
        # Time goes on with either stream, also while the other brings nothing.
        still_open = max([open_from, *(day - dt.timedelta(days=wait + delay_days) for day in newest.values())])

        settled = match_late_songs(plays.where(is_new), songs, wait)
        if "song" in newest:
            settled = settled.unionAll(match_late_songs(plays.where(~is_new & was_open), songs.where(is_new), wait))
        due = plays.where((F.col("arrived") < F.lit(still_open)) & (is_new | was_open))
        write_batch(settled.unionAll(unmatched_plays(due, songs, wait)), output_dir, batch_id)
        # Readers take a batch into account once this is written.
        write_batch(session.createDataFrame([(still_open, wait)], "open_from date, wait_days int").coalesce(1), table_path(checkpoint_dir, "progress"), batch_id)

    query = (
        plays_and_songs(play_log_stream(spark, plays_dir), catalog_stream(spark, catalog_dir))
        .writeStream.option("checkpointLocation", table_path(checkpoint_dir, "query"))
        .foreachBatch(take_in)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def read_late_songs(spark: SparkSession, output_dir: str, checkpoint_dir: str, ended: bool = False) -> DataFrame:
    """All plays as of the last finished batch, ``status`` 'matched', 'expired' or 'waiting'.

    With ``ended``, no further delivery is expected and waiting plays count as expired.
    """
    last = _progress(spark, checkpoint_dir)
    if last is None:
        return spark.createDataFrame([], RESULT)
    status = F.when(F.col("song_id").isNull(), "expired").otherwise("matched")
    written = read_batches(spark, output_dir).where(F.col(BATCH_COL) <= last[BATCH_COL]).drop(BATCH_COL).withColumn("status", status)
    plays, songs = _kept(spark, checkpoint_dir, last[BATCH_COL])
    still_open = F.col("arrived").isNull() | (F.col("arrived") >= F.lit(last.open_from))
    waiting = unmatched_plays(plays.where(still_open), songs, last.wait_days)
    return written.unionByName(waiting.withColumn("status", F.lit("expired" if ended else "waiting")))
