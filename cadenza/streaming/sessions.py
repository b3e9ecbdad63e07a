"""Listening sessions derived from the live activity log.

A session ends when its listener does nothing for longer than the gap.  Spark keeps open sessions as
streaming state and merges every arriving record into them, so a late record may lengthen a session or
make two of them one.  Sessions that no accepted record can reach any more are written out once; the
others are read from the state itself, so readers see all sessions at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.time import epoch_ms_to_timestamp
from cadenza.schemas import NEXT_SONG
from cadenza.storage import path_exists
from cadenza.streaming.plays import BATCH_COL, _run, last_batch, play_log_stream, read_batches, write_batch

GAP_MS = 1_800_000


def listening_sessions(records: DataFrame, gap_ms: int = GAP_MS, lateness_days: int = 3) -> DataFrame:
    """Sessions of a stream of activity records, each once no record of ``lateness_days`` after its event day can change it."""
    timed = records.where("user_id IS NOT NULL AND ts IS NOT NULL").select("user_id", "page", F.col("ts").cast("long").alias("ms"))
    timed = timed.withColumn("event_time", F.timestamp_millis("ms")).withWatermark("event_time", f"{lateness_days + 1} days")
    # Records exactly one gap apart belong together, and times are whole milliseconds: half of one more decides.
    session = F.session_window("event_time", f"{gap_ms * 1000 + 500} microseconds")
    is_play = F.when(F.col("page") == NEXT_SONG, 1).otherwise(0)
    return timed.groupBy("user_id", session.alias("session")).agg(
        F.min("ms").alias("first_ms"), F.max("ms").alias("last_ms"), F.count("*").alias("actions"), F.sum(is_play).alias("plays")
    )


def run_sessions(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str, gap_ms: int = GAP_MS, lateness_days: int = 3) -> None:
    """Take newly arrived records into the sessions; those that are complete go to ``output_dir``."""
    sessions = listening_sessions(play_log_stream(spark, landing_dir), gap_ms, lateness_days)
    query = (
        sessions.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda df, batch_id: write_batch(df, output_dir, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def read_sessions(spark: SparkSession, output_dir: str, checkpoint_dir: str) -> DataFrame:
    """All sessions so far: those written out, and from the streaming state those that records may still change.

    Both are taken as of the last finished batch.  What an interrupted one wrote is left out until it has been repeated.
    """
    if not path_exists(spark, output_dir):
        return spark.createDataFrame([], "user_id long, session_start timestamp_ntz, session_end timestamp_ntz, actions long, plays long")
    last = last_batch(spark, checkpoint_dir)
    complete = read_batches(spark, output_dir).where(F.col(BATCH_COL) <= last).drop(BATCH_COL)
    # The state names a session's values after the functions that keep them.
    names = {"min": "first_ms", "max": "last_ms", "count": "actions", "sum": "plays"}
    state = spark.read.format("statestore").option("batchId", last).load(checkpoint_dir)
    still_open = state.select("value.*").withColumnsRenamed(names).select("user_id", *names.values())
    return complete.select(*still_open.columns).union(still_open).select(
        "user_id", epoch_ms_to_timestamp("first_ms").alias("session_start"), epoch_ms_to_timestamp("last_ms").alias("session_end"), "actions", "plays"
    )
