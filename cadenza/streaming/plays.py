"""Structured Streaming jobs over activity records arriving as files.

Every job reads a landing folder of parquet files (one file per delivered log
file or batch of log records), processes new files in micro-batches, and
keeps its progress in a checkpoint folder, so a stopped job resumes where
it left off.  Every batch writes its output to a folder of its own number with
overwrite, so a batch replayed after a failure replaces its own earlier
attempt instead of adding to it.

Jobs run with ``trigger(availableNow=True)``: they process every file that
has arrived and stop; schedule them again (or use a processing-time
trigger) for continuous operation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cadenza.functions.rules import broken_rules, passes, rules_of
from cadenza.functions.time import epoch_ms_to_timestamp, file_date
from cadenza.operators.copies import part_copies
from cadenza.operators.latest import latest_per_key
from cadenza.plans import star
from cadenza.schemas import DIM_USERS, NEXT_SONG, PLAY_LOG_COLUMNS, SOURCE_SCHEMAS
from cadenza.storage import checkpointed, path_exists, table_path, version_path, versions, write_version

BATCH_COL = "batch_id"


def play_log_schema():
    return SOURCE_SCHEMAS["play_log"]


def play_log_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Activity records from parquet files anywhere under ``landing_dir``, oldest files first."""
    reader = spark.readStream.schema(play_log_schema()).option("latestFirst", "false").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir).select(*PLAY_LOG_COLUMNS)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch's rows under ``<path>/batch_id=<n>``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH_COL}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.option("basePath", path).parquet(path)


def last_batch(spark: SparkSession, checkpoint_dir: str) -> int:
    """Number of the last finished batch of a job that keeps state."""
    return spark.read.format("state-metadata").load(checkpoint_dir).agg(F.max("maxBatchId")).first()[0]


# ---------------------------------------------------------------- hourly plays


def hourly_play_counts(plays: DataFrame, lateness_days: int = 3) -> DataFrame:
    """Plays and paid plays per event-time hour, with a watermark that still accepts records
    ``lateness_days`` after their event day (one more day covers the hours within that day).

    Watermarks need an instant, so event time is the epoch instant of ``ts``; hour windows are
    aligned on the epoch, and their bounds return to zone-free wall-clock time through their epoch
    milliseconds, so no session time zone enters the result."""
    timed = plays.filter((F.col("page") == NEXT_SONG) & F.col("ts").isNotNull()).select(
        F.timestamp_millis(F.col("ts").cast("long")).alias("event_time"), "level"
    )
    return (
        timed.withWatermark("event_time", f"{lateness_days + 1} days")
        .groupBy(F.window("event_time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("plays"), F.count_if(F.col("level") == "paid").alias("paid_plays"))
        .select(
            epoch_ms_to_timestamp(F.unix_millis(F.col("window.start"))).alias("window_start"),
            epoch_ms_to_timestamp(F.unix_millis(F.col("window.end"))).alias("window_end"),
            "plays",
            "paid_plays",
        )
    )


def run_hourly_plays(
    spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str, lateness_days: int = 3
) -> None:
    """Process newly arrived records; each batch writes the hours it updated."""
    counts = hourly_play_counts(play_log_stream(spark, landing_dir), lateness_days)
    query = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda df, batch_id: write_batch(df, output_dir, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def read_hourly_plays(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current count of every hour: its row from the latest batch that updated it."""
    rows = read_batches(spark, output_dir)
    latest = rows.groupBy("window_start").agg(
        F.max_by(F.struct("window_end", "plays", "paid_plays"), F.col(BATCH_COL)).alias("r")
    )
    return latest.select("window_start", "r.window_end", "r.plays", "r.paid_plays")


# ---------------------------------------------------------------- fact rows


def run_fact_stream(
    spark: SparkSession, landing_dir: str, catalog: DataFrame, warehouse_dir: str, checkpoint_dir: str
) -> None:
    """Match arriving plays to the fixed catalog and append fact rows (without surrogate ids) and
    quarantined candidates, batch by batch."""
    fact_path = table_path(warehouse_dir, "fact_songplays")
    quarantine = table_path(table_path(warehouse_dir, "quarantine"), "fact_songplays")

    def store(batch: DataFrame, batch_id: int) -> None:
        split = star.fact_split(batch, catalog, materialize=checkpointed)
        write_batch(split.kept, fact_path, batch_id)
        write_batch(split.quarantined, quarantine, batch_id)

    query = (
        play_log_stream(spark, landing_dir)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(store)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def read_fact_stream(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return read_batches(spark, table_path(warehouse_dir, "fact_songplays")).select(*star.FACT_COLUMNS)


# ---------------------------------------------------------------- deduplication


ARRIVAL_COL = "arrival_date"


def unseen_records(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """The distinct records of ``batch`` that ``stored`` does not hold; nulls count as equal.

    Only records that may have a copy in either are shuffled."""
    records = [df.select(*PLAY_LOG_COLUMNS, F.lit(old).alias("_old")) for df, old in ((batch, False), (stored, True))]
    single, others = part_copies(records[0].unionAll(records[1]), columns=PLAY_LOG_COLUMNS)
    once = others.groupBy(*PLAY_LOG_COLUMNS).agg(F.bool_or("_old").alias("_old"))
    return single.unionAll(once).where("NOT _old").drop("_old")


def _stored_records(spark: SparkSession, output_dir: str) -> DataFrame:
    schema = T.StructType([*play_log_schema().fields, T.StructField(BATCH_COL, T.LongType()), T.StructField(ARRIVAL_COL, T.DateType())])
    if not path_exists(spark, output_dir):
        return spark.createDataFrame([], schema)
    return read_batches(spark, output_dir, schema)


def run_dedupe_stream(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str) -> None:
    """Store every record once, however often and in whatever order its file arrives.

    Copies share their log file, hence its date.  Records are stored by that date, and a batch is
    compared only with the stored records of its own dates, leaving out what an earlier attempt at
    the same batch wrote."""

    def store(batch: DataFrame, batch_id: int) -> None:
        arrival = file_date("log_file")
        dates = [r[0] for r in batch.select(arrival).distinct().collect()]
        same_date = F.col(ARRIVAL_COL).isin([d for d in dates if d is not None])
        if None in dates:
            same_date = same_date | F.col(ARRIVAL_COL).isNull()
        stored = _stored_records(batch.sparkSession, output_dir).filter(same_date & (F.col(BATCH_COL) != batch_id))
        fresh = unseen_records(batch, stored).withColumn(ARRIVAL_COL, arrival)
        fresh.write.mode("overwrite").partitionBy(ARRIVAL_COL).parquet(f"{output_dir.rstrip('/')}/{BATCH_COL}={batch_id}")

    query = (
        play_log_stream(spark, landing_dir)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(store)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def read_deduplicated(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every stored record, in the columns of the activity log."""
    return _stored_records(spark, output_dir).select(*PLAY_LOG_COLUMNS)


# ---------------------------------------------------------------- user dimension


# A version of the user table with all listeners comes after so many batches.
MERGE_EVERY = 16
USER_STATE_COLUMNS = ["user_id", "ts", "level", "first_name", "last_name", "gender"]


def best_user_rows(rows: DataFrame) -> DataFrame:
    """Per user the row that wins the dimension's tie rules (greatest ts first)."""
    return latest_per_key(rows, "user_id", "ts", desc=["level"], asc=["first_name", "last_name", "gender"]).select(
        *USER_STATE_COLUMNS
    )


def run_user_upsert(
    spark: SparkSession, landing_dir: str, users_dir: str, checkpoint_dir: str, quarantine_dir: str | None = None
) -> None:
    """Merge the plays of every batch into the user table at ``users_dir``.

    The table holds each listener's winning play (the greatest ts first, then the tie rules), so a
    late record never replaces a newer one.  Batch ``n`` writes version ``n`` with the listeners who
    played in it, every ``MERGE_EVERY``-th one with all listeners, so a batch costs what it brings and
    readers merge few versions.  A replayed batch gives the same version, and readers only see complete ones.
    Rows that break the table's rules are also written to ``quarantine_dir``, in versions of the same
    numbers and for the same listeners.  A table and its checkpoint folder belong together."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        plays = star.song_plays(batch).select(*USER_STATE_COLUMNS)
        if batch_id % MERGE_EVERY == 0:
            stored = _merged_users(batch.sparkSession, users_dir, before=batch_id)
            plays = plays if stored is None else plays.unionByName(stored)
        merged = write_version(best_user_rows(plays), users_dir, batch_id)
        if quarantine_dir:
            write_version(users_from_state(merged).quarantined, quarantine_dir, batch_id)

    query = (
        play_log_stream(spark, landing_dir)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def _merged_users(spark: SparkSession, users_dir: str, before: int | None = None) -> DataFrame | None:
    """Each listener's winning play from the last version with all listeners and those after it."""
    found = [v for v in versions(spark, users_dir) if before is None or v < before]
    if not found:
        return None
    whole = found[-1] - found[-1] % MERGE_EVERY
    return best_user_rows(spark.read.parquet(*[version_path(users_dir, v) for v in found if v >= whole]))


def current_users(spark: SparkSession, users_dir: str) -> DataFrame:
    """The user table as of the newest complete version: each listener's winning play."""
    stored = _merged_users(spark, users_dir)
    if stored is None:
        raise ValueError(f"no user table has been written yet: {users_dir}")
    return stored


def users_from_state(state: DataFrame) -> star.Split:
    """The user dimension (rule breakers quarantined) from the stored state."""
    rows = state.select(*DIM_USERS.names)
    rules = rules_of(DIM_USERS)
    ok = passes(rules)
    return star.Split(rows.filter(ok), rows.filter(~ok).withColumn("broken_rules", broken_rules(rules)))
