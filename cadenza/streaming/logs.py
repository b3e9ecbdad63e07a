"""Continuous loading of activity log lines as new files arrive.

The landing folder receives either raw JSON-lines log files, at any depth,
or parquet files of (file_path, line_no, line) records, one file per
delivered log file.  Each micro-batch is staged with
the same mapping, conversion and reject rules as the batch loader; staged
rows and rejects of batch ``n`` are written to ``batch_id=<n>`` folders with
overwrite.  The checkpoint records which files each batch consumed, so after
a stop the job resumes with the first unprocessed file, and a batch that was
interrupted half-way is replayed and replaces its partial output: no line is
lost or loaded twice, whatever the order in which files arrive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from cadenza.sources.activity_logs import LINE_COLUMNS, number_lines, qualified, stage_log_lines, text_lines
from cadenza.storage import table_path
from cadenza.streaming.plays import _run, read_batches, write_batch

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


def log_line_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LINE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def log_text_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None, glob: str = "*") -> DataFrame:
    """Raw lines of log text files arriving anywhere under ``landing_dir``."""
    reader = spark.readStream.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return text_lines(reader, landing_dir)


def run_incremental_log_load(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    text_files: bool = False,
) -> None:
    """Stage every newly arrived log file into ``staging_events``; rejects into ``rejects``.

    ``text_files`` selects raw JSON-lines log files (paths reported relative to ``landing_dir``,
    lines numbered per file within each batch; a file never spans two batches) instead of
    parquet files of (file_path, line_no, line) records."""
    staging = table_path(warehouse_dir, "staging_events")
    rejects = table_path(warehouse_dir, "rejects")
    root = qualified(spark, landing_dir)

    def load(batch: DataFrame, batch_id: int) -> None:
        lines = number_lines(batch, root) if text_files else batch
        loaded = stage_log_lines(lines, dt.datetime.now().replace(microsecond=0))
        loaded.parsed.persist(StorageLevel.MEMORY_AND_DISK)
        write_batch(loaded.rejects, rejects, batch_id)
        write_batch(loaded.staged, staging, batch_id)
        loaded.parsed.unpersist()

    source = log_text_stream if text_files else log_line_stream
    query = (
        source(spark, landing_dir, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(load)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def read_staged_events(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    from cadenza.schemas import STAGING_EVENTS

    staged = read_batches(spark, table_path(warehouse_dir, "staging_events"))
    return staged.select(*STAGING_EVENTS.names, *LINE_COLUMNS)
