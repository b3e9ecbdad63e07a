"""Removal of listeners from every stored table that holds personal data."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.plans import star
from cadenza.plans.warehouse import quarantine_path
from cadenza.storage import checkpointed, path_exists, table_path, write_parquet

PERSONAL_TABLES = ("staging_events", "fact_songplays", "dim_users", "user_snapshot")
CANCELLED = "Cancellation Confirmation"
MOST_SENT = 2_000_000


def cancelled_listeners(play_log: DataFrame) -> DataFrame:
    """The ids of listeners who confirmed that they leave."""
    return play_log.where((F.col("page") == CANCELLED) & F.col("user_id").isNotNull()).select("user_id").distinct()


def _complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def _remove(spark: SparkSession, path: str) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def _ids(listeners: DataFrame) -> DataFrame:
    """Each listener once.  Up to ``MOST_SENT`` are sent to every task, which spares the tables a shuffle."""
    ids = checkpointed(listeners.where("user_id IS NOT NULL").select("user_id").distinct())
    return F.broadcast(ids) if ids.count() <= MOST_SENT else ids


def _erase(spark: SparkSession, path: str, copy: str, listeners: DataFrame, resume: str | None) -> tuple[int, int]:
    """Rewrite a table without the listeners' rows; how many were removed and kept.

    The rows that stay are first written to ``copy``, and the table is replaced only when that is complete.
    """
    if not _complete(spark, path):
        if not resume or not _complete(spark, resume):
            raise ValueError(f"no complete table at {path}; if an erasure was interrupted, resume from its copies")
        write_parquet(spark.read.parquet(resume), path)
    table = spark.read.parquet(path)
    rows = table.count()
    kept = write_parquet(table.join(listeners, "user_id", "left_anti").select(*table.columns), copy).count()
    if kept != rows:
        write_parquet(spark.read.schema(table.schema).parquet(copy), path)
    return rows - kept, kept


def erase_listeners(spark: SparkSession, warehouse_dir: str, listeners: DataFrame, resume: str | None = None) -> DataFrame:
    """Remove all rows of ``listeners`` (user_id) from the stored tables and their quarantined rows.

    Returns (table_name, removed, kept) of every table in ``PERSONAL_TABLES``.  Rows without a user stay.  No
    file of these tables holds a removed row afterwards.  Run again with the same listeners, it removes nothing.

    Copies of the rows that stay lie in a new folder ``erasing-...`` of the warehouse until the run ends.  An
    interrupted run leaves it: give its path as ``resume`` to restore a table that was being replaced, and remove
    it afterwards.
    """
    ids = _ids(listeners)
    copies = table_path(warehouse_dir, f"erasing-{uuid.uuid4().hex[:12]}")

    def erase(path: str, name: str) -> tuple[int, int]:
        return _erase(spark, path, table_path(copies, name), ids, resume and table_path(resume, name))

    counts = [(name, *erase(table_path(warehouse_dir, name), name)) for name in PERSONAL_TABLES]
    for name in PERSONAL_TABLES:
        if path_exists(spark, quarantine_path(warehouse_dir, name)):
            erase(quarantine_path(warehouse_dir, name), f"quarantine-{name}")
    # This run made the folder.
    _remove(spark, copies)
    return spark.createDataFrame(counts, "table_name string, removed long, kept long")


# ---------------------------------------------------------------- equivalent SQL (DuckDB)

_GONE = f"SELECT user_id FROM play_log WHERE page = '{CANCELLED}' AND user_id IS NOT NULL"

ERASE_LISTENERS_SQL = f"""WITH {star.FACT_CTE}, {star.USERS_LATEST_CTE},
stored AS (
    SELECT 'staging_events' AS table_name, user_id FROM play_log
    UNION ALL SELECT 'fact_songplays', user_id FROM fact
    UNION ALL SELECT 'dim_users', user_id FROM dim_users
    UNION ALL SELECT 'user_snapshot', user_id FROM user_snapshot
)
SELECT table_name, count(*) FILTER (WHERE coalesce(user_id IN ({_GONE}), false)) AS removed,
       count(*) FILTER (WHERE NOT coalesce(user_id IN ({_GONE}), false)) AS kept
FROM stored GROUP BY table_name"""
