"""Log files that are delivered again in corrected form, and a star that follows them.

Activity records, fact rows and small summaries for the user and calendar dimensions are stored by the date
in their log file's name.  A delivery writes these anew for the dates of its files and touches no other date.
Everything it writes lies in folders with its number; it takes effect when its dates are listed in
``deliveries``, the last step.  Readers therefore see all tables before or after a delivery, never in between,
and one that was interrupted is run again under its number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.time import calendar_parts, file_date
from cadenza.operators.latest import latest_per_key
from cadenza.operators.numbering import number_rows, number_stored
from cadenza.plans import star
from cadenza.plans.warehouse import quarantine_path
from cadenza.schemas import DIM_USERS, FACT_SONGPLAYS, PLAY_LOG_COLUMNS, SOURCE_SCHEMAS
from cadenza.storage import checkpointed, path_exists, session_setting, table_path, write_parquet

DELIVERY = "delivery"
DATE = "log_date"
# Files without a date in their names are kept together under this one.
UNDATED = "1970-01-01"
TABLES = {"staging_events": None, "fact_songplays": "songplay_id", "dim_users": None, "dim_times": "time_id"}
WHOLE = ("dim_users", "dim_times")
# A task writes the files of so many dates side by side; with more, it sorts its rows by date first.
OPEN_FILES = 400


def _dated(df: DataFrame) -> DataFrame:
    return df.withColumn(DATE, F.coalesce(file_date("log_file"), F.to_date(F.lit(UNDATED))))


def _deliveries(spark: SparkSession, warehouse_dir: str, before: int | None) -> DataFrame:
    """The dates of every finished delivery, of those ``before`` one if given."""
    path, schema = table_path(warehouse_dir, "deliveries"), f"{DATE} date, {DELIVERY} int"
    found = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    return found if before is None else found.where(F.col(DELIVERY) < before)


def _store(df: DataFrame, path: str, delivery: int) -> DataFrame:
    """Write what a delivery brings to a table by date, in place of what an interrupted attempt left."""
    target = table_path(path, f"{DELIVERY}={delivery}")
    with session_setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES)):
        df.write.mode("overwrite").partitionBy(DATE).parquet(target)
    # Without rows there is no folder for any date, so the schema is given.
    return df.sparkSession.read.schema(df.schema).parquet(target)


def _current(spark: SparkSession, schema: T.StructType, path: str, warehouse_dir: str, before: int) -> DataFrame:
    """The rows of a table stored by date, each date as the last delivery before this one left it."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    newest = _deliveries(spark, warehouse_dir, before).groupBy(DATE).agg(F.max(DELIVERY).alias(DELIVERY))
    stored = spark.read.schema(T.StructType([*schema.fields, T.StructField(DELIVERY, T.IntegerType())])).parquet(path)
    return stored.join(F.broadcast(newest), [DATE, DELIVERY], "left_semi").select(*schema.names)


def read_table(spark: SparkSession, warehouse_dir: str, name: str, before: int | None = None) -> DataFrame | None:
    """``staging_events``, ``fact_songplays``, ``dim_users`` or ``dim_times`` as the last finished delivery left it.

    With ``before``, as it was ahead of that delivery; None if there was no table yet.
    """
    last = _deliveries(spark, warehouse_dir, before).agg(F.max(DELIVERY)).first()[0]
    if last is None:
        return None
    path = table_path(warehouse_dir, name)
    if name in WHOLE:
        return spark.read.parquet(table_path(path, f"{DELIVERY}={last}"))
    fields = SOURCE_SCHEMAS["play_log"].fields if name == "staging_events" else FACT_SONGPLAYS.struct.fields
    return _current(spark, T.StructType([*fields, T.StructField(DATE, T.DateType())]), path, warehouse_dir, last + 1).drop(DATE)


def _changes(name: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """How many rows a table lost and gained, repeats counted and generated ids left out.

    Rows are compared by 128 bits of hashes, which also cover where nulls stand, so wide rows aren't shuffled."""
    columns = [c for c in new.columns if c != TABLES[name]]
    values = [x for c in columns for x in (F.col(c).isNull(), F.col(c))]
    hashes = [F.xxhash64(F.lit(seed), *values).alias(f"_hash{seed}") for seed in (1, 2)]
    both = new.select(*hashes, F.lit(1).alias("_change")).unionAll(old.select(*hashes, F.lit(-1).alias("_change")))
    change = both.groupBy("_hash1", "_hash2").agg(F.sum("_change").alias("change"))
    lost, gained = F.sum(F.greatest(-F.col("change"), F.lit(0))), F.sum(F.greatest("change", F.lit(0)))
    return change.agg(F.coalesce(lost, F.lit(0)).alias("removed"), F.coalesce(gained, F.lit(0)).alias("added")).select(F.lit(name).alias("table_name"), "removed", "added")


def take_in_log_files(play_log: DataFrame, files: DataFrame, catalog: DataFrame, warehouse_dir: str, delivery: int) -> DataFrame:
    """Replace what earlier versions of log files brought to the tables at ``warehouse_dir`` by their new versions.

    ``files`` names all delivered files in ``log_file``, also those without any record in ``play_log``; the
    ``catalog`` is the same in all deliveries, which are numbered in ascending order.  Afterwards every table
    holds what a build from the newest version of each file gives; rows that break a rule go to the quarantine.
    Returns ``table_name``, ``removed``, ``added`` and ``row_count``.
    """
    spark = play_log.sparkSession
    at = lambda name: table_path(warehouse_dir, name)
    files = checkpointed(_dated(files.select("log_file").distinct()))
    # Few rows each; sent to every task, they spare the large tables a shuffle.
    files, dates = F.broadcast(files), F.broadcast(files.select(DATE).distinct())

    def before(name: str, rows: DataFrame) -> DataFrame:
        """What a table stored by date held ahead of this delivery."""
        return _current(spark, rows.schema, at(name), warehouse_dir, delivery)

    new = _dated(play_log.select(*PLAY_LOG_COLUMNS))
    old = before("staging_events", new).join(dates, DATE, "left_semi")
    # Other files of the same dates stay as they are.
    records = _store(old.join(files.select("log_file"), "log_file", "left_anti").unionByName(new), at("staging_events"), delivery)

    matched = checkpointed(star.fact_candidates_from(star.play_rows(records), catalog, also=[DATE]))
    fact = star.split_by_rules(matched, FACT_SONGPLAYS)
    _store(fact.quarantined, quarantine_path(warehouse_dir, "fact_songplays"), delivery)
    earlier = read_table(spark, warehouse_dir, "fact_songplays", delivery)
    top = earlier.agg(F.max("songplay_id")).first()[0] if earlier is not None else None
    numbered = number_stored(fact.kept, "songplay_id", start=0 if top is None else top + 1)
    new_fact = _store(numbered.select(*FACT_SONGPLAYS.names, DATE), at("fact_songplays"), delivery)
    old_fact = before("fact_songplays", new_fact).join(dates, DATE, "left_semi")

    def summary(name: str, rows: DataFrame) -> DataFrame:
        """Rows of all dates, those of this delivery's dates taken from its records."""
        others = before(name, rows).join(dates, DATE, "left_anti")
        return others.unionByName(_store(rows, at(name), delivery)).drop(DATE)

    ties = {"desc": ["level"], "asc": ["first_name", "last_name", "gender"]}
    daily = latest_per_key(star.song_plays(records).withColumn("day", F.struct(DATE, "user_id")), "day", "ts", **ties)
    latest = latest_per_key(summary("latest_plays", daily.select("day.*", *[c for c in daily.columns if c != "day"])), "user_id", "ts", **ties)
    users = star.split_by_rules(latest.select(*DIM_USERS.names), DIM_USERS)
    times = summary("event_times", star.event_times(records, DATE)).distinct()
    calendar = number_rows(times, ["start_time"], "time_id", distinct=True).select("time_id", "start_time", *calendar_parts("start_time"))
    own = f"{DELIVERY}={delivery}"
    write_parquet(users.quarantined, table_path(quarantine_path(warehouse_dir, "dim_users"), own))
    whole = {"dim_users": write_parquet(users.kept, table_path(at("dim_users"), own)), "dim_times": write_parquet(calendar, table_path(at("dim_times"), own))}

    changes = _changes("staging_events", old, records).unionByName(_changes("fact_songplays", old_fact.drop(DATE), new_fact.drop(DATE)))
    for name, df in whole.items():
        last = read_table(spark, warehouse_dir, name, delivery)
        changes = changes.unionByName(_changes(name, df.limit(0) if last is None else last, df))
    changes = checkpointed(changes)
    if not path_exists(spark, at("dim_songs")):
        for name, split in {"dim_artists": star.dim_artists(catalog, materialize=checkpointed), "dim_songs": star.dim_songs(catalog)}.items():
            write_parquet(split.quarantined, quarantine_path(warehouse_dir, name))
            write_parquet(split.kept, at(name))
    write_parquet(dates.coalesce(1), table_path(at("deliveries"), own))
    # A delivery without any file leaves everything as it was, be it nothing.
    tables = {name: read_table(spark, warehouse_dir, name) for name in TABLES}
    counts = [(name, 0 if df is None else df.count()) for name, df in tables.items()]
    return changes.join(spark.createDataFrame(counts, "table_name string, row_count long"), "table_name")
