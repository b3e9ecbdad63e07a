"""Upkeep of a stored star: later deliveries of logs and songs added to all of its tables.

After every load each table holds what a rebuild from everything delivered so far would give, but the
ids that rows have stay theirs.  New plays are matched with all songs, and the plays of earlier loads
with the new songs only, so no pair is joined twice.

What a load adds lies in folders of its own (``<table>/load=<number>``).  A load that was interrupted is
run again under its number and replaces what it left behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.time import calendar_parts
from cadenza.operators.latest import latest_per_key
from cadenza.operators.numbering import number_rows
from cadenza.plans import star
from cadenza.plans.star import Split
from cadenza.plans.warehouse import STAR_NAMES, quarantine_path, row_counts
from cadenza.schemas import DIM_USERS, FACT_SONGPLAYS
from cadenza.storage import checkpointed, path_exists, table_path, write_parquet

LOAD = "load"


def _store(df: DataFrame, path: str, load: int) -> DataFrame:
    """Write what a load adds to a table, in place of what the same load wrote before."""
    return write_parquet(df, table_path(path, f"{LOAD}={load}"))


def _earlier(spark: SparkSession, path: str, schema: T.StructType, load: int) -> DataFrame:
    """The rows that loads before this one brought to a table."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(T.StructType([*schema.fields, T.StructField(LOAD, T.IntegerType())])).parquet(path)
    return stored.where(F.col(LOAD) < load).select(*schema.names)


def _next_id(stored: DataFrame, column: str) -> int:
    top = stored.agg(F.max(column)).first()[0]
    return 0 if top is None else top + 1


def append_star_load(play_log: DataFrame, catalog: DataFrame, warehouse_dir: str, load: int) -> DataFrame:
    """Add a delivery of plays and songs to the star at ``warehouse_dir``; (table_name, row_count) of every table.

    ``load`` is the number of the delivery, above that of all earlier ones.  Only the last load may be
    repeated.  New fact and calendar rows are numbered from the greatest stored id plus one.  Rows that break
    a rule go to the quarantine, as in a full build.
    """
    spark = play_log.sparkSession
    at = lambda name: table_path(warehouse_dir, name)
    plays, songs = _store(play_log, at("staging_events"), load), _store(catalog, at("staging_songs"), load)
    old_plays = _earlier(spark, at("staging_events"), play_log.schema, load)
    old_songs = _earlier(spark, at("staging_songs"), catalog.schema, load)

    def add(name: str, split: Split) -> None:
        _store(split.quarantined, quarantine_path(warehouse_dir, name), load)
        _store(split.kept, at(name), load)

    matched = star.fact_candidates(plays, old_songs.unionByName(songs)).unionByName(star.fact_candidates(old_plays, songs))
    fact = star.split_by_rules(checkpointed(matched), FACT_SONGPLAYS)
    start = _next_id(_earlier(spark, at("fact_songplays"), FACT_SONGPLAYS.struct, load), "songplay_id")
    add("fact_songplays", Split(star.number_fact(fact.kept, start=start), fact.quarantined))

    # Every load stores all listeners' latest plays; the next one reads only the newest.
    latest = star.latest_plays(plays)
    before = _earlier(spark, at("latest_plays"), T.StructType([*latest.schema.fields, T.StructField("through", T.IntegerType())]), load)
    newest = before.agg(F.max("through")).first()[0]
    known = before.where(F.col("through") == F.lit(newest)).select(*latest.columns)
    merged = latest_per_key(known.unionByName(latest), "user_id", "ts", desc=["level"], asc=["first_name", "last_name", "gender"])
    users = star.split_by_rules(_store(merged.withColumn("through", F.lit(load)), at("latest_plays"), load).select(*DIM_USERS.names), DIM_USERS)
    write_parquet(users.quarantined, quarantine_path(warehouse_dir, "dim_users"))
    write_parquet(users.kept, at("dim_users"))

    add("dim_songs", star.dim_songs(songs))

    artists = star.dim_artists(songs, materialize=checkpointed)
    # Set difference takes equal nulls for equal, and artists are distinct in a full build as well.
    stored = _earlier(spark, at("dim_artists"), artists.kept.schema, load)
    refused = _earlier(spark, quarantine_path(warehouse_dir, "dim_artists"), artists.quarantined.schema, load)
    add("dim_artists", Split(artists.kept.subtract(stored), artists.quarantined.subtract(refused)))

    calendar = T.StructType([T.StructField("time_id", T.LongType()), *star.time_candidates(plays).schema.fields])
    times = _earlier(spark, at("dim_times"), calendar, load)
    new = star.event_times(plays).subtract(times.select("start_time"))
    numbered = number_rows(new, ["start_time"], "time_id", start=_next_id(times, "time_id"), distinct=True)
    _store(numbered.select("time_id", "start_time", *calendar_parts("start_time")), at("dim_times"), load)
    return row_counts(spark, {name: spark.read.parquet(at(name)).count() for name in STAR_NAMES})
