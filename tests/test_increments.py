import tempfile

from pyspark.sql import functions as F

from cadenza.plans import increments, star, warehouse
from cadenza.storage import read_source, table_path

IDS = {"fact_songplays": "songplay_id", "dim_times": "time_id"}


def _rows(df, without=()):
    return sorted((tuple(row) for row in df.drop("load", *without).collect()), key=str)


def test_loads_give_what_a_rebuild_gives_and_ids_stay(spark, source_dir):
    plays, songs = read_source(spark, source_dir, "play_log"), read_source(spark, source_dir, "song_catalog")
    base = tempfile.mkdtemp(prefix="cadenza-loads-")
    early, old = F.col("log_file") < "log_data/2026/04", F.coalesce(F.col("year") % 3 != 0, F.lit(True))
    increments.append_star_load(plays.where(early), songs.where(old), base, 1)
    first = {name: _rows(spark.read.parquet(table_path(base, name))) for name in IDS}
    increments.append_star_load(plays.where(~early), songs.where(~old), base, 2)
    # An interrupted load is run again.
    counts = {row["table_name"]: row["row_count"] for row in increments.append_star_load(plays.where(~early), songs.where(~old), base, 2).collect()}
    rebuilt = star.build_star(plays, songs)
    for name, df in rebuilt.tables().items():
        drop = [IDS[name]] if name in IDS else []
        found = spark.read.parquet(table_path(base, name)).select(*df.columns, *(["load"] if name != "dim_users" else []))
        assert _rows(found, drop) == _rows(df, drop), name
        assert counts[name] == df.count()
    for name, df in rebuilt.quarantines().items():
        drop = [IDS[name]] if name in IDS else []
        assert _rows(spark.read.parquet(warehouse.quarantine_path(base, name)).select(*df.columns), drop) == _rows(df, drop), name
    for name, column in IDS.items():
        stored = spark.read.parquet(table_path(base, name))
        assert sorted(row[0] for row in stored.select(column).collect()) == list(range(counts[name]))
        assert set(first[name]) <= set(_rows(stored))
