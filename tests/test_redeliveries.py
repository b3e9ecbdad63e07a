import tempfile

from pyspark.sql import functions as F

from cadenza.plans import redeliveries, star
from cadenza.storage import read_source
from tables import data_dir


def _rows(df, without=None):
    return sorted((tuple(row) for row in df.select(*sorted(c for c in df.columns if c != without)).collect()), key=str)


def test_tables_follow_the_newest_version_of_every_file(spark, source_dir):
    """Made-up corrections: some files of some dates come again, one of them without any record."""
    plays, songs = read_source(spark, source_dir, "play_log"), read_source(spark, source_dir, "song_catalog")
    base = tempfile.mkdtemp(prefix="cadenza-redeliveries-")
    names = sorted(row[0] for row in plays.select("log_file").distinct().collect())
    again, empty = F.col("log_file").isin(names[::3]), F.col("log_file") == names[3]
    redeliveries.take_in_log_files(plays, plays.select("log_file"), songs, base, 1)
    corrected = plays.where(again & ~empty & (F.coalesce("session_id", F.lit(0)) % 7 != 0))
    deliver = lambda number: {row["table_name"]: row for row in redeliveries.take_in_log_files(corrected, plays.where(again).select("log_file"), songs, base, number).collect()}
    first = deliver(2)
    # Run again under its number, as after an interruption, it reports the same; as a new delivery it changes nothing.
    assert deliver(2) == first
    repeated = deliver(3)

    newest = plays.where(~again).unionByName(corrected)
    expected = {"staging_events": newest, "fact_songplays": star.fact_songplays(newest, songs).kept, "dim_users": star.dim_users_latest(newest).kept, "dim_times": star.dim_times(newest)}
    for name, df in expected.items():
        found, generated = redeliveries.read_table(spark, base, name), redeliveries.TABLES[name]
        assert _rows(found, generated) == _rows(df, generated), name
        assert first[name]["row_count"] == repeated[name]["row_count"] == df.count()
        assert repeated[name]["removed"] == repeated[name]["added"] == 0
        if generated:
            assert found.select(generated).distinct().count() == df.count()
    assert first["staging_events"]["removed"] == plays.count() - newest.count() and first["staging_events"]["added"] == 0


def test_a_delivery_without_files_changes_nothing(spark):
    source = data_dir("odd")
    none, songs = read_source(spark, source, "play_log").limit(0), read_source(spark, source, "song_catalog")
    found = redeliveries.take_in_log_files(none, none.select("log_file"), songs, tempfile.mkdtemp(prefix="cadenza-redeliveries-"), 1)
    assert sorted(map(tuple, found.collect())) == [(name, 0, 0, 0) for name in sorted(redeliveries.TABLES)]


def test_changes_tell_columns_with_nulls_apart_without_shuffling_rows(spark):
    old = spark.createDataFrame([(1, "a", None), (2, "b", "b"), (3, "c", "c")], "songplay_id int, x string, y string")
    new = spark.createDataFrame([(7, None, "a"), (8, "b", "b"), (9, "b", "b")], old.schema)
    changes = redeliveries._changes("fact_songplays", old, new)
    assert tuple(changes.first()) == ("fact_songplays", 2, 2)
    assert "hashpartitioning(x" not in changes._jdf.queryExecution().executedPlan().toString()
