import pytest

from cadenza.plans import star
from cadenza.storage import read_source
from oracle import assert_same_rows


def _sources(spark, d):
    return read_source(spark, d, "play_log"), read_source(spark, d, "song_catalog")


def test_fact_matches_sql(spark, source_dir):
    pl, sc = _sources(spark, source_dir)
    assert_same_rows(star.fact_songplays(pl, sc).kept, source_dir, star.FACT_SONGPLAYS_SQL)


def test_fact_tolerance_matches_sql(spark, source_dir):
    pl, sc = _sources(spark, source_dir)
    assert_same_rows(star.fact_songplays(pl, sc, tolerance=2.0).kept, source_dir, star.FACT_SONGPLAYS_TOLERANCE_SQL)


@pytest.mark.parametrize(
    "build,sql",
    [
        (lambda pl, sc: star.dim_users_latest(pl).kept, star.DIM_USERS_LATEST_SQL),
        (lambda pl, sc: star.dim_users_distinct(pl).kept, star.DIM_USERS_DISTINCT_SQL),
        (lambda pl, sc: star.dim_songs(sc).kept, star.DIM_SONGS_SQL),
        (lambda pl, sc: star.dim_artists(sc).kept, star.DIM_ARTISTS_SQL),
        (lambda pl, sc: star.dim_times(pl), star.DIM_TIMES_SQL),
    ],
    ids=["users_latest", "users_distinct", "songs", "artists", "times"],
)
def test_dimensions_match_sql(spark, source_dir, build, sql):
    pl, sc = _sources(spark, source_dir)
    assert_same_rows(build(pl, sc), source_dir, sql)


def test_ids_do_not_depend_on_partition_count(spark, source_dir):
    pl, sc = _sources(spark, source_dir)
    a = star.fact_songplays(pl, sc, partitions=3).kept.collect()
    b = star.fact_songplays(pl, sc, partitions=17).kept.collect()
    assert sorted(a) == sorted(b)
    ids = sorted(r.songplay_id for r in a)
    assert ids == list(range(len(ids)))
