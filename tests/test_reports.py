import pytest

from cadenza.plans import reports, star
from cadenza.storage import read_source
from oracle import assert_same_rows

JOBS = [
    (reports.top_songs_job, reports.TOP_SONGS_SQL),
    (reports.top_users_job, reports.TOP_USERS_SQL),
    (reports.top_artists_job, reports.TOP_ARTISTS_SQL),
    (reports.top_locations_job, reports.TOP_LOCATIONS_SQL),
    (reports.plays_by_weekday_job, reports.PLAYS_BY_WEEKDAY_SQL),
    (reports.run_reports_job, reports.RUN_REPORTS_SQL),
    (reports.plays_by_hour_job, reports.PLAYS_BY_HOUR_SQL),
    (reports.plays_by_weekday_hour_job, reports.PLAYS_BY_WEEKDAY_HOUR_SQL),
    (reports.plays_by_level_job, reports.PLAYS_BY_LEVEL_SQL),
    (reports.top_songs_per_location_job, reports.TOP_SONGS_PER_LOCATION_SQL),
    (reports.weekly_song_chart_job, reports.WEEKLY_SONG_CHART_SQL),
    (reports.artist_reach_job, reports.ARTIST_REACH_SQL),
    (reports.unplayed_songs_job, reports.UNPLAYED_SONGS_SQL),
    (reports.duration_mismatches_job, reports.DURATION_MISMATCHES_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_report_matches_sql(spark, source_dir, job, sql):
    assert_same_rows(job(spark, source_dir), source_dir, sql)


def test_star_table_forms_agree_with_source_forms(spark, source_dir):
    pl, sc = read_source(spark, source_dir, "play_log"), read_source(spark, source_dir, "song_catalog")
    s = star.build_star(pl, sc)
    t = s.tables()
    pairs = [
        (reports.top_songs(t["fact_songplays"], t["dim_songs"]), reports.top_songs_from(pl, sc)),
        (reports.top_users(t["fact_songplays"], t["dim_users"]), reports.top_users_from(pl, sc)),
        (reports.top_artists(t["fact_songplays"], t["dim_artists"]), reports.top_artists_from(pl, sc)),
        (reports.top_locations(t["fact_songplays"]), reports.top_locations_from(pl, sc)),
        (reports.plays_by_weekday(t["fact_songplays"], t["dim_times"]), reports.plays_by_weekday_from(pl, sc)),
    ]
    for a, b in pairs:
        assert a.collect() == b.collect()


def test_weekday_counts_sum_to_fact_rows(spark, source_dir):
    pl, sc = read_source(spark, source_dir, "play_log"), read_source(spark, source_dir, "song_catalog")
    total = sum(r.play_count for r in reports.plays_by_weekday_from(pl, sc).collect())
    assert total == star.fact_songplays(pl, sc).kept.count()
