"""A hand-made star: eight events and six songs covering the join, duplicate and calendar cases."""

import datetime as dt

import pytest

from cadenza.plans import quality, reports, star

# Made-up catalog: two names for artist A1, one title under two artists, a duplicated match key,
# and a record without ids.
SONGS = [
    ("S1", "Alpha", "A1", "Ann", 200.0, 2001),
    ("S2", "Beta", "A1", "Ann feat. Bo", 180.0, 0),
    ("S3", "Alpha", "A2", "Cy", 150.0, 1999),
    ("S4", "Gamma", "A2", "Cy", 100.0, 2005),
    ("S5", "Gamma", "A2", "Cy", 130.0, 2005),
    (None, "Ghost", None, "Nobody", 90.0, 0),
]
# Made-up events: (ts, user_id, level, page, song, artist, length, location).
EVENTS = [
    (1730592000000, 1, "free", "NextSong", "Alpha", "Ann", 200.0, "X"),
    (1730791869250, 1, "paid", "NextSong", "Beta", "Ann feat. Bo", 182.0, "X"),
    (1730791869250, 2, "free", "NextSong", "Alpha", "Cy", 150.5, "Y"),
    (1730791869453, 2, "free", "NextSong", "Gamma", "Cy", 100.0, "Y"),
    (1730851200000, 3, "free", "NextSong", "alpha", "Ann", 200.0, "Z"),
    (1730937600000, None, "free", "NextSong", "Alpha", "Ann", 200.0, "Z"),
    (1735603200000, 1, "free", "Home", None, None, None, "X"),
    (None, 4, "free", "Home", None, None, None, "Z"),
]


@pytest.fixture(scope="module")
def golden(spark):
    catalog = spark.createDataFrame(
        [(1, a, None, None, "", n, s, t, d, y) for s, t, a, n, d, y in SONGS],
        "num_songs int, artist_id string, artist_latitude double, artist_longitude double, artist_location string,"
        " artist_name string, song_id string, title string, duration double, year int",
    ).selectExpr("*", "CAST(duration AS DECIMAL(10,5)) AS d").drop("duration").withColumnRenamed("d", "duration")
    rows = [
        (artist, "Logged In", f"F{u}" if u else None, "F", 0, f"L{u}" if u else None, length, level, loc, "PUT", page,
         1730000000000, 1, song, 200, ts, "ua", u, "log_data/2024/11/2024-11-03-events.json")
        for ts, u, level, page, song, artist, length, loc in EVENTS
    ]
    play_log = spark.createDataFrame(
        rows,
        "artist string, auth string, first_name string, gender string, item_in_session int, last_name string,"
        " length double, level string, location string, method string, page string, registration long,"
        " session_id int, song string, status int, ts long, user_agent string, user_id long, log_file string",
    ).selectExpr(
        "artist", "auth", "first_name", "gender", "item_in_session", "last_name", "length", "level", "location",
        "method", "page", "CAST(registration AS DECIMAL(15,0)) AS registration", "session_id", "song", "status",
        "CAST(ts AS DECIMAL(20,0)) AS ts", "user_agent", "user_id", "log_file",
    )
    return play_log, catalog


def test_star_counts(golden):
    pl, sc = golden
    assert star.fact_songplays(pl, sc).kept.count() == 5
    assert star.fact_songplays(pl, sc, tolerance=2.0).kept.count() == 3
    users = {(r.user_id, r.level) for r in star.dim_users_latest(pl).kept.collect()}
    assert users == {(1, "paid"), (2, "free"), (3, "free")}
    assert star.dim_users_distinct(pl).kept.count() == 4
    assert star.dim_songs(sc).kept.count() == 5
    assert star.dim_artists(sc).kept.count() == 3
    assert star.dim_times(pl).count() == 6


def test_calendar_row(golden):
    pl, _ = golden
    row = [r for r in star.dim_times(pl).collect() if r.start_time == dt.datetime(2024, 11, 5, 7, 31, 9, 250000)][0]
    assert (row.hour, row.day, row.week, row.month, row.year, row.weekday) == (7, 5, 45, 11, 2024, 2)
    december = [r for r in star.dim_times(pl).collect() if r.month == 12][0]
    assert (december.week, december.year) == (1, 2024)


def test_reports(golden):
    pl, sc = golden
    assert [tuple(r) for r in reports.top_songs_from(pl, sc).collect()] == [("Alpha", 2), ("Gamma", 2), ("Beta", 1)]
    users = [(r.user_id, r.play_count) for r in reports.top_users_from(pl, sc).collect()]
    assert users == [(2, 3), (1, 2)]
    assert [tuple(r) for r in reports.top_artists_from(pl, sc).collect()] == [("Cy", 3), ("Ann", 2), ("Ann feat. Bo", 2)]
    assert [tuple(r) for r in reports.top_locations_from(pl, sc).collect()] == [("Y", 3), ("X", 2)]
    assert [tuple(r) for r in reports.plays_by_weekday_from(pl, sc).collect()] == [(0, "Sunday", 1), (2, "Tuesday", 4)]


def test_distinct_user_form_doubles_a_level_changer(golden):
    pl, sc = golden
    fact = star.fact_songplays(pl, sc).kept
    users = star.dim_users_distinct(pl).kept
    top = {r.user_id: r.play_count for r in reports.top_users(fact, users).collect()}
    assert top[1] == 4


def test_duplicate_artist_keys(golden):
    _, sc = golden
    tables = {"fact_songplays": sc.limit(0).selectExpr("CAST(1 AS LONG) AS songplay_id"), "dim_users": sc.limit(0).selectExpr("CAST(1 AS LONG) AS user_id"),
              "dim_songs": star.dim_songs(sc).kept, "dim_artists": star.dim_artists(sc).kept,
              "dim_times": sc.limit(0).selectExpr("CAST(1 AS LONG) AS time_id")}
    dups = quality.audit_primary_keys(tables).collect()
    assert [(r.table_name, r.key_value, r.copies) for r in dups] == [("dim_artists", "A1", 2)]
