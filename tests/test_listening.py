import datetime as dt

import pytest

from cadenza.plans import listening
from cadenza.schemas import SOURCE_SCHEMAS
from cadenza.storage import read_source
from oracle import assert_same_rows
from tables import data_dir

JOBS = [
    (listening.song_feedback_job, listening.SONG_FEEDBACK_SQL),
    (listening.peak_concurrent_plays_job, listening.PEAK_CONCURRENT_PLAYS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_listening_job_matches_sql(spark, sf, job, sql):
    assert_same_rows(job(spark, data_dir(sf)), data_dir(sf), sql)


def test_feedback_does_not_depend_on_stretches(spark):
    log = read_source(spark, data_dir("sf0.001"), "play_log")
    assert sorted(listening.song_feedback(log, 3).collect(), key=str) == sorted(listening.song_feedback(log).collect(), key=str)


def _log(spark, rows):
    schema = SOURCE_SCHEMAS["play_log"]
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema)


def test_feedback_goes_to_the_play_before_it(spark):
    # Made-up session: two plays share position 1, feedback at 0 has no play, that at 4 follows a nameless play.
    own = {"user_id": 1, "session_id": 1}
    rows = [
        own | {"page": "Thumbs Up", "item_in_session": 0},
        own | {"page": "NextSong", "item_in_session": 1, "song": "b", "artist": "x"},
        own | {"page": "NextSong", "item_in_session": 1, "song": "a", "artist": None},
        own | {"page": "Thumbs Down", "item_in_session": 2},
        own | {"page": "NextSong", "item_in_session": 3},
        own | {"page": "Thumbs Up", "item_in_session": 4},
    ]
    found = {tuple(row) for row in listening.song_feedback(_log(spark, [*rows, rows[3]])).collect()}
    assert found == {("a", None, 1, 0, 1, 0), ("b", "x", 1, 0, 0, 0)}


def test_peak_counts_plays_across_midnight(spark):
    from decimal import Decimal

    # Made-up plays around the first midnight after 1970-01-01: the third starts as the first ends.
    midnight = 86_400_000
    times = [(midnight - 10_000, 20.9), (midnight - 5_000, 60.0), (midnight + 10_000, 5.0), (midnight, 0.5)]
    rows = [{"page": "NextSong", "ts": Decimal(ts), "length": length} for ts, length in times]
    found = sorted(tuple(row) for row in listening.peak_concurrent_plays(_log(spark, rows)).collect())
    assert found == [
        (dt.date(1970, 1, 1), 2, dt.datetime(1970, 1, 1, 23, 59, 55)),
        (dt.date(1970, 1, 2), 2, dt.datetime(1970, 1, 2)),
    ]
    assert listening.peak_concurrent_plays(_log(spark, [])).count() == 0
