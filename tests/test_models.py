import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.plans import models
from tables import data_dir
from oracle import duck_rows


@pytest.fixture(scope="module")
def sf01():
    return data_dir("sf0.01")


def test_churn_scores_listeners_at_the_cutoff_better_than_their_span(spark):
    source = data_dir("sf0.1")
    log = spark.read.parquet(f"{source}/play_log.parquet")
    cutoff = models.churn_cutoff(log)
    scores = models.listener_churn_model(log).cache()
    _, expected = duck_rows(
        source,
        f"""SELECT user_id, coalesce(max(CAST(page = 'Cancellation Confirmation' AND ts >= {cutoff} AS INT)), 0)
        FROM play_log WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id
        HAVING min(ts) < {cutoff} AND count(*) FILTER (WHERE page = 'Cancellation Confirmation' AND ts < {cutoff}) = 0""",
    )
    assert {(r.user_id, r.label) for r in scores.collect()} == set(expected)
    assert scores.filter("churn_probability < 0 OR churn_probability > 1").count() == 0
    span = models.churn_features(log, cutoff).select("user_id", "span_days")
    by_span = scores.join(span, "user_id").withColumn("churn_probability", F.col("span_days"))
    assert models.churn_auc(scores, "test") > max(0.6, models.churn_auc(by_span, "test"))


def test_churn_features_end_and_labels_start_at_the_cutoff(spark):
    # Made-up listeners: 1 cancels after the cutoff, 2 stays, 3 cancelled before it, 4 is new after it.
    rows = [
        (1, 1000, "NextSong", 1, "paid", 10.0),
        (1, 2000, "NextSong", 1, "paid", 10.0),
        (1, 5000, "NextSong", 2, "paid", 10.0),
        (1, 6000, "Cancellation Confirmation", 2, "paid", None),
        (2, 1000, "Home", 5, "free", None),
        (3, 1000, "Home", 6, "free", None),
        (3, 2000, "Cancellation Confirmation", 6, "free", None),
        (3, 7000, "Home", 7, "free", None),
        (4, 5000, "Home", 8, "free", None),
    ]
    log = spark.createDataFrame(rows, "user_id long, ts long, page string, session_id int, level string, length double")
    log = log.selectExpr("*", "CAST(0 AS DECIMAL(15,0)) AS registration")
    found = {r.user_id: r for r in models.churn_features(log, 4000).collect()}
    assert found.keys() == {1, 2}
    assert (found[1].label, found[1].sessions, found[1].active_days) == (1.0, 1.0, 1.0)
    assert found[1].page_0 == pytest.approx(math.log(3))
    assert found[2].label == 0.0


def test_churn_cutoff_of_an_empty_log(spark):
    assert models.churn_cutoff(spark.createDataFrame([], "user_id long, ts decimal(20,0)")) == 0


def test_recommendations_are_unplayed_and_complete(spark, sf01):
    recs = models.song_recommendations_job(spark, sf01).collect()
    _, played = duck_rows(
        sf01,
        "SELECT DISTINCT p.user_id, c.song_id FROM play_log p JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name"
        " WHERE p.page = 'NextSong' AND p.user_id IS NOT NULL AND p.ts IS NOT NULL AND c.song_id IS NOT NULL",
    )
    played = set(played)
    by_user = {}
    for r in recs:
        assert (r.user_id, r.song_id) not in played
        by_user.setdefault(r.user_id, []).append(r.rank)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in by_user.values())
    _, listeners = duck_rows(
        sf01,
        "SELECT count(DISTINCT p.user_id) FROM play_log p JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name"
        " WHERE p.page = 'NextSong' AND p.user_id IS NOT NULL",
    )
    assert len(by_user) >= 0.9 * listeners[0][0]
    assert all(len(v) == 10 for v in by_user.values())


@pytest.mark.parametrize("at_once", [7, 1000])
def test_best_unplayed_songs_equal_those_among_all_scores(spark, monkeypatch, at_once):
    """Few songs are scored for everybody; whoever may like another one better is compared with all."""
    monkeypatch.setattr(models, "SCORED_SONGS", at_once)
    monkeypatch.setattr(models, "SCORED_LISTENERS", 10)
    rng = np.random.default_rng(3)
    songs, listeners = rng.integers(0, 9, (60, 3)) * rng.integers(0, 5, (60, 1)), rng.integers(0, 4, (40, 3))
    # Listener 0 has played all songs but two.
    played = [list(range(2, 60)), *[rng.choice(60, rng.integers(1, 20), replace=False).tolist() for _ in range(39)]]
    factors = lambda rows: [[float(x) for x in row] for row in rows]
    given = spark.createDataFrame(list(zip(range(40), factors(listeners), played)), "u int, features array<float>, played array<int>")
    known = spark.createDataFrame(list(zip(range(60), factors(songs))), "id int, features array<float>")
    found = {(r["u"], r["rank"]): (r["s"], r["score"]) for r in models.best_unplayed(given, known, 4).collect()}
    expected = {}
    for u, heard in enumerate(played):
        scores = sorted((-int(songs[s] @ listeners[u]), s) for s in set(range(60)) - set(heard))
        expected |= {(u, place): (s, -score) for place, (score, s) in enumerate(scores[:4], 1)}
    assert found == expected
