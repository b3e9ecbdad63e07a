import random

import pytest

from cadenza.plans import matching
from oracle import assert_same_rows


def test_suggestions_match_sql(spark, source_dir):
    found = matching.suggest_song_matches_job(spark, source_dir)
    assert_same_rows(found, source_dir, matching.SUGGEST_SONG_MATCHES_SQL)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_suggestions_for_random_edits_of_short_names(spark):
    """Made-up names of few letters, so that many are two edits apart in every possible way."""
    rng = random.Random(1)
    name = lambda: "".join(rng.choice("abé ") for _ in range(rng.randint(0, 7)))
    catalog = spark.createDataFrame([(name(), name()) for _ in range(400)], "title string, artist_name string")
    plays = spark.createDataFrame([("NextSong", 1, name(), name()) for _ in range(400)], "page string, user_id long, song string, artist string")
    found = {(row["song"], row["artist"]): (row["distance"], row["title"], row["artist_name"]) for row in matching.suggest_song_matches(plays, catalog).collect()}

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    records = sorted({(row["title"], row["artist_name"]) for row in catalog.collect()})
    expected = {}
    for song, artist in {(row["song"], row["artist"]) for row in plays.collect()} - set(records):
        best = min((edits(song.strip(), t.strip()) + edits(artist.strip(), a.strip()), t, a) for t, a in records)
        if best[0] <= 2:
            expected[song, artist] = best
    assert found == expected and {best[0] for best in expected.values()} == {0, 1, 2}


@pytest.mark.parametrize("block", [512, 2])
def test_related_songs_match_sql(spark, source_dir, block, monkeypatch):
    monkeypatch.setattr(matching, "BLOCK_SONGS", block)
    assert_same_rows(matching.related_songs_job(spark, source_dir), source_dir, matching.RELATED_SONGS_SQL)


def test_related_songs_deals_pairs_over_as_many_tasks_as_they_need(spark, monkeypatch):
    """Three sessions of 40 songs have 2340 pairs; no task gets many more than its share."""
    monkeypatch.setattr(matching, "TASK_PAIRS", 100)
    held = spark.range(120).selectExpr("id div 40 AS user_id", "1 AS session_id", "id % 40 AS id")
    shared = matching._shared_sessions(held, ["user_id", "session_id"], 3)
    assert shared.rdd.getNumPartitions() == 24
    assert {(r["one"], r["two"], r["shared_sessions"]) for r in shared.collect()} == {(a, b, 3) for b in range(40) for a in range(b)}
