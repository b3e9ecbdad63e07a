"""Streaming jobs on small made-up inputs, run twice to model a stop and a restart."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from cadenza.schemas import SOURCE_SCHEMAS
from cadenza.sources.activity_logs import read_log_files, stage_log_lines
from cadenza.streaming import late_songs, logs, plays, sessions

HOUR = 3_600_000
DAY = 24 * HOUR
T0 = 1_772_409_600_000  # 2026-03-02 00:00:00 UTC


def _write_lines(root, rel, records):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        for r in records:
            fh.write((r if isinstance(r, str) else json.dumps(r)) + "\n")


def test_incremental_text_load_resumes_without_duplicates(spark):
    base = tempfile.mkdtemp(prefix="cadenza-stream-logs-")
    landing, out, ckpt = (os.path.join(base, x) for x in ("landing", "out", "ckpt"))
    # Made-up log records, one malformed line among them.
    _write_lines(landing, "log_data/2026/03/2026-03-02-events-00.json", [{"userId": "7", "ts": T0, "page": "Home"}, "{broken"])
    _write_lines(landing, "log_data/2026/03/2026-03-02-events-01.json", [{"userId": "8", "ts": T0 + 1, "page": "NextSong"}])
    logs.run_incremental_log_load(spark, landing, out, ckpt, text_files=True)
    _write_lines(landing, "log_data/2026/03/2026-03-03-events-00.json", [{"userId": "9", "ts": T0 + DAY, "page": "Home"}] * 2)
    logs.run_incremental_log_load(spark, landing, out, ckpt, text_files=True)
    logs.run_incremental_log_load(spark, landing, out, ckpt, text_files=True)
    got = sorted((r.file_path, r.line_no, r.user_id) for r in logs.read_staged_events(spark, out).collect())
    batch = stage_log_lines(read_log_files(spark, landing, relative=True)).staged
    assert got == sorted((r.file_path, r.line_no, r.user_id) for r in batch.collect())
    assert len(got) == 4
    rejects = spark.read.parquet(os.path.join(out, "rejects")).collect()
    assert [(r.file_path, r.reason) for r in rejects] == [("log_data/2026/03/2026-03-02-events-00.json", "malformed_json")]


def _play_rows(spark, rows):
    schema = SOURCE_SCHEMAS["play_log"]
    full = [
        {**{f.name: None for f in schema.fields}, "page": "NextSong", "auth": "Logged In", "item_in_session": 0,
         "method": "PUT", "status": 200, "session_id": 1, **r}
        for r in rows
    ]
    df = spark.createDataFrame(full, "user_id long, ts long, level string, log_file string, first_name string, last_name string,"
                               " gender string, page string, auth string, item_in_session int, method string, status int,"
                               " session_id int, song string, artist string")
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _land(df, landing, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, name))


def test_hourly_plays_count_late_records_after_restart(spark):
    base = tempfile.mkdtemp(prefix="cadenza-stream-hourly-")
    landing, out, ckpt = (os.path.join(base, x) for x in ("landing", "out", "ckpt"))
    day1 = [{"ts": T0 + 10, "level": "paid", "log_file": "log_data/2026/03/2026-03-02-events-00.json"},
            {"ts": T0 + 20, "level": "free", "log_file": "log_data/2026/03/2026-03-02-events-00.json"}]
    _land(_play_rows(spark, day1), landing, "a")
    plays.run_hourly_plays(spark, landing, out, ckpt)
    # Three days later: new plays, plus one play of the first hour arriving late.
    later = [{"ts": T0 + 3 * DAY + 5, "level": "free", "log_file": "log_data/2026/03/2026-03-05-events-00.json"},
             {"ts": T0 + 30, "level": "paid", "log_file": "log_data/2026/03/2026-03-05-events-00.json"}]
    _land(_play_rows(spark, later), landing, "b")
    plays.run_hourly_plays(spark, landing, out, ckpt)
    rows = {r.window_start.isoformat(): (r.plays, r.paid_plays) for r in plays.read_hourly_plays(spark, out).collect()}
    assert rows == {"2026-03-02T00:00:00": (3, 2), "2026-03-05T00:00:00": (1, 0)}


def test_stream_dedupe_drops_copies_across_batches(spark):
    base = tempfile.mkdtemp(prefix="cadenza-stream-dedupe-")
    landing, out, ckpt = (os.path.join(base, x) for x in ("landing", "out", "ckpt"))
    rec = {"user_id": 1, "ts": T0, "level": "free", "log_file": "log_data/2026/03/2026-03-02-events-00.json"}
    other_file = {**rec, "log_file": "log_data/2026/03/2026-03-02-events-01.json"}
    _land(_play_rows(spark, [rec, rec]), landing, "a")
    plays.run_dedupe_stream(spark, landing, out, ckpt)
    _land(_play_rows(spark, [rec, other_file]), landing, "b")
    plays.run_dedupe_stream(spark, landing, out, ckpt)
    got = sorted(r.log_file for r in plays.read_deduplicated(spark, out).collect())
    assert got == [rec["log_file"], other_file["log_file"]]


def test_unseen_records_without_a_copy_are_not_shuffled(spark):
    record = lambda user: {"user_id": user, "ts": T0, "level": "free", "log_file": _log_file(2)}
    batch, stored = _play_rows(spark, [record(1), record(2), record(2), record(3)]), _play_rows(spark, [record(3), record(4)])
    found = plays.unseen_records(batch, stored)
    assert sorted(r.user_id for r in found.collect()) == [1, 2]
    # Records without a copy go past the only shuffle of whole records, that of possible copies.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 1 and "LeftAnti" in plan and "LeftSemi" in plan


def test_stream_dedupe_keeps_files_that_arrive_late(spark):
    base = tempfile.mkdtemp(prefix="cadenza-stream-late-")
    landing, out, ckpt = (os.path.join(base, x) for x in ("landing", "out", "ckpt"))
    # Made-up records: the oldest file lands last, then lands again.
    days = ["2026-03-04", "2026-03-10", "2026-03-03", "2026-03-03"]
    for i, day in enumerate(days):
        rows = [{"user_id": u, "ts": T0 + u, "level": "free", "log_file": f"log_data/2026/03/{day}-events-00.json"} for u in (1, 2)]
        _land(_play_rows(spark, rows), landing, str(i))
        plays.run_dedupe_stream(spark, landing, out, ckpt)
    got = sorted((r.log_file[17:27], r.user_id) for r in plays.read_deduplicated(spark, out).collect())
    assert got == [(day, u) for day in sorted(set(days)) for u in (1, 2)]


def test_user_upsert_keeps_newest_play_when_older_arrives_later(spark):
    base = tempfile.mkdtemp(prefix="cadenza-stream-users-")
    landing, out, ckpt = (os.path.join(base, x) for x in ("landing", "out", "ckpt"))
    new = {"user_id": 5, "ts": T0 + DAY, "level": "paid", "first_name": "New", "last_name": "Name", "gender": "F",
           "log_file": "log_data/2026/03/2026-03-03-events-00.json"}
    old = {**new, "ts": T0, "level": "free", "first_name": "Old", "log_file": "log_data/2026/03/2026-03-04-events-00.json"}
    long_name = {**new, "user_id": 6, "first_name": "x" * 30}
    _land(_play_rows(spark, [new, long_name]), landing, "a")
    plays.run_user_upsert(spark, landing, out, ckpt, quarantine_dir=out + "-q")
    _land(_play_rows(spark, [old]), landing, "b")
    plays.run_user_upsert(spark, landing, out, ckpt, quarantine_dir=out + "-q")
    split = plays.users_from_state(plays.current_users(spark, out))
    assert [(r.user_id, r.first_name, r.level) for r in split.kept.collect()] == [(5, "New", "paid")]
    assert [r.user_id for r in split.quarantined.collect()] == [6]


def test_interrupted_user_merge_leaves_the_table_before_it(spark):
    base = tempfile.mkdtemp(prefix="cadenza-stream-versions-")
    landing, out, ckpt = (os.path.join(base, x) for x in ("landing", "out", "ckpt"))
    first = [{"user_id": u, "ts": T0 + u, "level": "free", "first_name": "A", "last_name": "B", "gender": "M",
              "log_file": "log_data/2026/03/2026-03-02-events-00.json"} for u in range(1, 6)]
    _land(_play_rows(spark, first), landing, "a")
    plays.run_user_upsert(spark, landing, out, ckpt)
    # A made-up leftover of a merge that was stopped: files without the mark of a complete write.
    os.makedirs(os.path.join(out, "version=1"))
    assert sorted(r.level for r in plays.current_users(spark, out).collect()) == ["free"] * 5
    second = [{**r, "ts": r["ts"] + DAY, "level": "paid", "log_file": "log_data/2026/03/2026-03-03-events-00.json"} for r in first[:2]]
    _land(_play_rows(spark, second), landing, "b")
    plays.run_user_upsert(spark, landing, out, ckpt)
    assert sorted((r.user_id, r.level) for r in plays.current_users(spark, out).collect()) == [(1, "paid"), (2, "paid"), (3, "free"), (4, "free"), (5, "free")]


def _land(df, folder, number):
    df.coalesce(1).write.parquet(os.path.join(folder, str(number)))


def test_user_versions_hold_what_batches_bring_and_all_users_at_times(spark, monkeypatch):
    monkeypatch.setattr(plays, "MERGE_EVERY", 3)
    base = tempfile.mkdtemp(prefix="cadenza-stream-parts-")
    landing, out, ckpt = (os.path.join(base, x) for x in ("landing", "out", "ckpt"))
    for number, users in enumerate([(1, 2), (2, 3), (4,), (1,), (5,)]):
        _land(_play_rows(spark, [{"user_id": u, "ts": T0 + number, "level": "free", "log_file": _log_file(2 + number)} for u in users]), landing, number)
        plays.run_user_upsert(spark, landing, out, ckpt)
    assert [spark.read.parquet(f"{out}/version={n}").count() for n in range(5)] == [2, 2, 1, 4, 1]
    assert sorted((r.user_id, r.ts - T0) for r in plays.current_users(spark, out).collect()) == [(1, 3), (2, 1), (3, 1), (4, 2), (5, 4)]


def _log_file(day):
    return f"log_data/2026/03/2026-03-{day:02d}-events-00.json"


def test_sessions_merge_late_records_and_survive_restarts(spark):
    base = tempfile.mkdtemp(prefix="cadenza-stream-sessions-")
    landing, out, ckpt = (os.path.join(base, x) for x in ("landing", "out", "ckpt"))
    gap = sessions.GAP_MS
    # Made-up records: one arrives three days late and joins two sessions; another listener pauses for exactly the gap, then longer.
    first = [{"user_id": 1, "ts": T0}, {"user_id": 1, "ts": T0 + 2 * gap, "page": "Home"}, {"user_id": 2, "ts": T0}, {"user_id": 2, "ts": T0 + gap}, {"user_id": 2, "ts": T0 + 2 * gap + 1}]
    later = [{"user_id": 1, "ts": T0 + gap}, {"user_id": 3, "ts": T0 + 3 * DAY + 23 * HOUR}, {"user_id": 3, "ts": T0 + 3 * DAY + 23 * HOUR}, {"user_id": None, "ts": T0}, {"user_id": 4, "ts": None}]
    for number, (day, rows) in enumerate([(2, first), (5, later), (12, [{"user_id": 5, "ts": T0 + 10 * DAY}])]):
        _land(_play_rows(spark, [{"log_file": _log_file(day), **row} for row in rows]), landing, number)
        sessions.run_sessions(spark, landing, out, ckpt)
        sessions.run_sessions(spark, landing, out, ckpt)
    found = sessions.read_sessions(spark, out, ckpt).select("user_id", F.unix_millis(F.col("session_start").cast("timestamp")), F.unix_millis(F.col("session_end").cast("timestamp")), "actions", "plays")
    late = T0 + 3 * DAY + 23 * HOUR
    assert sorted(map(tuple, found.collect())) == [
        (1, T0, T0 + 2 * gap, 3, 2), (2, T0, T0 + gap, 2, 2), (2, T0 + 2 * gap + 1, T0 + 2 * gap + 1, 1, 1), (3, late, late, 2, 2), (5, T0 + 10 * DAY, T0 + 10 * DAY, 1, 1),
    ]
    # Complete sessions have left the state.
    assert spark.read.format("statestore").load(ckpt).count() == 1


def test_songs_delivered_after_their_plays(spark):
    base = tempfile.mkdtemp(prefix="cadenza-stream-songs-")
    landing, songs, out, ckpt = (os.path.join(base, x) for x in ("landing", "songs", "out", "ckpt"))
    catalog = SOURCE_SCHEMAS["song_catalog"]

    def deliver(number, day, *titles):
        """Made-up songs by one artist, delivered in March."""
        named = {"title": F.col("title"), "artist_name": F.lit("band"), "song_id": F.concat(F.lit("S-"), "title"), "artist_id": F.lit("A")}
        rows = spark.createDataFrame([(title,) for title in titles], "title string")
        columns = [named.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in catalog.fields]
        _land(rows.select(*columns, F.to_date(F.lit(f"2026-03-{day:02d}")).alias("delivered_on")), songs, number)

    def play(number, day, *titles):
        _land(_play_rows(spark, [{"log_file": _log_file(day), "user_id": 1, "ts": T0 + day, "song": title, "artist": "band"} for title in titles]), landing, number)

    def run():
        late_songs.run_late_songs(spark, landing, songs, out, ckpt, wait_days=7)

    def outcome(**options):
        return sorted((row["song"] or "", row["song_id"], row["status"]) for row in late_songs.read_late_songs(spark, out, ckpt, **options).collect())

    deliver(0, 1, "known", "known")
    play(0, 2, "known", "soon", "never", None)
    run()
    known = [("known", "S-known", "matched")] * 2
    assert outcome() == [("", None, "waiting"), *known, ("never", None, "waiting"), ("soon", None, "waiting")]
    deliver(1, 9, "soon")
    play(1, 9, "known")
    run()
    play(2, 20, "unheard of")
    run()
    run()
    matched = [("", None, "expired"), *known, *known, ("never", None, "expired"), ("soon", "S-soon", "matched")]
    assert outcome() == [*matched, ("unheard of", None, "waiting")]
    assert outcome(ended=True) == [*matched, ("unheard of", None, "expired")]


def test_lagging_songs_and_plays_are_kept_once(spark):
    base = tempfile.mkdtemp(prefix="cadenza-stream-lagging-")
    landing, songs, out, ckpt = (os.path.join(base, x) for x in ("landing", "songs", "out", "ckpt"))
    fields = SOURCE_SCHEMAS["song_catalog"].fields

    def run(number, delivered, title, *plays):
        """A made-up song and made-up plays, each with its day in March."""
        named = {"title": title, "artist_name": "band", "song_id": f"S-{title}", "artist_id": "A"}
        columns = [F.lit(named.get(f.name)).cast(f.dataType).alias(f.name) for f in fields]
        _land(spark.range(1).select(*columns, F.to_date(F.lit(f"2026-03-{delivered:02d}")).alias("delivered_on")), songs, number)
        _land(_play_rows(spark, [{"log_file": _log_file(day), "user_id": 1, "ts": T0, "song": song, "artist": "band"} for day, song in plays]), landing, number)
        late_songs.run_late_songs(spark, landing, songs, out, ckpt, wait_days=7)

    run(0, 2, "first", (20, "first"), (20, "second"))
    # Both arrive more than a week behind what was processed before.
    run(1, 12, "second", (4, "unknown"), (4, "first"), (21, "second"))
    found = [(row["song"], row["song_id"], row["status"]) for row in late_songs.read_late_songs(spark, out, ckpt).collect()]
    assert sorted(found, key=str) == [("first", "S-first", "matched")] * 2 + [("second", "S-second", "matched")] * 2 + [("unknown", None, "expired")]
    # Seven arrivals are kept as seven rows.
    assert spark.read.parquet(os.path.join(ckpt, "kept")).count() == 7
