import datetime as dt
import json
import os
import tempfile

from cadenza.plans import loading, quality, reports
from cadenza.sources.activity_logs import LOAD_ACTIVITY_LOGS_SQL, log_rejects_sql, read_log_files, stage_log_lines
from cadenza.sources.song_documents import LOAD_SONG_FILES_SQL, read_song_documents, song_rejects_sql, stage_song_documents
from cadenza.storage import read_source
from pyspark.sql import functions as F

from oracle import assert_same_rows, duck_rows, normalize

START = dt.datetime(2026, 5, 1, 12, 0, 0)
START_SQL = "TIMESTAMP '2026-05-01 12:00:00'"


def test_activity_log_load_matches_sql(spark, source_dir):
    staged = loading.load_activity_logs_job(spark, source_dir, starttime=START)
    assert_same_rows(staged, source_dir, LOAD_ACTIVITY_LOGS_SQL)


def test_song_load_matches_sql(spark, source_dir):
    staged = loading.load_song_files_job(spark, source_dir, starttime=START)
    assert_same_rows(staged, source_dir, LOAD_SONG_FILES_SQL)


def test_rejects_match_sql(spark, source_dir):
    rejects = loading.load_rejects_job(spark, source_dir, starttime=START)
    names, a = duck_rows(source_dir, log_rejects_sql(START_SQL))
    _, b = duck_rows(source_dir, song_rejects_sql(START_SQL))
    assert rejects.columns == names
    assert normalize([tuple(r) for r in rejects.collect()]) == normalize(a + b)


def test_every_line_is_staged_or_rejected(spark, source_dir):
    lines = read_source(spark, source_dir, "log_lines")
    loaded = stage_log_lines(lines, START)
    staged = loaded.staged.select("file_path", "line_no").withColumn("staged", F.lit(True))
    refused = loaded.rejects.select("file_path", F.col("raw_record").alias("line")).distinct().withColumn("refused", F.lit(True))
    marked = lines.join(staged, ["file_path", "line_no"], "left").join(refused, ["file_path", "line"], "left")
    counts = marked.groupBy(F.coalesce("staged", F.lit(False)).alias("s"), F.coalesce("refused", F.lit(False)).alias("r")).count()
    by = {(r.s, r.r): r["count"] for r in counts.collect()}
    assert by.get((True, True), 0) == 0 and by.get((False, False), 0) == 0
    assert by.get((True, False), 0) + by.get((False, True), 0) == lines.count()


def test_recent_load_errors_are_the_newest_ten(spark, source_dir):
    rejects = loading.load_rejects_job(spark, source_dir, starttime=START)
    top = loading.recent_load_errors(rejects).collect()
    assert len(top) == min(10, rejects.count())
    assert all(r.starttime == START for r in top)


def test_column_profile_matches_sql(spark, source_dir):
    assert_same_rows(loading.staging_column_profile_job(spark, source_dir), source_dir, loading.STAGING_COLUMN_PROFILE_SQL)


def test_load_and_build_star_counts_match_sql(spark, source_dir):
    base = tempfile.mkdtemp(prefix="cadenza-full-load-")
    first = loading.load_and_build_star_job(spark, source_dir, base)
    assert_same_rows(first, source_dir, loading.LOAD_AND_BUILD_STAR_SQL)
    again = loading.load_and_build_star_job(spark, source_dir, base)
    assert sorted(first.collect()) == sorted(again.collect())


# The records below are made up for the test: they exercise each conversion rule once.
LOADER_CASES = [
    ({"userId": "100", "ts": 1730791869250, "page": "NextSong"}, {"user_id": 100}),
    ({"userId": "", "ts": 1730791869250}, {"user_id": None}),
    ({"userId": None}, {"user_id": None}),
    ({"ts": 1730791869250}, {"user_id": None}),
    ({"registration": 1730000000123.0}, {"registration": 1730000000123}),
    ({"registration": 1.5e12}, {"registration": 1500000000000}),
    ({"ts": 1500000000000.7}, {"ts": 1500000000000}),
    ({"sessionId": "12", "itemInSession": 3}, {"session_id": 12, "item_in_session": 3}),
    ({"lastName": "Ünïcødé ", "gender": "F", "extraKey": 1}, {"last_name": "Ünïcødé ", "gender": "F"}),
]
REJECT_CASES = [
    ({"userId": "abc"}, "user_id", "bad_type"),
    ({"sessionId": 12.5}, "session_id", "bad_type"),
    ({"firstName": "x" * 21}, "first_name", "too_long"),
    ({"level": "premium-tier"}, "level", "too_long"),
]


def test_loader_cases_from_files(spark):
    root = tempfile.mkdtemp(prefix="cadenza-logs-")
    folder = os.path.join(root, "log_data", "2024", "11")
    os.makedirs(folder)
    lines = [json.dumps(rec) for rec, _ in LOADER_CASES] + ["{broken"] + [json.dumps(rec) for rec, _, _ in REJECT_CASES]
    with open(os.path.join(folder, "2024-11-05-events.json"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    read = read_log_files(spark, root)
    assert sorted(r.line_no for r in read.collect()) == list(range(1, len(lines) + 1))
    loaded = stage_log_lines(read, START)
    staged = {r.line_no: r for r in loaded.staged.collect()}
    for i, (_, expected) in enumerate(LOADER_CASES, start=1):
        for col, value in expected.items():
            assert staged[i][col] == value, (i, col)
    rejects = loaded.rejects.collect()
    assert any(r.reason == "malformed_json" and r.column_name is None for r in rejects)
    for rec, col, reason in REJECT_CASES:
        assert any(r.column_name == col and r.reason == reason for r in rejects), (col, reason)
    assert len(staged) == len(LOADER_CASES)


def test_large_log_file_is_numbered_across_blocks(spark):
    root = tempfile.mkdtemp(prefix="cadenza-biglog-")
    path = os.path.join(root, "day.json")
    n = 60_000
    with open(path, "w") as fh:
        for i in range(n):
            fh.write(json.dumps({"itemInSession": i, "page": "Home"}) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(256 * 1024))
    try:
        read = read_log_files(spark, root)
        assert read.rdd.getNumPartitions() > 1
        rows = stage_log_lines(read, START).staged.select("line_no", "item_in_session").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert all(r.line_no == r.item_in_session + 1 for r in rows)
    assert len(rows) == n


def test_song_documents_read_whole_at_any_depth(spark):
    root = tempfile.mkdtemp(prefix="cadenza-songs-")
    deep = os.path.join(root, "song_data", "A", "B", "C")
    os.makedirs(deep)
    # A record made up for the test.
    song = {"num_songs": 1, "artist_id": "ARMADEUP0000000001", "artist_latitude": None, "artist_longitude": None,
            "artist_location": "", "artist_name": "The Paper Kites of Ulm", "song_id": "SOMADEUP0000000001",
            "title": "Seven Grey Buttons", "duration": 201.53125, "year": 0}
    with open(os.path.join(deep, "TRMADEUP0000000001.json"), "w") as fh:
        fh.write(json.dumps(song, indent=2))
    reversed_song = dict(reversed(list(song.items())))
    reversed_song["song_id"] = "SOREVERSED00000001"
    with open(os.path.join(deep, "TRMADEUP0000000002.json"), "w") as fh:
        fh.write(json.dumps(reversed_song))
    big = dict(song, song_id="SOTOOBIG0000000001", duration=123456.7)
    with open(os.path.join(deep, "TRMADEUP0000000003.json"), "w") as fh:
        fh.write(json.dumps(big))
    loaded = stage_song_documents(read_song_documents(spark, root), START)
    rows = {r.song_id: r for r in loaded.staged.collect()}
    assert set(rows) == {"SOMADEUP0000000001", "SOREVERSED00000001"}
    assert rows["SOMADEUP0000000001"].artist_location == ""
    assert float(rows["SOREVERSED00000001"].duration) == 201.53125
    rejects = loaded.rejects.collect()
    assert [(r.column_name, r.reason) for r in rejects] == [("duration", "bad_type")]


# Broken and odd lines made up for the test: (line, column_name, raw_value, reason).
REFUSED_LINES = [
    ('{"userId":"1"} trailing', None, None, "malformed_json"),
    ('{"userId":"1"}] trailing', None, None, "malformed_json"),
    ('{"userId":"2"}{"userId":"3"}', None, None, "malformed_json"),
    ('{"userId":"2"},{"userId":"3"}', None, None, "malformed_json"),
    ("{'userId':'4'}", None, None, "malformed_json"),
    ('{"length":NaN}', None, None, "malformed_json"),
    ('["userId"]', None, None, "malformed_json"),
    ("7", None, None, "malformed_json"),
    ("", None, None, "malformed_json"),
    ('{"length":"12d"}', "length", "12d", "bad_type"),
    ('{"length":"NaN"}', "length", "NaN", "bad_type"),
    ('{"length":1e400}', "length", "1e400", "bad_type"),
    ('{"song":"a \\"b\\": 1", "sessionId" : 12.50, "page":"Home"}', "session_id", "12.50", "bad_type"),
    ('{"userId": {"a": [1.0]}}', "user_id", '{"a": [1.0]}', "bad_type"),
]


def test_refused_lines_keep_their_spelling(spark):
    rows = [("f", i, line) for i, (line, *_) in enumerate(REFUSED_LINES)]
    loaded = stage_log_lines(spark.createDataFrame(rows, "file_path string, line_no int, line string"), START)
    assert loaded.staged.count() == 0
    found = sorted((r.raw_record, r.column_name, r.raw_value, r.reason) for r in loaded.rejects.collect())
    assert found == sorted(REFUSED_LINES)


def test_two_loads_keep_both_rejects_and_recent_errors_break_ties(spark):
    base = tempfile.mkdtemp(prefix="cadenza-two-loads-")
    lines = spark.createDataFrame([("b", 1, "{"), ("a", 1, '{"userId":"x","ts":"y"}')], "file_path string, line_no int, line string")
    loading.load_activity_logs(lines, base, START)
    loading.load_song_files(spark.createDataFrame([("c", "{")], "file_path string, body string"), base, START + dt.timedelta(hours=1))
    newest = [(r.table_name, r.file_path, r.column_name) for r in loading.recent_load_errors(loading.read_rejects(spark, base)).collect()]
    assert newest == [("staging_songs", "c", None), ("staging_events", "a", "ts"), ("staging_events", "a", "user_id"), ("staging_events", "b", None)]


def test_folder_load_stores_a_star_that_reports_and_audits_leave_as_it_is(spark):
    # Folders, songs and plays made up for the test.
    root = tempfile.mkdtemp(prefix="cadenza-folders-")
    logs, songs = os.path.join(root, "log_data", "2024", "11"), os.path.join(root, "song_data", "A")
    os.makedirs(logs), os.makedirs(songs)
    play = {"userId": "5", "firstName": "Ida", "lastName": "Moss", "gender": "F", "level": "paid", "page": "NextSong", "sessionId": 1,
            "song": "Tin Roof", "artist": "Low Harbour", "ts": 1730791869250, "location": "X", "userAgent": "ua"}
    with open(os.path.join(logs, "day.json"), "w") as fh:
        fh.write(json.dumps(play) + "\n" + json.dumps({**play, "ts": play["ts"] + 1}) + "\n")
    with open(os.path.join(songs, "one.json"), "w") as fh:
        fh.write(json.dumps({"num_songs": 1, "artist_id": "A1", "artist_name": "Low Harbour", "song_id": "S1", "title": "Tin Roof", "duration": 10.5, "year": 0}, indent=1))
    base = tempfile.mkdtemp(prefix="cadenza-folder-star-")
    for _ in range(2):
        fact = loading.load_json_folders_job(spark, root, base)
        assert sorted(r.songplay_id for r in fact.collect()) == [0, 1]
    fact.limit(1).write.mode("append").parquet(os.path.join(base, "fact_songplays"))
    found = {(r.report, r.label): r.play_count for r in reports.report_stored_star_job(spark, base).collect()}
    assert found[("top_songs", "Tin Roof")] == 3 and found[("top_users", "5")] == 3
    assert [r.copies for r in quality.audit_primary_keys_job(spark, root, base).collect()] == [2]
    assert spark.read.parquet(os.path.join(base, "fact_songplays")).count() == 3
