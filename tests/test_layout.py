import glob
import os
import tempfile

import pyarrow.parquet as pq

from cadenza.plans import star, warehouse
from cadenza.storage import read_source
from tables import data_dir
from oracle import assert_same_rows


def _files(path):
    return sorted(glob.glob(os.path.join(path, "*.parquet")))


def test_fact_sorted_files_hold_disjoint_sorted_ranges(spark):
    d = data_dir("sf0.001")
    base = tempfile.mkdtemp(prefix="cadenza-sorted-")
    stored = warehouse.write_fact_sorted_job(spark, d, base)
    assert_same_rows(stored, d, star.FACT_SONGPLAYS_SQL)
    ranges = []
    for f in _files(os.path.join(base, "fact_songplays")):
        times = pq.read_table(f, columns=["start_time"]).column(0).to_pylist()
        assert times == sorted(times)
        ranges.append((times[0], times[-1]))
    ranges.sort()
    assert len(ranges) > 1
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_songs_bucketed_by_artist_and_sorted_by_title(spark):
    d = data_dir("sf0.001")
    base = tempfile.mkdtemp(prefix="cadenza-bucketed-")
    stored = warehouse.write_songs_bucketed_job(spark, d, base)
    assert_same_rows(stored, d, star.DIM_SONGS_SQL)
    seen = {}
    for f in _files(os.path.join(base, "dim_songs")):
        t = pq.read_table(f, columns=["artist_id", "title"]).to_pydict()
        assert t["title"] == sorted(t["title"])
        bucket = os.path.basename(f).split("_")[1].split(".")[0]
        for a in t["artist_id"]:
            assert seen.setdefault(a, bucket) == bucket
    plan = stored.groupBy("artist_id").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_staging_balanced_files_have_near_equal_rows(spark):
    d = data_dir("sf0.001")
    base = tempfile.mkdtemp(prefix="cadenza-balanced-")
    pl = read_source(spark, d, "play_log")
    stored = warehouse.write_balanced(pl, os.path.join(base, "staging_events"), rows_per_file=400, min_files=1)
    counts = [pq.ParquetFile(f).metadata.num_rows for f in _files(os.path.join(base, "staging_events"))]
    assert sum(counts) == pl.count() == stored.count()
    assert len(counts) > 1 and max(counts) - min(counts) <= 1
    assert_same_rows(stored, d, warehouse.WRITE_STAGING_BALANCED_SQL)
    spread = warehouse.write_balanced(pl, os.path.join(base, "spread"), min_files=5)
    counts = [pq.ParquetFile(f).metadata.num_rows for f in _files(os.path.join(base, "spread"))]
    assert len(counts) == 5 and max(counts) - min(counts) <= 1 and spread.count() == pl.count()


def test_balanced_files_keep_the_order_of_rows(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="cadenza-balanced-"), "rows")
    warehouse.write_balanced(spark.range(0, 1000, 1, 1), path, min_files=4)
    files = [pq.read_table(f)["id"].to_pylist() for f in _files(path)]
    assert len(files) == 4 and all(ids == sorted(ids) for ids in files)


def test_build_star_twice_gives_same_tables(spark):
    d = data_dir("sf0.001")
    base = tempfile.mkdtemp(prefix="cadenza-star-")
    first = sorted(warehouse.build_star_schema_job(spark, d, base).collect())
    tables = {n: sorted(df.collect()) for n, df in warehouse.read_star(spark, base).items()}
    second = sorted(warehouse.build_star_schema_job(spark, d, base).collect())
    assert first == second
    assert tables == {n: sorted(df.collect()) for n, df in warehouse.read_star(spark, base).items()}
    assert_same_rows(warehouse.build_star_schema_job(spark, d, base), d, warehouse.BUILD_STAR_SCHEMA_SQL)
    fact, times = tables["fact_songplays"], {r.start_time for r in tables["dim_times"]}
    assert all(r.start_time in times for r in fact)


def test_append_continues_ids(spark):
    d = data_dir("sf0.001")
    pl, sc = read_source(spark, d, "play_log"), read_source(spark, d, "song_catalog")
    base = tempfile.mkdtemp(prefix="cadenza-append-")
    half = pl.filter("log_file < 'log_data/2026/03/2026-03-20'")
    rest = pl.filter("log_file >= 'log_data/2026/03/2026-03-20'")
    n1 = warehouse.append_fact_batch(half, sc, base)
    n2 = warehouse.append_fact_batch(rest, sc, base)
    ids = sorted(r.songplay_id for r in spark.read.parquet(os.path.join(base, "fact_songplays")).collect())
    assert ids == list(range(n1 + n2))


def test_create_append_and_drop_catalog_tables(spark):
    from cadenza.plans.warehouse import append_to_table, create_tables, drop_tables

    base = tempfile.mkdtemp(prefix="cadenza-catalog-")
    names = create_tables(spark, base)
    assert len(names) == 7 and spark.table("default.dim_users").count() == 0
    users = star.dim_users_latest(read_source(spark, data_dir("sf0.001"), "play_log")).kept
    append_to_table(users.select("level", "gender", "last_name", "first_name", "user_id"), "default.dim_users")
    assert sorted(spark.table("default.dim_users").collect()) == sorted(users.collect())
    drop_tables(spark)
    assert not spark.catalog.tableExists("default.dim_users")


def test_max_errors_stops_a_load(spark):
    import pytest

    from cadenza.plans.loading import TooManyRejects, load_activity_logs

    lines = read_source(spark, data_dir("sf0.001"), "log_lines")
    with pytest.raises(TooManyRejects):
        load_activity_logs(lines, tempfile.mkdtemp(prefix="cadenza-strict-"), max_errors=0)


def test_strict_write_stops_on_rule_breakers(spark):
    import pytest

    from cadenza.plans.warehouse import RuleViolation, store_split

    pl = read_source(spark, data_dir("sf0.001"), "play_log")
    split = star.dim_users_latest(pl)
    base = tempfile.mkdtemp(prefix="cadenza-strict-star-")
    if split.quarantined.count():
        with pytest.raises(RuleViolation):
            store_split(split, base, "dim_users", strict=True)
    clean = star.Split(split.kept, split.quarantined.limit(0))
    assert store_split(clean, base, "dim_users", strict=True).count() == split.kept.count()


def test_command_line_runs_a_job(spark, capsys):
    from cadenza import cli

    out = tempfile.mkdtemp(prefix="cadenza-cli-") + "/top"
    cli.main(["top_locations", data_dir("sf0.001"), "--output", out, "--show", "3"])
    assert spark.read.parquet(out).count() == 10
    assert "play_count" in capsys.readouterr().out
    assert {"top_songs", "fact_songplays", "load_and_build_star", "listener_streaks"} <= set(cli._jobs())
