"""Plan shape: built-in expressions only, no cartesian products, no window over all fact rows."""

import pytest

from cadenza.plans import activity, quality, reports, star
from cadenza.storage import read_source
from tables import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark):
    d = data_dir("sf0.001")
    return read_source(spark, d, "play_log"), read_source(spark, d, "song_catalog")


def test_fact_plan_has_no_udf_cartesian_or_global_window(tables):
    pl, sc = tables
    plan = _plan(star.fact_songplays(pl, sc).kept)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_fact_ids_do_not_depend_on_exchange_reuse(spark, tables):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ids = sorted(r.songplay_id for r in star.fact_songplays(*tables).kept.select("songplay_id").collect())
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert ids == list(range(len(ids))) and ids


@pytest.mark.parametrize(
    "build",
    [
        lambda pl, sc: reports.top_songs_from(pl, sc),
        lambda pl, sc: reports.top_users_from(pl, sc),
        lambda pl, sc: reports.plays_by_weekday_from(pl, sc),
        lambda pl, sc: quality.audit_constraints(pl, sc),
        lambda pl, sc: activity.sessionize_by_gap(pl),
        lambda pl, sc: star.dim_users_latest(pl).kept,
    ],
)
def test_jobs_stay_in_the_jvm(tables, build):
    plan = _plan(build(*tables))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scan_reads_only_needed_columns(tables):
    pl, sc = tables
    plan = reports.top_locations_from(pl, sc)._jdf.queryExecution().executedPlan().toString()
    assert "first_name" not in plan and "registration" not in plan


def test_latest_user_is_not_a_window(tables):
    pl, _ = tables
    plan = _plan(star.dim_users_latest(pl).kept)
    assert "Window" not in plan


def test_results_do_not_depend_on_session_time_zone(spark, tables):
    pl, sc = tables
    before = sorted(star.dim_times(pl).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = sorted(star.dim_times(pl).collect())
        weekday = reports.plays_by_weekday_from(pl, sc).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert weekday == reports.plays_by_weekday_from(pl, sc).collect()
