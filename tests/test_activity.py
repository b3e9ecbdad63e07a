import duckdb
import pytest

from cadenza.operators.sketches import heavy_hitters
from cadenza.plans import activity
from cadenza.storage import read_source
from oracle import assert_same_rows, duck_rows

JOBS = [
    (activity.daily_activity_job, activity.DAILY_ACTIVITY_SQL),
    (activity.listening_time_per_user_day_job, activity.LISTENING_TIME_PER_USER_DAY_SQL),
    (activity.location_paid_share_job, activity.LOCATION_PAID_SHARE_SQL),
    (activity.weekly_active_listeners_job, activity.WEEKLY_ACTIVE_LISTENERS_SQL),
    (activity.retention_cohorts_job, activity.RETENTION_COHORTS_SQL),
    (activity.session_summary_job, activity.SESSION_SUMMARY_SQL),
    (activity.sessionize_by_gap_job, activity.SESSIONIZE_BY_GAP_SQL),
    (activity.user_level_history_job, activity.USER_LEVEL_HISTORY_SQL),
    (activity.upgrades_job, activity.UPGRADES_SQL),
    (activity.cancellations_job, activity.CANCELLATIONS_SQL),
    (activity.listener_streaks_job, activity.LISTENER_STREAKS_SQL),
    (activity.skip_rate_by_song_job, activity.SKIP_RATE_BY_SONG_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_activity_job_matches_sql(spark, source_dir, job, sql):
    assert_same_rows(job(spark, source_dir), source_dir, sql)


def test_runs_do_not_depend_on_bucket_width(spark, source_dir):
    pl = read_source(spark, source_dir, "play_log")
    base = sorted(activity.sessionize_by_gap(pl).collect())
    for width in (60_000, 86_400_000 * 7):
        assert sorted(activity.sessionize_by_gap(pl, bucket_ms=width).collect()) == base


def test_level_periods_alternate(spark, source_dir):
    rows = activity.user_level_history_job(spark, source_dir).orderBy("user_id", "valid_from").collect()
    for a, b in zip(rows, rows[1:]):
        if a.user_id == b.user_id:
            assert a.level != b.level
            assert a.valid_to == b.valid_from


def test_approx_top_songs_bounds(spark, source_dir):
    got = {(r.song, r.artist): r.est_plays for r in activity.approx_top_songs_job(spark, source_dir).collect()}
    _, exact = duck_rows(
        source_dir,
        "SELECT song, artist, count(*) FROM play_log WHERE page = 'NextSong' AND song IS NOT NULL GROUP BY ALL",
    )
    n = sum(c for _, _, c in exact)
    for song, artist, c in exact:
        if c >= 0.01 * n:
            assert (song, artist) in got
        if c < 0.005 * n:
            assert (song, artist) not in got
        if (song, artist) in got:
            assert abs(got[(song, artist)] - c) <= 0.001 * n


def test_approx_top_songs_with_few_counters(spark, source_dir):
    pl = read_source(spark, source_dir, "play_log")
    est = heavy_hitters(pl.filter("page = 'NextSong'"), ["song", "artist"], 50).collect()
    _, exact = duck_rows(source_dir, "SELECT song, artist, count(*) FROM play_log WHERE page = 'NextSong' GROUP BY ALL")
    truth = {(s, a): c for s, a, c in exact}
    n = sum(truth.values())
    for r in est:
        t = truth[(r.song, r.artist)]
        assert t - n / 51 <= r.estimate <= t


def _ranks_ok(values, q, got, slack):
    values = sorted(values)
    lo = sum(1 for v in values if v < got)
    hi = sum(1 for v in values if v <= got)
    target = q * len(values)
    return got in values and lo - slack <= target <= hi + slack


def test_approx_length_quantiles_rank_error(spark, source_dir):
    con = duckdb.connect()
    rows = activity.approx_length_quantiles_job(spark, source_dir).collect()
    pl = read_source(spark, source_dir, "play_log").filter("page = 'NextSong' AND length IS NOT NULL")
    for r in rows:
        vals = [x.length for x in pl.filter(pl.level.eqNullSafe(r.level)).select("length").collect()]
        assert r.plays == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _ranks_ok(vals, q, got, 0.01 * len(vals) + 1)
    con.close()


def test_approx_session_quantiles_rank_error(spark, source_dir):
    _, sessions = duck_rows(
        source_dir,
        "SELECT CAST(make_timestamp(min(CAST(ts AS BIGINT)) * 1000) AS DATE), (max(CAST(ts AS BIGINT)) - min(CAST(ts AS BIGINT))) / 1000.0"
        " FROM play_log WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id, session_id",
    )
    by_day = {}
    for d, dur in sessions:
        by_day.setdefault(d, []).append(dur)
    rows = activity.approx_session_duration_quantiles_job(spark, source_dir).collect()
    assert {r.session_date for r in rows} == set(by_day)
    for r in rows:
        vals = by_day[r.session_date]
        assert r.sessions == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            assert _ranks_ok(vals, q, got, 0.01 * len(vals) + 1)


def test_approx_distinct_listeners_error(spark, source_dir):
    _, exact = duck_rows(
        source_dir,
        "SELECT location, CAST(make_timestamp(CAST(ts AS BIGINT) * 1000) AS DATE), count(DISTINCT user_id) FROM play_log"
        " WHERE page = 'NextSong' AND user_id IS NOT NULL AND ts IS NOT NULL AND location IS NOT NULL GROUP BY 1, 2",
    )
    truth = {(l, d): c for l, d, c in exact}
    got = {(r.location, r.activity_date): r.listeners_estimate for r in activity.approx_distinct_listeners_job(spark, source_dir).collect()}
    assert set(got) == set(truth)
    for k, c in truth.items():
        assert abs(got[k] - c) <= (2 if c < 40 else 0.05 * c)
