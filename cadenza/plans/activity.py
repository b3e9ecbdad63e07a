"""Listening-behaviour analytics over the staged activity records.

These jobs read ``play_log`` alone.  Times are 1970-01-01 00:00:00 plus the
epoch milliseconds, without zone.  Per-listener sequences (sessions by
inactivity gap, level periods) use the bucketed run numbering of
``cadenza.operators.runs`` so that no task holds one listener's whole
history; everything else is a grouped aggregation with map-side combine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.time import epoch_ms_to_timestamp, iso_week, iso_year, week_monday
from cadenza.operators.runs import HOUR_MS, number_runs
from cadenza.operators.sketches import frequent_items
from cadenza.schemas import CANCELLATION_CONFIRMATION, NEXT_SONG
from cadenza.storage import read_source

SESSION_GAP_MS = 1_800_000


def _play_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "play_log")


def _is_play() -> Column:
    return F.col("page") == NEXT_SONG


def _time() -> Column:
    return epoch_ms_to_timestamp("ts")


def _known(df: DataFrame) -> DataFrame:
    """Rows with a listener and a time."""
    return df.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())


def _known_plays(df: DataFrame) -> DataFrame:
    return _known(df).filter(_is_play())


def daily_activity(play_log: DataFrame) -> DataFrame:
    """Per day: actions, song plays, distinct listeners and paid plays."""
    rows = play_log.filter(F.col("ts").isNotNull())
    return rows.groupBy(F.to_date(_time()).alias("activity_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(_is_play()).alias("plays"),
        F.countDistinct("user_id").alias("listeners"),
        F.count_if(_is_play() & (F.col("level") == "paid")).alias("paid_plays"),
    )


def daily_activity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_activity(_play_log(spark, source_dir))


def listening_time_per_user_day(play_log: DataFrame) -> DataFrame:
    """Per listener and day: plays, seconds listened and distinct (song, artist) pairs."""
    return _known_plays(play_log).groupBy("user_id", F.to_date(_time()).alias("play_date")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.coalesce(F.sum("length"), F.lit(0.0)).alias("listened_seconds"),
        F.countDistinct("song", "artist").alias("distinct_songs"),
    )


def listening_time_per_user_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return listening_time_per_user_day(_play_log(spark, source_dir))


def location_paid_share(play_log: DataFrame) -> DataFrame:
    """Per listener location: listeners, listeners ever on the paid level there, and the share."""
    rows = play_log.filter(F.col("user_id").isNotNull() & F.col("location").isNotNull())
    listeners = rows.groupBy("location", "user_id").agg(F.bool_or(F.col("level") == "paid").alias("paid"))
    per = listeners.groupBy("location").agg(F.count(F.lit(1)).alias("listeners"), F.count_if("paid").alias("paid_listeners"))
    return per.withColumn("paid_share", F.col("paid_listeners") / F.col("listeners"))


def location_paid_share_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return location_paid_share(_play_log(spark, source_dir))


def weekly_active_listeners(play_log: DataFrame) -> DataFrame:
    """Distinct listeners with a play in each ISO week, in total and on the paid level."""
    plays = _known_plays(play_log).withColumn("_t", _time())
    listeners = plays.groupBy(iso_year("_t").alias("iso_year"), iso_week("_t").alias("iso_week"), "user_id").agg(
        F.bool_or(F.col("level") == "paid").alias("paid")
    )
    return listeners.groupBy("iso_year", "iso_week").agg(
        F.count(F.lit(1)).alias("active_listeners"), F.count_if("paid").alias("paid_listeners")
    )


def weekly_active_listeners_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return weekly_active_listeners(_play_log(spark, source_dir))


def retention_cohorts(play_log: DataFrame) -> DataFrame:
    """Distinct listeners per (sign-up week, activity week), with the weeks between them."""
    plays = _known_plays(play_log)
    cohorts = (
        plays.filter(F.col("registration").isNotNull())
        .groupBy("user_id")
        .agg(F.min("registration").alias("_reg"))
        .select("user_id", week_monday(epoch_ms_to_timestamp("_reg")).alias("cohort_week"))
    )
    weeks = plays.select("user_id", week_monday(_time()).alias("activity_week")).distinct()
    j = weeks.join(cohorts, "user_id")
    out = j.groupBy("cohort_week", "activity_week").agg(F.count(F.lit(1)).alias("listeners"))
    return out.select(
        "cohort_week",
        "activity_week",
        (F.datediff("activity_week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        "listeners",
    )


def retention_cohorts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention_cohorts(_play_log(spark, source_dir))


def session_summary(play_log: DataFrame) -> DataFrame:
    """Per logged session: span, actions, plays, distinct songs and seconds listened."""
    rows = _known(play_log)
    play = _is_play()
    return rows.groupBy("user_id", "session_id").agg(
        epoch_ms_to_timestamp(F.min("ts")).alias("session_start"),
        epoch_ms_to_timestamp(F.max("ts")).alias("session_end"),
        F.count(F.lit(1)).alias("actions"),
        F.count_if(play).alias("plays"),
        F.countDistinct(F.when(play, F.col("song")), F.when(play, F.col("artist"))).alias("distinct_songs"),
        F.coalesce(F.sum(F.when(play, F.col("length"))), F.lit(0.0)).alias("listened_seconds"),
    )


def session_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return session_summary(_play_log(spark, source_dir))


def sessionize_by_gap(play_log: DataFrame, gap_ms: int = SESSION_GAP_MS, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Sessions derived from inactivity gaps longer than ``gap_ms``, compared with logged sessions."""
    rows = _known(play_log).select("user_id", F.col("ts").cast("long").alias("ms"), "session_id")
    points = rows.groupBy("user_id", "ms").agg(
        F.count(F.lit(1)).alias("_n"), F.collect_set("session_id").alias("_sids")
    )
    runs = number_runs(
        points,
        "user_id",
        "ms",
        ["ms"],
        lambda prev, cur: cur["ms"] - prev["ms"] > gap_ms,
        run_col="derived_session",
        bucket_ms=bucket_ms,
    )
    ids = runs.select("user_id", "derived_session", F.explode("_sids").alias("_sid"))
    spans = runs.groupBy("user_id", "derived_session").agg(
        F.min("ms").alias("_first"), F.max("ms").alias("_last"), F.sum("_n").alias("actions")
    )
    logged = ids.groupBy("user_id", "derived_session").agg(F.countDistinct("_sid").alias("logged_sessions"))
    return spans.join(logged, ["user_id", "derived_session"]).select(
        "user_id",
        "derived_session",
        epoch_ms_to_timestamp("_first").alias("session_start"),
        epoch_ms_to_timestamp("_last").alias("session_end"),
        "actions",
        "logged_sessions",
    )


def sessionize_by_gap_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sessionize_by_gap(_play_log(spark, source_dir))


def level_periods(play_log: DataFrame) -> DataFrame:
    """Maximal runs of one level per listener, ordered by ts then level: (user_id, period, level,
    first ms, rows)."""
    rows = _known(play_log).select("user_id", F.col("ts").cast("long").alias("ms"), "level")
    points = rows.groupBy("user_id", "ms", "level").agg(F.count(F.lit(1)).alias("_n"))
    runs = number_runs(
        points,
        "user_id",
        "ms",
        ["ms", "level"],
        lambda prev, cur: ~prev["level"].eqNullSafe(cur["level"]),
        run_col="period",
    )
    return runs.groupBy("user_id", "period").agg(
        F.first("level").alias("level"), F.min("ms").alias("_from"), F.sum("_n").alias("events")
    )


def user_level_history(play_log: DataFrame) -> DataFrame:
    """One row per free or paid period of each listener, with its validity interval."""
    periods = level_periods(play_log)
    nxt = periods.select("user_id", (F.col("period") - 1).alias("period"), F.col("_from").alias("_to"))
    return periods.join(nxt, ["user_id", "period"], "left").select(
        "user_id",
        "level",
        epoch_ms_to_timestamp("_from").alias("valid_from"),
        epoch_ms_to_timestamp("_to").alias("valid_to"),
        "events",
    )


def user_level_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return user_level_history(_play_log(spark, source_dir))


def upgrades(play_log: DataFrame) -> DataFrame:
    """Listeners who moved from a free to a directly following paid period: when they first did,
    how often, and how many free plays came before the first upgrade."""
    periods = level_periods(play_log)
    prev = periods.select("user_id", (F.col("period") + 1).alias("period"), F.col("level").alias("_prev_level"))
    ups = periods.join(prev, ["user_id", "period"]).filter((F.col("level") == "paid") & (F.col("_prev_level") == "free"))
    per_user = ups.groupBy("user_id").agg(F.min("_from").alias("_first"), F.count(F.lit(1)).alias("upgrades"))
    free_plays = (
        _known_plays(play_log)
        .filter(F.col("level") == "free")
        .groupBy("user_id", F.col("ts").cast("long").alias("ms"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    before = (
        free_plays.join(per_user.select("user_id", "_first"), "user_id")
        .filter(F.col("ms") < F.col("_first"))
        .groupBy("user_id")
        .agg(F.sum("_n").alias("_before"))
    )
    return per_user.join(before, "user_id", "left").select(
        "user_id",
        epoch_ms_to_timestamp("_first").alias("first_upgrade_at"),
        "upgrades",
        F.coalesce(F.col("_before"), F.lit(0)).alias("free_plays_before"),
    )


def upgrades_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return upgrades(_play_log(spark, source_dir))


def cancellations(play_log: DataFrame) -> DataFrame:
    """Listeners who confirmed a cancellation: when first, their level then, and earlier plays."""
    rows = _known(play_log)
    first = (
        rows.filter(F.col("page") == CANCELLATION_CONFIRMATION)
        .groupBy("user_id")
        .agg(F.min(F.struct(F.col("ts").cast("long").alias("ms"), F.col("level"))).alias("_c"))
        .select("user_id", F.col("_c.ms").alias("_at"), F.col("_c.level").alias("level_at_cancel"))
    )
    plays = rows.filter(_is_play()).groupBy("user_id", F.col("ts").cast("long").alias("ms")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    before = (
        plays.join(first.select("user_id", "_at"), "user_id")
        .filter(F.col("ms") < F.col("_at"))
        .groupBy("user_id")
        .agg(F.sum("_n").alias("_before"))
    )
    return first.join(before, "user_id", "left").select(
        "user_id",
        epoch_ms_to_timestamp("_at").alias("cancelled_at"),
        "level_at_cancel",
        F.coalesce(F.col("_before"), F.lit(0)).alias("plays_before"),
    )


def cancellations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cancellations(_play_log(spark, source_dir))


def listener_streaks(play_log: DataFrame, bucket_days: int = 31) -> DataFrame:
    """Per listener: active days (days with a play), number of streaks of consecutive active days,
    the longest streak (days, and the first day of the earliest longest one) and the last active day."""
    days = _known_plays(play_log).select(
        "user_id", F.datediff(F.to_date(_time()), F.lit("1970-01-01").cast("date")).alias("day")
    ).distinct()
    runs = number_runs(
        days, "user_id", "day", ["day"], lambda prev, cur: cur["day"] - prev["day"] > 1, run_col="streak", bucket_ms=bucket_days
    )
    streaks = runs.groupBy("user_id", "streak").agg(F.min("day").alias("_first"), F.count(F.lit(1)).alias("_days"))
    per_user = streaks.groupBy("user_id").agg(
        F.sum("_days").alias("active_days"),
        F.count(F.lit(1)).alias("streaks"),
        F.max(F.struct(F.col("_days"), (-F.col("_first")).alias("_neg_first"))).alias("_best"),
        F.max(F.expr("_first + _days - 1")).alias("_last"),
    )
    epoch = F.lit("1970-01-01").cast("date")
    return per_user.select(
        "user_id",
        "active_days",
        "streaks",
        F.col("_best._days").alias("longest_streak"),
        F.date_add(epoch, (-F.col("_best._neg_first")).cast("int")).alias("longest_streak_start"),
        F.date_add(epoch, F.col("_last").cast("int")).alias("last_active"),
    )


def listener_streaks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return listener_streaks(_play_log(spark, source_dir))


SKIP_WITHIN_MS = 30_000


def skip_rate_by_song(play_log: DataFrame, within_ms: int = SKIP_WITHIN_MS) -> DataFrame:
    """Per (song, artist) of plays: plays, skips and skip_rate.  A play is skipped when the next
    action of its session (same listener and session, item_in_session one higher) is another play
    that starts less than ``within_ms`` later.

    The next action is found by an equi-join on (user_id, session_id, item_in_session), keys that
    are unique up to repeated records, so no session is ever gathered into one task."""
    plays = _known_plays(play_log).select(
        "user_id", "session_id", "item_in_session", F.col("ts").cast("long").alias("ms"), "song", "artist"
    )
    nxt = _known_plays(play_log).select(
        "user_id",
        "session_id",
        (F.col("item_in_session") - 1).alias("item_in_session"),
        F.col("ts").cast("long").alias("_next_ms"),
    )
    cond = [
        plays["user_id"] == nxt["user_id"],
        plays["session_id"] == nxt["session_id"],
        plays["item_in_session"] == nxt["item_in_session"],
        (nxt["_next_ms"] - plays["ms"]) >= 0,
        (nxt["_next_ms"] - plays["ms"]) < within_ms,
    ]
    skipped = plays.join(nxt, cond, "left_semi").withColumn("_skip", F.lit(1))
    flagged = plays.withColumn("_skip", F.lit(0)).unionByName(skipped)
    per = flagged.groupBy("song", "artist").agg(
        F.count_if(F.col("_skip") == 0).alias("plays"), F.sum("_skip").alias("skips")
    )
    return per.withColumn("skip_rate", F.col("skips") / F.col("plays"))


def skip_rate_by_song_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return skip_rate_by_song(_play_log(spark, source_dir))


# ---------------------------------------------------------------- approximate answers

TOP_SONG_COUNTERS = 2000


def approx_top_songs(play_log: DataFrame, counters: int = TOP_SONG_COUNTERS, report_share: float = 0.0075) -> DataFrame:
    """Heavy-hitter (song, artist) pairs of all plays with their estimated play counts.

    Estimates undercount by at most n/(counters+1) (0.05% of plays for 2000 counters), so reporting
    estimates of at least ``report_share`` of plays (0.75%) lists every pair with 1% of plays and
    no pair below 0.5%.
    """
    plays = play_log.filter(_is_play() & F.col("song").isNotNull())
    est = frequent_items(plays, ["song", "artist"], counters, report_share)
    return est.select("song", "artist", F.col("estimate").alias("est_plays"))


def approx_top_songs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_top_songs(_play_log(spark, source_dir))


QUANTILE_ACCURACY = 10_000


def approx_length_quantiles(play_log: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of played length per level (rank error 1/accuracy)."""
    plays = play_log.filter(_is_play() & F.col("length").isNotNull())
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return plays.groupBy("level").agg(F.count(F.lit(1)).alias("plays"), q.alias("_q")).select(
        "level", "plays", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_length_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_length_quantiles(_play_log(spark, source_dir))


def approx_session_duration_quantiles(play_log: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of logged-session duration per start date."""
    sessions = _known(play_log).groupBy("user_id", "session_id").agg(
        F.min(F.col("ts").cast("long")).alias("_s"), F.max(F.col("ts").cast("long")).alias("_e")
    )
    sessions = sessions.select(
        F.to_date(epoch_ms_to_timestamp("_s")).alias("session_date"), ((F.col("_e") - F.col("_s")) / 1000.0).alias("_d")
    )
    q = F.percentile_approx("_d", [0.5, 0.9], accuracy)
    return sessions.groupBy("session_date").agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q")).select(
        "session_date", "sessions", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def approx_session_duration_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_session_duration_quantiles(_play_log(spark, source_dir))


def approx_distinct_listeners(play_log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct listeners per (location, day) from a HyperLogLog++ sketch per group."""
    plays = play_log.filter(
        _is_play() & F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("location").isNotNull()
    )
    return plays.groupBy("location", F.to_date(_time()).alias("activity_date")).agg(
        F.approx_count_distinct("user_id", rsd).alias("listeners_estimate")
    )


def approx_distinct_listeners_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_listeners(_play_log(spark, source_dir))


# ---------------------------------------------------------------- equivalent SQL (DuckDB)

_ST = "make_timestamp(CAST(ts AS BIGINT) * 1000)"

DAILY_ACTIVITY_SQL = f"""SELECT CAST({_ST} AS DATE) AS activity_date, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays, count(DISTINCT user_id) AS listeners,
       count(*) FILTER (WHERE page = 'NextSong' AND level = 'paid') AS paid_plays
FROM play_log WHERE ts IS NOT NULL GROUP BY 1"""

_KNOWN_PLAYS = "SELECT * FROM play_log WHERE page = 'NextSong' AND user_id IS NOT NULL AND ts IS NOT NULL"

LISTENING_TIME_PER_USER_DAY_SQL = f"""SELECT user_id, CAST({_ST} AS DATE) AS play_date, count(*) AS plays,
       coalesce(sum(length), 0.0) AS listened_seconds,
       count(DISTINCT (song, artist)) FILTER (WHERE song IS NOT NULL AND artist IS NOT NULL) AS distinct_songs
FROM ({_KNOWN_PLAYS}) GROUP BY 1, 2"""

LOCATION_PAID_SHARE_SQL = """SELECT location, count(DISTINCT user_id) AS listeners,
       count(DISTINCT user_id) FILTER (WHERE level = 'paid') AS paid_listeners,
       count(DISTINCT user_id) FILTER (WHERE level = 'paid') / count(DISTINCT user_id) AS paid_share
FROM play_log WHERE user_id IS NOT NULL AND location IS NOT NULL GROUP BY location"""

WEEKLY_ACTIVE_LISTENERS_SQL = f"""SELECT CAST(isoyear({_ST}) AS INTEGER) AS iso_year, CAST(weekofyear({_ST}) AS INTEGER) AS iso_week,
       count(DISTINCT user_id) AS active_listeners,
       count(DISTINCT user_id) FILTER (WHERE level = 'paid') AS paid_listeners
FROM ({_KNOWN_PLAYS}) GROUP BY 1, 2"""

RETENTION_COHORTS_SQL = f"""WITH plays AS ({_KNOWN_PLAYS}),
cohorts AS (
    SELECT user_id, CAST(date_trunc('week', make_timestamp(CAST(min(registration) AS BIGINT) * 1000)) AS DATE) AS cohort_week
    FROM plays WHERE registration IS NOT NULL GROUP BY user_id
),
weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', {_ST}) AS DATE) AS activity_week FROM plays)
SELECT cohort_week, activity_week, CAST((activity_week - cohort_week) // 7 AS INTEGER) AS weeks_since,
       count(*) AS listeners
FROM weeks JOIN cohorts USING (user_id) GROUP BY 1, 2"""

_KNOWN = "SELECT * FROM play_log WHERE user_id IS NOT NULL AND ts IS NOT NULL"

SESSION_SUMMARY_SQL = f"""SELECT user_id, session_id, min({_ST}) AS session_start, max({_ST}) AS session_end,
       count(*) AS actions, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT (song, artist)) FILTER (WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL) AS distinct_songs,
       coalesce(sum(length) FILTER (WHERE page = 'NextSong'), 0.0) AS listened_seconds
FROM ({_KNOWN}) GROUP BY user_id, session_id"""

SESSIONIZE_BY_GAP_SQL = f"""WITH r AS (SELECT user_id, CAST(ts AS BIGINT) AS ms, session_id FROM ({_KNOWN})),
o AS (SELECT *, lag(ms) OVER (PARTITION BY user_id ORDER BY ms) AS prev FROM r),
s AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR ms - prev > 1800000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY ms ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ds
    FROM o
)
SELECT user_id, CAST(ds AS INTEGER) AS derived_session, make_timestamp(min(ms) * 1000) AS session_start,
       make_timestamp(max(ms) * 1000) AS session_end, count(*) AS actions, count(DISTINCT session_id) AS logged_sessions
FROM s GROUP BY user_id, ds"""

_PERIODS_CTE = f"""r AS (SELECT user_id, CAST(ts AS BIGINT) AS ms, level FROM ({_KNOWN})),
o AS (
    SELECT *, lag(level) OVER w AS prev_level, row_number() OVER w AS rn
    FROM r WINDOW w AS (PARTITION BY user_id ORDER BY ms, level)
),
s AS (
    SELECT *, sum(CASE WHEN rn = 1 OR prev_level IS DISTINCT FROM level THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY ms, level ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p
    FROM o
),
periods AS (SELECT user_id, p, min(level) AS level, min(ms) AS f, count(*) AS events FROM s GROUP BY user_id, p)"""

USER_LEVEL_HISTORY_SQL = f"""WITH {_PERIODS_CTE}
SELECT a.user_id, a.level, make_timestamp(a.f * 1000) AS valid_from, make_timestamp(b.f * 1000) AS valid_to, a.events
FROM periods a LEFT JOIN periods b ON b.user_id = a.user_id AND b.p = a.p + 1"""

UPGRADES_SQL = f"""WITH {_PERIODS_CTE},
ups AS (
    SELECT a.user_id, a.f FROM periods a JOIN periods b ON b.user_id = a.user_id AND b.p = a.p - 1
    WHERE a.level = 'paid' AND b.level = 'free'
),
per AS (SELECT user_id, min(f) AS first_ms, count(*) AS upgrades FROM ups GROUP BY user_id)
SELECT user_id, make_timestamp(first_ms * 1000) AS first_upgrade_at, upgrades,
       (SELECT count(*) FROM play_log p WHERE p.user_id = per.user_id AND p.page = 'NextSong' AND p.level = 'free'
          AND p.ts IS NOT NULL AND CAST(p.ts AS BIGINT) < per.first_ms) AS free_plays_before
FROM per"""

CANCELLATIONS_SQL = f"""WITH r AS ({_KNOWN}),
c AS (SELECT user_id, min(CAST(ts AS BIGINT)) AS at FROM r WHERE page = 'Cancellation Confirmation' GROUP BY user_id)
SELECT c.user_id, make_timestamp(c.at * 1000) AS cancelled_at,
       (SELECT min(level) FROM r WHERE r.user_id = c.user_id AND r.page = 'Cancellation Confirmation'
          AND CAST(r.ts AS BIGINT) = c.at) AS level_at_cancel,
       (SELECT count(*) FROM r WHERE r.user_id = c.user_id AND r.page = 'NextSong' AND CAST(r.ts AS BIGINT) < c.at) AS plays_before
FROM c"""

LISTENER_STREAKS_SQL = f"""WITH days AS (
    SELECT DISTINCT user_id, CAST({_ST} AS DATE) AS d FROM ({_KNOWN_PLAYS})
), islands AS (
    SELECT user_id, d, d - CAST(row_number() OVER (PARTITION BY user_id ORDER BY d) AS INTEGER) AS grp FROM days
), streaks AS (
    SELECT user_id, min(d) AS first_day, max(d) AS last_day, count(*) AS n FROM islands GROUP BY user_id, grp
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, first_day) AS rk FROM streaks
)
SELECT s.user_id, sum(s.n) AS active_days, count(*) AS streaks,
       max(CASE WHEN s.rk = 1 THEN s.n END) AS longest_streak,
       max(CASE WHEN s.rk = 1 THEN s.first_day END) AS longest_streak_start, max(s.last_day) AS last_active
FROM ranked s GROUP BY s.user_id"""

SKIP_RATE_BY_SONG_SQL = f"""WITH plays AS ({_KNOWN_PLAYS})
SELECT p.song, p.artist, count(*) AS plays,
       count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM plays n WHERE n.user_id = p.user_id AND n.session_id = p.session_id
             AND n.item_in_session = p.item_in_session + 1
             AND CAST(n.ts AS BIGINT) - CAST(p.ts AS BIGINT) >= 0 AND CAST(n.ts AS BIGINT) - CAST(p.ts AS BIGINT) < 30000
       )) AS skips,
       count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM plays n WHERE n.user_id = p.user_id AND n.session_id = p.session_id
             AND n.item_in_session = p.item_in_session + 1
             AND CAST(n.ts AS BIGINT) - CAST(p.ts AS BIGINT) >= 0 AND CAST(n.ts AS BIGINT) - CAST(p.ts AS BIGINT) < 30000
       )) / count(*) AS skip_rate
FROM plays p GROUP BY p.song, p.artist"""
