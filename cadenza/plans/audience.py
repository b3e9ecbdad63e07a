"""Who listens: shared accounts, listeners of any range of days, and plays with all subtotals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions.time import epoch_ms_to_timestamp
from cadenza.plans import star
from cadenza.storage import checkpointed, fresh_dir, read_source, table_path, write_parquet

DAY_MS = 86_400_000
# Sketches of 2**14 registers: a standard error of 0.8%.
SKETCH_BITS = 14
RANGES = (1, 7, 28)


# ---------------------------------------------------------------- shared accounts


def account_sharing(play_log: DataFrame) -> DataFrame:
    """Listeners whose sessions overlap, with how many sessions do, the most open at once and for how long.

    A session is open from its first action up to its last, which is excluded.  ``shared_ms`` counts every moment
    with two or more open sessions once; ``locations`` those on the rows of sessions that overlap another.

    Openings and closings are counted day by day.  What is open at the start of a day, and when the next one
    follows, comes from one small row per listener and day, so no task sweeps a listener's whole history.
    """
    rows = play_log.where("user_id IS NOT NULL AND ts IS NOT NULL")
    session = ["user_id", "session_id"]
    spans = rows.groupBy(*session).agg(F.min("ts").cast("long").alias("start"), F.max("ts").cast("long").alias("end")).where("start < end")
    spans = checkpointed(spans)
    ends = F.array(F.struct(F.col("start").alias("ms"), F.lit(1).alias("change")), F.struct(F.col("end").alias("ms"), F.lit(-1).alias("change")))
    changes = spans.select("user_id", F.explode(ends).alias("x")).groupBy("user_id", "x.ms").agg(F.sum("x.change").alias("change"), F.max("x.change").alias("opens"))
    changes = changes.withColumns({"day": F.floor(F.col("ms") / DAY_MS), "opening": F.when(F.col("opens") > 0, F.col("ms"))})

    days = changes.groupBy("user_id", "day").agg(F.sum("change").alias("total"), F.min("ms").alias("first"), F.min("opening").alias("first_opening"))
    by_day = Window.partitionBy("user_id").orderBy("day")
    after, before = by_day.rowsBetween(1, Window.unboundedFollowing), by_day.rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("user_id", "day", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("carried"), F.min("first").over(after).alias("next_day"), F.min("first_opening").over(after).alias("next_day_opening"))

    within = Window.partitionBy("user_id", "day").orderBy("ms")
    rest = within.rowsBetween(1, Window.unboundedFollowing)
    moments = changes.join(carried, ["user_id", "day"]).select(
        "user_id",
        "ms",
        (F.col("carried") + F.sum("change").over(within.rowsBetween(Window.unboundedPreceding, 0))).alias("open"),
        F.coalesce(F.min("ms").over(rest), "next_day").alias("until"),
        F.coalesce(F.min("opening").over(rest), "next_day_opening").alias("next_opening"),
    )
    moments = checkpointed(moments)
    totals = moments.where("open >= 2").groupBy("user_id").agg(F.max("open").cast("long").alias("max_open"), F.sum(F.col("until") - F.col("ms")).alias("shared_ms"))
    # A session overlaps another if that is open when it starts or opens before it ends.
    starts = moments.withColumnRenamed("ms", "start")
    shared = spans.join(starts, ["user_id", "start"]).where("open >= 2 OR next_opening < end").select(*session)
    sessions = shared.groupBy("user_id").agg(F.count("*").alias("shared_sessions"))
    places = rows.select(*session, "location").distinct().join(shared, session).groupBy("user_id").agg(F.count_distinct("location").alias("locations"))
    return totals.join(sessions, "user_id").join(places, "user_id").select("user_id", "shared_sessions", "max_open", "shared_ms", "locations")


def account_sharing_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return account_sharing(read_source(spark, source_dir, "play_log"))


# ---------------------------------------------------------------- listeners of any range of days


def store_daily_listeners(play_log: DataFrame, path: str) -> DataFrame:
    """Store one sketch of each day's listeners at ``path``: ``play_date`` and ``listeners``."""
    plays = star.song_plays(play_log).where("ts IS NOT NULL").select(F.to_date(epoch_ms_to_timestamp("ts")).alias("play_date"), "user_id")
    return write_parquet(plays.groupBy("play_date").agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("listeners")), path)


def distinct_listeners(daily: DataFrame, ranges: Sequence[int] = RANGES) -> DataFrame:
    """Estimated distinct listeners of the last 1, 7, ... days up to each stored day, from the sketches alone."""
    lengths = daily.select("play_date", "listeners", F.explode(F.array(*map(F.lit, ranges))).alias("days"))
    # A day counts in every range that ends on it or on one of the days after.
    dealt = lengths.select("days", "listeners", F.explode(F.expr("sequence(play_date, date_add(play_date, days - 1))")).alias("last_date"))
    merged = dealt.join(daily.select(F.col("play_date").alias("last_date")), "last_date", "left_semi").groupBy("last_date", "days")
    return merged.agg(F.hll_sketch_estimate(F.hll_union_agg("listeners")).alias("listeners_estimate"))


def distinct_listeners_any_range_job(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    base = warehouse_dir or fresh_dir(spark, "daily-listeners")
    return distinct_listeners(store_daily_listeners(read_source(spark, source_dir, "play_log"), table_path(base, "daily_listeners")))


# ---------------------------------------------------------------- plays with subtotals


def plays_cube(play_log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Matched plays and their listeners by day, level and location, with every subtotal; null means all."""
    day = {"play_date": F.to_date(epoch_ms_to_timestamp("ts"))}
    counts = star.fact_counts(play_log, catalog, {**day, "level": F.col("level"), "location": F.col("location"), "user_id": F.col("user_id")}, count_col="plays")
    return counts.cube("play_date", "level", "location").agg(F.sum("plays").alias("plays"), F.count_distinct("user_id").alias("listeners")).where("plays > 0")


def plays_cube_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return plays_cube(read_source(spark, source_dir, "play_log"), read_source(spark, source_dir, "song_catalog"))


# ---------------------------------------------------------------- equivalent SQL (DuckDB)

ACCOUNT_SHARING_SQL = """WITH spans AS (
    SELECT user_id, session_id, CAST(min(ts) AS BIGINT) AS s, CAST(max(ts) AS BIGINT) AS e FROM play_log
    WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL HAVING min(ts) < max(ts)
), shared AS (
    SELECT * FROM spans a WHERE EXISTS (
        SELECT 1 FROM spans b WHERE b.user_id = a.user_id AND b.session_id <> a.session_id AND b.s < a.e AND a.s < b.e)
), edges AS (SELECT user_id, s AS ms FROM spans UNION SELECT user_id, e FROM spans
), parts AS (SELECT user_id, ms, lead(ms) OVER (PARTITION BY user_id ORDER BY ms) AS until FROM edges
), levels AS (
    SELECT p.user_id, p.ms, p.until, count(*) AS open FROM parts p JOIN spans s ON s.user_id = p.user_id AND s.s <= p.ms AND p.ms < s.e
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT user_id, (SELECT count(*) FROM shared x WHERE x.user_id = l.user_id) AS shared_sessions, max(open) AS max_open,
       CAST(sum(until - ms) AS BIGINT) AS shared_ms,
       (SELECT count(DISTINCT location) FROM play_log p JOIN shared x USING (user_id, session_id)
        WHERE p.ts IS NOT NULL AND p.user_id = l.user_id) AS locations
FROM levels l GROUP BY user_id"""

DISTINCT_LISTENERS_SQL = f"""WITH {star.PLAYS_CTE},
days AS (SELECT DISTINCT CAST({star.START_TIME_SQL} AS DATE) AS play_date, user_id FROM plays WHERE ts IS NOT NULL)
SELECT last_date, CAST(n AS INTEGER) AS days, count(DISTINCT user_id) AS listeners
FROM (SELECT DISTINCT play_date AS last_date FROM days), (SELECT unnest([1, 7, 28]) AS n), days
WHERE play_date <= last_date AND play_date > last_date - CAST(n AS INTEGER)
GROUP BY ALL"""

PLAYS_CUBE_SQL = f"""WITH {star.FACT_CTE}
SELECT CAST(start_time AS DATE) AS play_date, level, location, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM fact GROUP BY CUBE (CAST(start_time AS DATE), level, location) HAVING count(*) > 0"""
