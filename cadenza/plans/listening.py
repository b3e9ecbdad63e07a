"""What listeners thought of the songs they heard, and how many listened at once.

Both jobs count a re-delivered activity record once.  Feedback is matched to plays, and moments are
swept, within short stretches of a session or an hour of the log, so no task holds a whole
session or day, however busy it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions.time import epoch_ms_to_timestamp
from cadenza.operators.copies import distinct_rows
from cadenza.operators.runs import HOUR_MS
from cadenza.plans.quality import DEDUPE_PLAY_LOG_SQL
from cadenza.schemas import NEXT_SONG, PLAY_LOG_COLUMNS
from cadenza.storage import read_source

FEEDBACK_PAGES = {"thumbs_up": "Thumbs Up", "thumbs_down": "Thumbs Down", "playlist_adds": "Add to Playlist"}
STRETCH_ITEMS = 10_000


def song_feedback(play_log: DataFrame, stretch_items: int = STRETCH_ITEMS) -> DataFrame:
    """Per song and artist its plays, thumbs up, thumbs down and playlist additions.

    Feedback names no song: it goes to the latest play before it in its session, by position.  Of
    several plays at one position the smallest song, then artist, counts.  Feedback without such a
    play, or on a play without a song, is left out.
    """
    kinds = list(FEEDBACK_PAGES)
    rows = play_log.select(*PLAY_LOG_COLUMNS).filter(F.col("user_id").isNotNull() & F.col("page").isin(NEXT_SONG, *FEEDBACK_PAGES.values()))
    rows = distinct_rows(rows).select("user_id", "session_id", "item_in_session", "page", "song", "artist")
    is_play = F.col("page") == NEXT_SONG
    # Nulls sort last: each value stands behind a flag that tells whether it is missing.
    song = F.struct(F.col("song").isNull(), "song", F.col("artist").isNull(), "artist")
    positions = (
        rows.filter(F.col("session_id").isNotNull() & F.col("item_in_session").isNotNull())
        .groupBy("user_id", "session_id", F.col("item_in_session").alias("item"))
        .agg(F.min(F.when(is_play, song)).alias("play"), *[F.count_if(F.col("page") == page).alias(kind) for kind, page in FEEDBACK_PAGES.items()])
        .withColumn("stretch", F.floor(F.col("item") / stretch_items))
    )
    # The last play of every stretch is carried into the next ones.
    session = ["user_id", "session_id"]
    ends = positions.groupBy(*session, "stretch").agg(F.max_by("play", F.when(F.col("play").isNotNull(), F.col("item"))).alias("play"))
    earlier = Window.partitionBy(*session).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*session, "stretch", F.last("play", ignorenulls=True).over(earlier).alias("carried"))
    before = Window.partitionBy(*session, "stretch").orderBy("item").rowsBetween(Window.unboundedPreceding, -1)
    heard = positions.withColumn("heard", F.last("play", ignorenulls=True).over(before)).filter(" + ".join(kinds) + " > 0")
    credited = heard.join(carried, [*session, "stretch"]).withColumn("heard", F.coalesce("heard", "carried"))
    credited = credited.select("heard.song", "heard.artist", F.lit(0).alias("plays"), *kinds)
    plays = rows.filter(is_play).select("song", "artist", F.lit(1).alias("plays"), *[F.lit(0).alias(kind) for kind in kinds])
    both = plays.unionByName(credited).filter(F.col("song").isNotNull())
    return both.groupBy("song", "artist").agg(*[F.sum(c).alias(c) for c in ("plays", *kinds)])


def song_feedback_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return song_feedback(read_source(spark, source_dir, "play_log"))


def peak_concurrent_plays(play_log: DataFrame) -> DataFrame:
    """Per date the greatest number of songs playing at one moment, and the first such moment.

    A play runs from its time for ``length`` whole seconds, its end excluded, across midnight too.
    """
    start = F.col("ts").cast("long")
    end = start + F.floor("length") * 1000
    plays = distinct_rows(play_log.select(*PLAY_LOG_COLUMNS).filter(F.col("page") == NEXT_SONG)).select(start.alias("start"), end.alias("end")).filter("start < end")
    # A play counts anew in every hour that it touches, so each hour is swept on its own.
    hour_of = lambda ms: F.floor(ms / HOUR_MS)
    parts = plays.withColumn("hour", F.explode(F.sequence(hour_of(F.col("start")), hour_of(F.col("end") - 1))))
    opened = F.struct(F.greatest("start", F.col("hour") * HOUR_MS).alias("ms"), F.lit(1).alias("change"))
    closed = F.struct(F.col("end").alias("ms"), F.lit(-1).alias("change"))
    changes = parts.select("hour", F.explode(F.array(opened, closed)).alias("x")).select("hour", "x.*")
    changes = changes.filter(F.col("ms") < (F.col("hour") + 1) * HOUR_MS).groupBy("hour", "ms").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("hour").orderBy("ms").rowsBetween(Window.unboundedPreceding, 0)
    moments = changes.select("ms", F.sum("change").over(so_far).alias("playing")).filter("playing > 0")
    best = moments.groupBy(F.to_date(epoch_ms_to_timestamp("ms")).alias("play_date")).agg(F.max(F.struct("playing", (-F.col("ms")).alias("early"))).alias("best"))
    return best.select("play_date", F.col("best.playing").alias("peak_plays"), epoch_ms_to_timestamp(-F.col("best.early")).alias("peak_at"))


def peak_concurrent_plays_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return peak_concurrent_plays(read_source(spark, source_dir, "play_log"))


# ---------------------------------------------------------------- equivalent SQL (DuckDB)

SONG_FEEDBACK_SQL = f"""WITH records AS (
    SELECT *, row_number() OVER () AS n FROM ({DEDUPE_PLAY_LOG_SQL}) WHERE user_id IS NOT NULL
), plays AS (SELECT * FROM records WHERE page = 'NextSong'
), credited AS (
    SELECT f.page, p.song, p.artist,
           row_number() OVER (PARTITION BY f.n ORDER BY p.item_in_session DESC, p.song NULLS LAST, p.artist NULLS LAST) AS place
    FROM records f JOIN plays p ON p.user_id = f.user_id AND p.session_id = f.session_id AND p.item_in_session < f.item_in_session
    WHERE f.page IN ('Thumbs Up', 'Thumbs Down', 'Add to Playlist')
), both_kinds AS (
    SELECT page, song, artist FROM plays UNION ALL SELECT page, song, artist FROM credited WHERE place = 1
)
SELECT song, artist, count(*) FILTER (WHERE page = 'NextSong') AS plays, count(*) FILTER (WHERE page = 'Thumbs Up') AS thumbs_up,
       count(*) FILTER (WHERE page = 'Thumbs Down') AS thumbs_down, count(*) FILTER (WHERE page = 'Add to Playlist') AS playlist_adds
FROM both_kinds WHERE song IS NOT NULL GROUP BY song, artist"""

PEAK_CONCURRENT_PLAYS_SQL = f"""WITH plays AS (
    SELECT CAST(ts AS BIGINT) AS s, CAST(ts AS BIGINT) + CAST(floor(length) AS BIGINT) * 1000 AS e
    FROM ({DEDUPE_PLAY_LOG_SQL}) WHERE page = 'NextSong' AND ts IS NOT NULL AND length >= 1
), changes AS (
    SELECT s AS ms, 1 AS change FROM plays UNION ALL SELECT e, -1 FROM plays
    UNION ALL SELECT DISTINCT (e - 1) // 86400000 * 86400000, 0 FROM plays
), moments AS (SELECT ms, sum(sum(change)) OVER (ORDER BY ms) AS playing FROM changes GROUP BY ms
), ranked AS (
    SELECT *, ms // 86400000 AS day, row_number() OVER (PARTITION BY ms // 86400000 ORDER BY playing DESC, ms) AS place
    FROM moments WHERE playing > 0
)
SELECT CAST(make_timestamp(ms * 1000) AS DATE) AS play_date, CAST(playing AS BIGINT) AS peak_plays, make_timestamp(ms * 1000) AS peak_at
FROM ranked WHERE place = 1"""
