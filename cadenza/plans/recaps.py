"""What listening adds up to: a review for every listener, and each artist's part of the subscriptions.

Both jobs count a re-delivered activity record once.  Plays are added up per listener and song before
anything is ranked or joined, so busy listeners and popular songs are small groups by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions.time import epoch_ms_to_timestamp
from cadenza.operators.copies import distinct_rows
from cadenza.plans import star
from cadenza.plans.quality import DEDUPE_PLAY_LOG_SQL
from cadenza.schemas import PLAY_LOG_COLUMNS
from cadenza.storage import checkpointed, read_source

TOP_SONGS = 5


def _plays(play_log: DataFrame) -> DataFrame:
    return distinct_rows(star.song_plays(play_log.select(*PLAY_LOG_COLUMNS)))


# ---------------------------------------------------------------- listener reviews


def listener_recap(play_log: DataFrame, top: int = TOP_SONGS) -> DataFrame:
    """Per listener the plays, seconds and songs heard, the favourite songs and artist, and the rank among that artist's fans.

    Plays without a song or artist are left out.  Favourites have the most plays; ties go to the song, then
    artist, first in code-point order.  ``fan_rank`` is 1 plus the number of listeners who played the artist more.
    """
    plays = _plays(play_log).where("song IS NOT NULL AND artist IS NOT NULL")
    # Whole microseconds add up to the same total in any order.
    micros = F.round(F.col("length") * 1_000_000).cast("decimal(20,0)")
    songs = checkpointed(plays.groupBy("user_id", "song", "artist").agg(F.count("*").alias("plays"), F.sum(micros).alias("micros")))
    seconds = F.coalesce(F.sum("micros").cast("double") / 1_000_000, F.lit(0.0))
    totals = songs.groupBy("user_id").agg(F.sum("plays").alias("plays"), seconds.alias("listened_seconds"), F.count("*").alias("distinct_songs"))

    place = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("plays"), "song", "artist"))
    best = songs.withColumn("place", place).where(F.col("place") <= top)
    listed = F.sort_array(F.collect_list(F.struct("place", "song", "artist", "plays")))
    favourites = best.groupBy("user_id").agg(F.transform(listed, lambda x: F.struct(x["song"].alias("song"), x["artist"].alias("artist"), x["plays"].alias("plays"))).alias("top_songs"))

    artists = songs.groupBy("user_id", "artist").agg(F.sum("plays").alias("plays"))
    first = F.min(F.struct((-F.col("plays")).alias("fewer"), "artist")).alias("first")
    chosen = artists.groupBy("user_id").agg(first).select("user_id", F.col("first.artist").alias("top_artist"), (-F.col("first.fewer")).alias("top_artist_plays"))
    # Fans with equally many plays are one row, so an artist whom everybody plays has few rows to rank.
    levels = artists.groupBy(F.col("artist").alias("top_artist"), F.col("plays").alias("top_artist_plays")).agg(F.count("*").alias("fans"))
    above = Window.partitionBy("top_artist").orderBy(F.desc("top_artist_plays")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = levels.select("top_artist", "top_artist_plays", (F.coalesce(F.sum("fans").over(above), F.lit(0)) + 1).alias("fan_rank"))
    ranked = chosen.join(ranks, ["top_artist", "top_artist_plays"])
    columns = ["user_id", "plays", "listened_seconds", "distinct_songs", "top_songs", "top_artist", "top_artist_plays", "fan_rank"]
    return totals.join(favourites, "user_id").join(ranked, "user_id").select(*columns)


def listener_recap_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return listener_recap(read_source(spark, source_dir, "play_log"))


# ---------------------------------------------------------------- subscription money


def artist_payout_shares(play_log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per month and artist the paying listeners who played them, and their share of the month's subscriptions.

    Every listener gives the same amount, however much they play, spread evenly over their plays of that month.  A
    play that the catalog ascribes to several artists is split equally; one that it ascribes to none is left out.
    """
    month = F.trunc(epoch_ms_to_timestamp("ts"), "month").alias("month")
    plays = _plays(play_log).where("level = 'paid' AND ts IS NOT NULL").groupBy(month, "user_id", "song", "artist").agg(F.count("*").alias("plays"))
    owners = catalog.where("artist_id IS NOT NULL").select(F.col("title").alias("song"), F.col("artist_name").alias("artist"), "artist_id").distinct()
    owners = owners.withColumn("owners", F.count("*").over(Window.partitionBy("song", "artist")))
    credits = plays.join(owners, ["song", "artist"]).groupBy("month", "user_id", "artist_id").agg(F.sum(F.col("plays") / F.col("owners")).alias("plays"))
    credits = checkpointed(credits)
    listeners = credits.groupBy("month", "user_id").agg(F.sum("plays").alias("total"))
    months = listeners.groupBy("month").agg(F.count("*").alias("paying"))
    given = credits.join(listeners, ["month", "user_id"]).groupBy("month", "artist_id").agg(F.count("*").alias("listeners"), F.sum(F.col("plays") / F.col("total")).alias("given"))
    return given.join(months, "month").select("month", "artist_id", "listeners", (F.col("given") / F.col("paying")).alias("payout_share"))


def artist_payout_shares_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return artist_payout_shares(read_source(spark, source_dir, "play_log"), read_source(spark, source_dir, "song_catalog"))


# ---------------------------------------------------------------- equivalent SQL (DuckDB)

LISTENER_RECAP_SQL = f"""WITH plays AS (
    SELECT * FROM ({DEDUPE_PLAY_LOG_SQL}) WHERE page = 'NextSong' AND user_id IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL
), songs AS (SELECT user_id, song, artist, count(*) AS plays FROM plays GROUP BY ALL
), fans AS (SELECT user_id, artist, count(*) AS plays FROM plays GROUP BY ALL
), best AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, artist) AS place FROM fans)
SELECT b.user_id, (SELECT count(*) FROM plays p WHERE p.user_id = b.user_id) AS plays,
       (SELECT CAST(coalesce(sum(CAST(length AS DECIMAL(20,6))), 0) AS DOUBLE) FROM plays p WHERE p.user_id = b.user_id) AS listened_seconds,
       (SELECT count(*) FROM songs s WHERE s.user_id = b.user_id) AS distinct_songs,
       (SELECT list({{'song': song, 'artist': artist, 'plays': plays}} ORDER BY plays DESC, song, artist) FROM songs s WHERE s.user_id = b.user_id)[1:5] AS top_songs,
       b.artist AS top_artist, b.plays AS top_artist_plays,
       1 + (SELECT count(*) FROM fans f WHERE f.artist = b.artist AND f.plays > b.plays) AS fan_rank
FROM best b WHERE place = 1"""

ARTIST_PAYOUT_SHARES_SQL = f"""WITH records AS (
    SELECT *, row_number() OVER () AS n FROM ({DEDUPE_PLAY_LOG_SQL})
    WHERE page = 'NextSong' AND level = 'paid' AND user_id IS NOT NULL AND ts IS NOT NULL
), owners AS (SELECT DISTINCT title, artist_name, artist_id FROM song_catalog WHERE artist_id IS NOT NULL
), credits AS (
    SELECT CAST(date_trunc('month', make_timestamp(CAST(ts AS BIGINT) * 1000)) AS DATE) AS month, user_id, o.artist_id,
           1.0::DOUBLE / count(*) OVER (PARTITION BY n) AS part
    FROM records JOIN owners o ON song = o.title AND artist = o.artist_name
), shares AS (SELECT month, user_id, artist_id, part / sum(part) OVER (PARTITION BY month, user_id) AS share FROM credits
)
SELECT month, artist_id, count(DISTINCT user_id) AS listeners,
       sum(share) / (SELECT count(DISTINCT user_id) FROM shares x WHERE x.month = s.month) AS payout_share
FROM shares s GROUP BY month, artist_id"""
