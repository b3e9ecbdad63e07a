"""How listening moves between artists, and which artists it leads to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.operators.copies import distinct_rows
from cadenza.plans import star
from cadenza.schemas import PLAY_LOG_COLUMNS
from cadenza.storage import checkpointed, read_source

DAMPING = 0.85
# A round that changes no rank by more than this part leaves ranks within 0.06% of the solution.
TOLERANCE = 1e-4
ITEMS = 1000


def artist_plays(play_log: DataFrame) -> DataFrame:
    """Plays of known listeners and artists, each delivered record once."""
    return distinct_rows(star.song_plays(play_log.select(*PLAY_LOG_COLUMNS)).where("artist IS NOT NULL")).select("user_id", "session_id", "item_in_session", "artist")


def artist_links(plays: DataFrame) -> DataFrame:
    """``source``, ``target`` and ``links``: how often a play of one artist is directly followed by one of another.

    A session is cut every ``ITEMS`` items, and the last play of a part is handed to the next one, so a session
    of any length spreads over tasks.
    """
    part = ["user_id", "session_id", "part"]
    play = F.struct("item_in_session", "artist")
    plays = plays.withColumn("part", F.floor(F.col("item_in_session") / ITEMS))
    in_order = Window.partitionBy("user_id", "session_id").orderBy("part")
    last = plays.groupBy(*part).agg(F.max(play).alias("last")).select(*part, F.lag("last.artist").over(in_order).alias("carried"))
    before = F.lag("artist").over(Window.partitionBy(*part).orderBy("item_in_session", "artist"))
    steps = plays.join(last, part).select(F.coalesce(before, "carried").alias("source"), F.col("artist").alias("target"))
    return steps.where("source <> target").groupBy("source", "target").agg(F.count("*").alias("links"))


def artist_rank(play_log: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``artist``, ``links_in`` and ``rank``: an artist ranks high if listeners move on to them from high ranks.

    A listener follows the links from an artist, in proportion to their number, with the chance ``damping``, and
    else goes to any artist; so does who is at an artist without links.  Ranks add up to one.  Rounds go on until
    none changes a rank by more than the part ``tolerance``.
    """
    plays = checkpointed(artist_plays(play_log))
    links = checkpointed(artist_links(plays))
    leaving = links.groupBy("source").agg(F.sum("links").alias("total"))
    edges = checkpointed(links.join(leaving, "source").select(F.col("source").alias("artist"), "target", (F.col("links") / F.col("total")).alias("share")))
    entering = links.groupBy(F.col("target").alias("artist")).agg(F.sum("links").alias("links_in"))
    artists = plays.select("artist").distinct().join(entering, "artist", "left").join(leaving.select(F.col("source").alias("artist"), F.lit(True).alias("leads")), "artist", "left")
    artists = checkpointed(artists.select("artist", F.coalesce("links_in", F.lit(0)).alias("links_in"), F.coalesce("leads", F.lit(False)).alias("leads")))
    # Ranks of artists that lead nowhere go to all.
    stuck = F.sum(F.when(~F.col("leads"), F.col("rank")).otherwise(0.0))
    n = artists.count()
    ranks = artists.withColumn("rank", F.lit(1 / max(n, 1)))
    change, idle = 1.0, ranks.agg(stuck).first()[0]
    while n and change > tolerance:
        reached = edges.join(ranks.select("artist", "rank"), "artist").groupBy(F.col("target").alias("artist")).agg(F.sum(F.col("rank") * F.col("share")).alias("flow"))
        rank = (1 - damping) / n + damping * (F.coalesce("flow", F.lit(0.0)) + idle / n)
        ranks = checkpointed(ranks.withColumnRenamed("rank", "before").join(reached, "artist", "left").select("artist", "links_in", "leads", "before", rank.alias("rank")))
        change, idle = ranks.agg(F.max(F.abs(F.col("rank") - F.col("before")) / F.col("rank")), stuck).first()
        ranks = ranks.drop("before")
    return ranks.select("artist", "links_in", "rank")


def artist_rank_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return artist_rank(read_source(spark, source_dir, "play_log"))


# ---------------------------------------------------------------- equivalent SQL (DuckDB)

ARTIST_LINKS_SQL = f"""WITH records AS (SELECT DISTINCT {", ".join(PLAY_LOG_COLUMNS)} FROM play_log),
steps AS (
    SELECT lag(artist) OVER (PARTITION BY user_id, session_id ORDER BY item_in_session, artist) AS source, artist AS target
    FROM records WHERE page = 'NextSong' AND user_id IS NOT NULL AND artist IS NOT NULL
)
SELECT source, target, count(*) AS links FROM steps WHERE source <> target GROUP BY ALL"""
