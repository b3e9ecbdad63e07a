"""Links between songs: catalog records for misspelt plays, and songs that share listening sessions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.operators.numbering import number_rows
from cadenza.plans import star
from cadenza.plans.quality import UNMATCHED_PLAYS_SQL, loosened, unmatched_plays
from cadenza.storage import checkpointed, read_source, session_setting

MAX_EDITS = 2
# Distinct songs of a session that are paired in one task with as many others.
BLOCK_SONGS = 512
# Pairs of songs that one task counts.
TASK_PAIRS = 2_000_000


# ---------------------------------------------------------------- misspelt songs


def _segment(text: str, length: str, place: int, edits: int, shift: int = 0) -> str:
    """SQL for one of ``edits + 1`` even segments of a text of ``length`` characters, read ``shift`` later."""
    start, end = (f"({length}) * {k} div {edits + 1}" for k in (place, place + 1))
    return f"substring({text}, int({start} + {shift} + 1), int({end} - {start}))"


def _stored_segments(text: str, edits: int) -> list[str]:
    """SQL for a name of every segment of a catalog text: its length, its place and its characters."""
    return [f"concat(length({text}), ':{place}:', {_segment(text, f'length({text})', place, edits)})" for place in range(edits + 1)]


def _sought_segments(text: str, edits: int) -> list[str]:
    """SQL for the names that segments of texts within ``edits`` edits of this one may have.

    One segment of such a text stands unedited in this one.  Some segment has no more edits before it than
    segments and no more after it either, which leaves few places to look.
    """
    out = []
    for longer in range(-edits, edits + 1):
        length = f"greatest(length({text}) - {longer}, 0)"
        for place in range(edits + 1):
            for shift in range(-place, place + 1):
                if abs(shift - longer) <= edits - place:
                    out.append(f"concat({length}, ':{place}:', {_segment(text, length, place, edits, shift)})")
    return out


def _keys(song: str, artist: str, segments) -> Column:
    """Hashes that two (song, artist) pairs share if they are at most ``MAX_EDITS`` edits apart.

    Either one text is equal, or both have a single edit.  Every key holds characters of both texts, so an
    artist with many songs doesn't bring all of them together.
    """
    one_song, one_artist = segments(song, 1), segments(artist, 1)
    pairs = [("a", s, artist) for s in segments(song, 2)] + [("s", song, a) for a in segments(artist, 2)]
    pairs += [("b", s, a) for s in one_song for a in one_artist]
    return F.array_distinct(F.array(*[F.expr(f"xxhash64('{kind}', {s}, {a})") for kind, s, a in pairs]))


def suggest_song_matches(play_log: DataFrame, catalog: DataFrame) -> DataFrame:
    """For every (song, artist) spelling in plays without a catalog record the nearest record within two edits.

    Texts are compared in lower case and without outer white space; ``distance`` adds the edits of both.
    Ties go to the smallest title, then artist name.
    """
    wanted = unmatched_plays(play_log, catalog).where("song IS NOT NULL AND artist IS NOT NULL")
    wanted = checkpointed(wanted.select("song", "artist", "plays", loosened(F.col("song")).alias("s"), loosened(F.col("artist")).alias("a")))
    known = catalog.where("title IS NOT NULL AND artist_name IS NOT NULL").select("title", "artist_name", loosened(F.col("title")).alias("t"), loosened(F.col("artist_name")).alias("n"))
    # Of records that are equal once normalised only the smallest can be suggested.
    known = known.groupBy("t", "n").agg(F.min(F.struct("title", "artist_name")).alias("record"))
    stored = known.withColumn("key", F.explode(_keys("t", "n", _stored_segments)))
    sought = wanted.select("s", "a").distinct().withColumn("key", F.explode(_keys("s", "a", _sought_segments)))
    # A threshold lets Spark stop early; it gives -1 beyond it.
    edits = [F.levenshtein(*texts, MAX_EDITS) for texts in (("s", "t"), ("a", "n"))]
    near = sought.join(stored, "key").select("s", "a", "record", *[c.alias(name) for c, name in zip(edits, ("e1", "e2"))])
    near = near.where(f"e1 >= 0 AND e2 >= 0 AND e1 + e2 <= {MAX_EDITS}")
    best = near.groupBy("s", "a").agg(F.min(F.struct((F.col("e1") + F.col("e2")).alias("distance"), "record")).alias("best"))
    return wanted.join(best, ["s", "a"]).select("song", "artist", "plays", "best.record.title", "best.record.artist_name", F.col("best.distance").cast("int").alias("distance"))


def suggest_song_matches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return suggest_song_matches(read_source(spark, source_dir, "play_log"), read_source(spark, source_dir, "song_catalog"))


# ---------------------------------------------------------------- songs of the same sessions


def related_songs(play_log: DataFrame, k: int = 10, least_shared: int = 3) -> DataFrame:
    """For each song the ``k`` others that are most alike by the sessions that hold them.

    Likeness is the number of sessions that hold both songs over that of sessions that hold either; pairs with
    fewer than ``least_shared`` common sessions don't count.  Repeats within a session don't matter.
    """
    session = ["user_id", "session_id"]
    held = star.song_plays(play_log).where("song IS NOT NULL AND artist IS NOT NULL").select(*session, "song", "artist").distinct()
    held = checkpointed(held)
    # Songs of too few sessions have no partner.  The others are numbered in the order that decides ties.
    songs = held.groupBy("song", "artist").agg(F.count("*").alias("sessions")).where(F.col("sessions") >= least_shared)
    songs = checkpointed(number_rows(songs, ["song", "artist"], "id", distinct=True))
    held = checkpointed(held.join(songs, ["song", "artist"]).select(*session, "id"))
    shared = _shared_sessions(held, session, least_shared)
    # Names are long, and a popular song has most others as partners: only the best pairs get theirs.
    both = shared.unionByName(shared.select(F.col("two").alias("one"), F.col("one").alias("two"), "shared_sessions"))
    counts = lambda key, count: songs.select(F.col("id").alias(key), F.col("sessions").alias(count))
    alike = both.join(counts("two", "n2"), "two").join(counts("one", "n1"), "one").withColumn("likeness", F.expr("shared_sessions / (n1 + n2 - shared_sessions)"))
    rank = F.row_number().over(Window.partitionBy("one").orderBy(F.desc("likeness"), "two"))
    best = alike.withColumn("rank", rank).where(F.col("rank") <= k).select("one", "two", "rank", "shared_sessions", "likeness")
    own = songs.select(F.col("id").alias("one"), "song", "artist")
    other = songs.select(F.col("id").alias("two"), F.col("song").alias("other_song"), F.col("artist").alias("other_artist"))
    return best.join(own, "one").join(other, "two").select("song", "artist", "rank", "other_song", "other_artist", "shared_sessions", "likeness")


def _shared_sessions(held: DataFrame, session: list[str], least_shared: int) -> DataFrame:
    """Pairs of songs, ``one < two``, with the number of sessions that hold both, from ``least_shared`` on."""
    # A session's songs fall into blocks, and every two blocks meet by themselves, so that a huge session
    # spreads over many tasks.
    sizes = held.groupBy(*session).agg(F.count("*").alias("n"))
    large = sizes.select(*session, F.ceil(F.col("n") / BLOCK_SONGS).cast("int").alias("blocks")).where("blocks > 1")
    dealt = held.join(large, session, "left").withColumns({"blocks": F.coalesce("blocks", F.lit(1)), "block": F.expr("pmod(xxhash64(id), coalesce(blocks, 1))")})
    first = dealt.select(*session, F.col("id").alias("one"), F.col("block").alias("i"), F.explode(F.expr("sequence(0L, blocks - 1L)")).alias("j"))
    second = dealt.select(*session, F.col("id").alias("two"), F.explode(F.expr("sequence(0L, blocks - 1L)")).alias("i"), F.col("block").alias("j"))
    # Few songs make many pairs, so the number of tasks follows the pairs.
    pairs = sizes.agg(F.sum(F.col("n").cast("double") * (F.col("n") - 1) / 2)).first()[0] or 0
    tasks = max(int(held.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(pairs / TASK_PAIRS))
    unit = [*session, "i", "j"]
    pairs = first.repartition(tasks, *unit).join(second.repartition(tasks, *unit), unit).where("one < two")
    spark = held.sparkSession
    with session_setting(spark, "spark.sql.shuffle.partitions", str(tasks)), session_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        return checkpointed(pairs.groupBy("one", "two").agg(F.count("*").alias("shared_sessions")).where(F.col("shared_sessions") >= least_shared))


def related_songs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return related_songs(read_source(spark, source_dir, "play_log"))


# ---------------------------------------------------------------- equivalent SQL (DuckDB)

_LOOSE = "lower(regexp_replace({}, '^\\s+|\\s+$', '', 'g'))"

SUGGEST_SONG_MATCHES_SQL = f"""WITH wanted AS (SELECT * FROM ({UNMATCHED_PLAYS_SQL}) WHERE song IS NOT NULL AND artist IS NOT NULL),
known AS (SELECT DISTINCT title, artist_name FROM song_catalog WHERE title IS NOT NULL AND artist_name IS NOT NULL),
compared AS (
    SELECT song, artist, plays, title, artist_name,
           levenshtein({_LOOSE.format("song")}, {_LOOSE.format("title")})
         + levenshtein({_LOOSE.format("artist")}, {_LOOSE.format("artist_name")}) AS distance
    FROM wanted, known
    WHERE abs(length(song) - length(title)) + abs(length(artist) - length(artist_name)) < 20
)
SELECT song, artist, plays, title, artist_name, CAST(distance AS INTEGER) AS distance FROM compared WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY song, artist ORDER BY distance, title, artist_name) = 1"""

RELATED_SONGS_SQL = f"""WITH {star.PLAYS_CTE},
held AS (SELECT DISTINCT user_id, session_id, song, artist FROM plays WHERE song IS NOT NULL AND artist IS NOT NULL),
sessions AS (SELECT song, artist, count(*) AS n FROM held GROUP BY ALL),
pairs AS (
    SELECT a.song, a.artist, b.song AS other_song, b.artist AS other_artist, count(*) AS shared_sessions
    FROM held a JOIN held b USING (user_id, session_id) WHERE (a.song, a.artist) <> (b.song, b.artist)
    GROUP BY ALL HAVING count(*) >= 3
),
ranked AS (
    SELECT p.*, shared_sessions / (x.n + y.n - shared_sessions) AS likeness
    FROM pairs p JOIN sessions x ON x.song = p.song AND x.artist = p.artist
    JOIN sessions y ON y.song = p.other_song AND y.artist = p.other_artist
)
SELECT song, artist, row_number() OVER (PARTITION BY song, artist ORDER BY likeness DESC, other_song, other_artist) AS rank,
       other_song, other_artist, shared_sessions, likeness
FROM ranked QUALIFY rank <= 10"""
