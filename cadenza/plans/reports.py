"""Reports over the star schema.

Each report exists in two forms:

* ``<report>(...)`` takes the star tables as DataFrames (for example stored
  tables read back) and joins them as the schema intends;
* ``<report>_job(spark, source_dir)`` computes the same rows straight from
  the staged tables with ``fact_counts``: plays are counted per group and
  song before the catalog join, and dimension rows per key before the
  dimension join, so no join ever sees one row per play.

Top-k reports break ties on the grouping columns ascending (code-point order
for strings), and run as a single ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions.time import hour_of, week_monday, weekday_sunday0
from cadenza.plans import star
from cadenza.plans.warehouse import read_star
from cadenza.storage import checkpointed, read_source

# English day names, Sunday first, as the weekday report prints them.
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

def _sources(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_source(spark, source_dir, "play_log"), read_source(spark, source_dir, "song_catalog")


def _top(df: DataFrame, keys: list[str], k: int) -> DataFrame:
    return df.orderBy(F.desc("play_count"), *[F.asc(c) for c in keys]).limit(k)


def _weekday_name(weekday: str = "weekday"):
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.col(weekday) + 1)


# ---------------------------------------------------------------- over star tables


def top_songs(fact: DataFrame, songs: DataFrame, k: int = 10) -> DataFrame:
    per_song = fact.groupBy("song_id").agg(F.count(F.lit(1)).alias("n"))
    titles = songs.groupBy("song_id", "title").agg(F.count(F.lit(1)).alias("m"))
    joined = per_song.join(titles, "song_id").groupBy("title").agg(F.sum(F.col("n") * F.col("m")).alias("play_count"))
    return _top(joined, ["title"], k)


def top_users(fact: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    per_user = fact.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    joined = per_user.join(users.select("user_id", "first_name", "last_name"), "user_id")
    grouped = joined.groupBy("user_id", "first_name", "last_name").agg(F.sum("n").alias("play_count"))
    return _top(grouped, ["user_id"], k)


def top_artists(fact: DataFrame, artists: DataFrame, k: int = 10) -> DataFrame:
    per_artist = fact.groupBy("artist_id").agg(F.count(F.lit(1)).alias("n"))
    names = artists.groupBy("artist_id", "artist_name").agg(F.count(F.lit(1)).alias("m"))
    joined = per_artist.join(names, "artist_id").groupBy("artist_name").agg(
        F.sum(F.col("n") * F.col("m")).alias("play_count")
    )
    return _top(joined, ["artist_name"], k)


def top_locations(fact: DataFrame, k: int = 10) -> DataFrame:
    return _top(fact.groupBy("location").agg(F.count(F.lit(1)).alias("play_count")), ["location"], k)


def plays_by_weekday(fact: DataFrame, times: DataFrame) -> DataFrame:
    per_time = fact.groupBy("start_time").agg(F.count(F.lit(1)).alias("n"))
    joined = per_time.join(times.select("start_time", "weekday"), "start_time")
    grouped = joined.groupBy("weekday").agg(F.sum("n").alias("play_count"))
    return grouped.select("weekday", _weekday_name().alias("weekday_name"), "play_count").orderBy("weekday")


# ---------------------------------------------------------------- from staged tables


def _counts(play_log, catalog, play_keys, catalog_keys, count_col, counted):
    """Fact counts, from shared pre-counted plays when given (see ``run_reports_from``)."""
    if counted is None:
        return star.fact_counts(play_log, catalog, play_keys, catalog_keys, count_col)
    return star.counts_from(counted, catalog, list(play_keys), catalog_keys, count_col)


def top_songs_from(play_log: DataFrame, catalog: DataFrame, k: int = 10, counted: DataFrame | None = None) -> DataFrame:
    songs = star.dim_songs(catalog).kept
    titles = songs.groupBy("song_id", "title").agg(F.count(F.lit(1)).alias("m"))
    joined = _counts(play_log, catalog, [], ["song_id"], "n", counted).join(titles, "song_id")
    return _top(joined.groupBy("title").agg(F.sum(F.col("n") * F.col("m")).alias("play_count")), ["title"], k)


def top_users_from(play_log: DataFrame, catalog: DataFrame, k: int = 10, counted: DataFrame | None = None) -> DataFrame:
    per_user = _counts(play_log, catalog, ["user_id"], [], "play_count", counted)
    users = star.dim_users_latest(play_log).kept.select("user_id", "first_name", "last_name")
    return _top(per_user.join(users, "user_id").select("user_id", "first_name", "last_name", "play_count"), ["user_id"], k)


def top_artists_from(play_log: DataFrame, catalog: DataFrame, k: int = 10, counted: DataFrame | None = None) -> DataFrame:
    per_artist = _counts(play_log, catalog, [], ["artist_id"], "n", counted)
    names = star.dim_artists(catalog).kept.groupBy("artist_id", "artist_name").agg(F.count(F.lit(1)).alias("m"))
    joined = per_artist.join(names, "artist_id").groupBy("artist_name").agg(
        F.sum(F.col("n") * F.col("m")).alias("play_count")
    )
    return _top(joined, ["artist_name"], k)


def top_locations_from(play_log: DataFrame, catalog: DataFrame, k: int = 10, counted: DataFrame | None = None) -> DataFrame:
    return _top(_counts(play_log, catalog, ["location"], [], "play_count", counted), ["location"], k)


def plays_by_weekday_from(play_log: DataFrame, catalog: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Every fact start_time occurs exactly once in the calendar, so the calendar join reduces to
    the weekday of start_time."""
    keys = {"weekday": weekday_sunday0("start_time")} if counted is None else ["weekday"]
    per_day = _counts(play_log, catalog, keys, [], "play_count", counted)
    return per_day.select("weekday", _weekday_name().alias("weekday_name"), "play_count").orderBy("weekday")


def top_songs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten most played titles; different songs sharing a title are merged."""
    return top_songs_from(*_sources(spark, source_dir))


def top_users_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten listeners with the most matched plays."""
    return top_users_from(*_sources(spark, source_dir))


def top_artists_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten most played artist names, a play counted once per stored name variant."""
    return top_artists_from(*_sources(spark, source_dir))


def top_locations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten listener locations with the most matched plays."""
    return top_locations_from(*_sources(spark, source_dir))


def plays_by_weekday_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matched plays per weekday, Sunday first; days without plays absent."""
    return plays_by_weekday_from(*_sources(spark, source_dir))


def run_reports_from(play_log: DataFrame, catalog: DataFrame) -> DataFrame:
    """The five standard reports as (report, position, label, play_count) rows.

    All five start from one count of plays per (user, location, weekday, song, artist): the
    activity log is scanned and shuffled once, and each report re-aggregates that count."""
    counted = star.play_counts(
        play_log, {"user_id": F.col("user_id"), "location": F.col("location"), "weekday": weekday_sunday0("start_time")}
    )
    return _in_one_result(
        top_songs_from(play_log, catalog, counted=counted),
        top_users_from(play_log, catalog, counted=counted),
        top_artists_from(play_log, catalog, counted=counted),
        top_locations_from(play_log, catalog, counted=counted),
        plays_by_weekday_from(play_log, catalog, counted=counted),
    )


def _in_one_result(songs: DataFrame, users: DataFrame, artists: DataFrame, locations: DataFrame, weekdays: DataFrame) -> DataFrame:
    """The rows of the five reports as (report, position, label, play_count)."""
    parts = [
        ("top_songs", songs, F.col("title"), [F.desc("play_count"), F.asc("title")]),
        ("top_users", users, F.col("user_id").cast("string"), [F.desc("play_count"), F.asc("user_id")]),
        ("top_artists", artists, F.col("artist_name"), [F.desc("play_count"), F.asc("artist_name")]),
        ("top_locations", locations, F.col("location"), [F.desc("play_count"), F.asc("location")]),
        ("plays_by_weekday", weekdays, F.col("weekday_name"), [F.asc("weekday")]),
    ]
    out = None
    for name, df, label, order in parts:
        # Each report has at most ten rows, so this window runs over ten rows.
        ranked = df.select(
            F.lit(name).alias("report"),
            F.row_number().over(Window.orderBy(*order)).alias("position"),
            label.alias("label"),
            F.col("play_count"),
        )
        out = ranked if out is None else out.unionByName(ranked)
    return out


def report_stored_star(tables: dict[str, DataFrame]) -> DataFrame:
    """The five standard reports over stored star tables, as ``run_reports_from`` gives them."""
    fact = tables["fact_songplays"]
    return _in_one_result(
        top_songs(fact, tables["dim_songs"]),
        top_users(fact, tables["dim_users"]),
        top_artists(fact, tables["dim_artists"]),
        top_locations(fact),
        plays_by_weekday(fact, tables["dim_times"]),
    )


def report_stored_star_job(spark: SparkSession, star_dir: str) -> DataFrame:
    """Report on the star stored in ``star_dir``; nothing is loaded, rebuilt or written."""
    return report_stored_star(read_star(spark, star_dir))


def run_reports_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All five standard reports in one result."""
    return run_reports_from(*_sources(spark, source_dir))


# ---------------------------------------------------------------- further reports


def plays_by_hour_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matched plays per hour of the day."""
    pl, sc = _sources(spark, source_dir)
    return star.fact_counts(pl, sc, play_keys={"hour": hour_of("start_time")}).orderBy("hour")


def plays_by_weekday_hour_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matched plays for every (weekday, hour): the listening heat map."""
    pl, sc = _sources(spark, source_dir)
    keys = {"weekday": weekday_sunday0("start_time"), "hour": hour_of("start_time")}
    return star.fact_counts(pl, sc, play_keys=keys).orderBy("weekday", "hour")


def plays_by_level_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matched plays and listeners per level, with each level's share of all plays."""
    pl, sc = _sources(spark, source_dir)
    per = star.fact_counts(pl, sc, play_keys=["level", "user_id"], count_col="n")
    by_level = per.groupBy("level").agg(F.sum("n").alias("play_count"), F.count(F.lit(1)).alias("listeners"))
    total = Window.partitionBy()
    # One row per level value: the share divides by the sum over those few rows.
    return by_level.select(
        "level", "play_count", "listeners", (F.col("play_count") / F.sum("play_count").over(total)).alias("share")
    )


def top_songs_per_location_job(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """The k most played song ids in each listener location (ties by song_id)."""
    pl, sc = _sources(spark, source_dir)
    per = star.fact_counts(pl, sc, play_keys=["location"], catalog_keys=["song_id"])
    w = Window.partitionBy("location").orderBy(F.desc("play_count"), F.asc("song_id"))
    ranked = per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("location", "rank", "song_id", "play_count")


def weekly_song_chart_job(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Weekly top-k song ids, each with its rank in the previous week's chart."""
    pl, sc = _sources(spark, source_dir)
    per = star.fact_counts(pl, sc, play_keys={"week_start": week_monday("start_time")}, catalog_keys=["song_id"])
    w = Window.partitionBy("week_start").orderBy(F.desc("play_count"), F.asc("song_id"))
    chart = per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    prev = chart.select(
        F.date_add("week_start", 7).alias("week_start"), "song_id", F.col("rank").alias("previous_rank")
    )
    return chart.join(prev, ["week_start", "song_id"], "left").select(
        "week_start", "rank", "song_id", "play_count", "previous_rank"
    )


def artist_reach_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per artist id: matched plays, distinct listeners and locations, first and last play."""
    pl, sc = _sources(spark, source_dir)
    plays = star.fact_play_rows(pl)
    recs = star.fact_catalog_rows(sc)
    p = plays.groupBy("user_id", "location", "song", "artist").agg(
        F.count(F.lit(1)).alias("n"), F.min("start_time").alias("first"), F.max("start_time").alias("last")
    )
    c = recs.groupBy("artist_id", "title", "artist_name").agg(F.count(F.lit(1)).alias("m"))
    j = p.join(c, (p["song"] == c["title"]) & (p["artist"] == c["artist_name"]))
    span = [F.min("first").alias("first"), F.max("last").alias("last")]
    reach = checkpointed(j.groupBy("artist_id", "user_id", "location").agg(F.sum(F.col("n") * F.col("m")).alias("plays"), *span))
    listeners = reach.groupBy("artist_id", "user_id").agg(F.sum("plays").alias("plays"), *span).groupBy("artist_id").agg(
        F.sum("plays").alias("plays"),
        F.count(F.lit(1)).alias("listeners"),
        F.min("first").alias("first_play"),
        F.max("last").alias("last_play"),
    )
    locations = reach.select("artist_id", "location").distinct().groupBy("artist_id").agg(F.count("location").alias("locations"))
    return listeners.join(locations, "artist_id").select("artist_id", "plays", "listeners", "locations", "first_play", "last_play")


def unplayed_songs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog song ids with no matched play, with their smallest title and artist id."""
    pl, sc = _sources(spark, source_dir)
    played = star.fact_counts(pl, sc, catalog_keys=["song_id"]).select("song_id")
    songs = star.dim_songs(sc).kept
    return (
        songs.join(played, "song_id", "left_anti")
        .groupBy("song_id")
        .agg(F.min("title").alias("title"), F.min("artist_id").alias("artist_id"))
    )


def duration_mismatches_job(spark: SparkSession, source_dir: str, tolerance: float = 2.0) -> DataFrame:
    """Per song id, matched plays whose logged length is within, outside or unknown against the
    catalog duration."""
    pl, sc = _sources(spark, source_dir)
    per = star.fact_counts(pl, sc, play_keys=["length"], catalog_keys=["song_id", "duration"], count_col="n")
    diff = F.abs(F.col("length") - F.col("duration").cast("double"))
    unknown = F.col("length").isNull() | F.col("duration").isNull()
    return per.groupBy("song_id").agg(
        F.sum("n").alias("matched"),
        F.sum(F.when(~unknown & (diff < tolerance), F.col("n")).otherwise(0)).alias("within"),
        F.sum(F.when(~unknown & (diff >= tolerance), F.col("n")).otherwise(0)).alias("outside"),
        F.sum(F.when(unknown, F.col("n")).otherwise(0)).alias("unknown"),
    )


# ---------------------------------------------------------------- equivalent SQL (DuckDB)
# The reports as plain SQL over the staged tables; the tests compare the jobs with them.

TOP_SONGS_SQL = f"""WITH {star.FACT_CTE}, {star.SONGS_CTE}
SELECT s.title, count(*) AS play_count FROM fact f JOIN dim_songs s ON f.song_id = s.song_id
GROUP BY s.title ORDER BY play_count DESC, s.title LIMIT 10"""

TOP_USERS_SQL = f"""WITH {star.FACT_CTE}, {star.USERS_LATEST_CTE}
SELECT u.user_id, u.first_name, u.last_name, count(*) AS play_count FROM fact f JOIN dim_users u ON f.user_id = u.user_id
GROUP BY u.user_id, u.first_name, u.last_name ORDER BY play_count DESC, u.user_id LIMIT 10"""

TOP_ARTISTS_SQL = f"""WITH {star.FACT_CTE}, {star.ARTISTS_CTE}
SELECT a.artist_name, count(*) AS play_count FROM fact f JOIN dim_artists a ON f.artist_id = a.artist_id
GROUP BY a.artist_name ORDER BY play_count DESC, a.artist_name LIMIT 10"""

TOP_LOCATIONS_SQL = f"""WITH {star.FACT_CTE}
SELECT location, count(*) AS play_count FROM fact GROUP BY location ORDER BY play_count DESC, location LIMIT 10"""

PLAYS_BY_WEEKDAY_SQL = f"""WITH {star.FACT_CTE}, {star.TIMES_CTE}
SELECT t.weekday, dayname(t.start_time) AS weekday_name, count(*) AS play_count
FROM fact f JOIN dim_times t ON f.start_time = t.start_time
GROUP BY t.weekday, weekday_name ORDER BY t.weekday"""

RUN_REPORTS_SQL = f"""WITH {star.FACT_CTE}, {star.SONGS_CTE}, {star.USERS_LATEST_CTE}, {star.ARTISTS_CTE}, {star.TIMES_CTE},
songs AS (SELECT s.title AS label, count(*) AS play_count FROM fact f JOIN dim_songs s ON f.song_id = s.song_id GROUP BY s.title),
users AS (SELECT u.user_id, count(*) AS play_count FROM fact f JOIN dim_users u ON f.user_id = u.user_id GROUP BY u.user_id, u.first_name, u.last_name),
artists AS (SELECT a.artist_name AS label, count(*) AS play_count FROM fact f JOIN dim_artists a ON f.artist_id = a.artist_id GROUP BY a.artist_name),
locations AS (SELECT location AS label, count(*) AS play_count FROM fact GROUP BY location),
weekdays AS (SELECT t.weekday, dayname(t.start_time) AS label, count(*) AS play_count FROM fact f JOIN dim_times t ON f.start_time = t.start_time GROUP BY t.weekday, label),
ranked AS (
    SELECT 'top_songs' AS report, CAST(row_number() OVER (ORDER BY play_count DESC, label) AS INTEGER) AS position, label, play_count FROM songs
    UNION ALL SELECT 'top_users', CAST(row_number() OVER (ORDER BY play_count DESC, user_id) AS INTEGER), CAST(user_id AS VARCHAR), play_count FROM users
    UNION ALL SELECT 'top_artists', CAST(row_number() OVER (ORDER BY play_count DESC, label) AS INTEGER), label, play_count FROM artists
    UNION ALL SELECT 'top_locations', CAST(row_number() OVER (ORDER BY play_count DESC, label) AS INTEGER), label, play_count FROM locations
    UNION ALL SELECT 'plays_by_weekday', CAST(row_number() OVER (ORDER BY weekday) AS INTEGER), label, play_count FROM weekdays
)
SELECT * FROM ranked WHERE position <= 10"""

PLAYS_BY_HOUR_SQL = f"""WITH {star.FACT_CTE}, {star.TIMES_CTE}
SELECT t.hour, count(*) AS play_count FROM fact f JOIN dim_times t ON f.start_time = t.start_time GROUP BY t.hour"""

PLAYS_BY_WEEKDAY_HOUR_SQL = f"""WITH {star.FACT_CTE}, {star.TIMES_CTE}
SELECT t.weekday, t.hour, count(*) AS play_count FROM fact f JOIN dim_times t ON f.start_time = t.start_time
GROUP BY t.weekday, t.hour"""

PLAYS_BY_LEVEL_SQL = f"""WITH {star.FACT_CTE}
SELECT level, count(*) AS play_count, count(DISTINCT user_id) AS listeners,
       count(*) / (SELECT count(*) FROM fact) AS share
FROM fact GROUP BY level"""

TOP_SONGS_PER_LOCATION_SQL = f"""WITH {star.FACT_CTE}, per AS (
    SELECT location, song_id, count(*) AS play_count FROM fact GROUP BY location, song_id
), ranked AS (
    SELECT location, CAST(row_number() OVER (PARTITION BY location ORDER BY play_count DESC, song_id) AS INTEGER) AS rank,
           song_id, play_count FROM per
)
SELECT * FROM ranked WHERE rank <= 3"""

WEEKLY_SONG_CHART_SQL = f"""WITH {star.FACT_CTE}, per AS (
    SELECT CAST(date_trunc('week', start_time) AS DATE) AS week_start, song_id, count(*) AS play_count
    FROM fact GROUP BY week_start, song_id
), chart AS (
    SELECT week_start, CAST(row_number() OVER (PARTITION BY week_start ORDER BY play_count DESC, song_id) AS INTEGER) AS rank,
           song_id, play_count FROM per
), top AS (SELECT * FROM chart WHERE rank <= 10)
SELECT a.week_start, a.rank, a.song_id, a.play_count, b.rank AS previous_rank
FROM top a LEFT JOIN top b ON b.song_id = a.song_id AND b.week_start = a.week_start - INTERVAL 7 DAY"""

ARTIST_REACH_SQL = f"""WITH {star.FACT_CTE}
SELECT artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners, count(DISTINCT location) AS locations,
       min(start_time) AS first_play, max(start_time) AS last_play
FROM fact GROUP BY artist_id"""

UNPLAYED_SONGS_SQL = f"""WITH {star.FACT_CTE}, {star.SONGS_CTE}
SELECT song_id, min(title) AS title, min(artist_id) AS artist_id FROM dim_songs
WHERE song_id NOT IN (SELECT song_id FROM fact) GROUP BY song_id"""

DURATION_MISMATCHES_SQL = f"""WITH {star.FACT_CTE}
SELECT song_id, count(*) AS matched,
       count(*) FILTER (WHERE abs(length - CAST(duration AS DOUBLE)) < 2.0) AS within,
       count(*) FILTER (WHERE abs(length - CAST(duration AS DOUBLE)) >= 2.0) AS outside,
       count(*) FILTER (WHERE length IS NULL OR duration IS NULL) AS unknown
FROM fact GROUP BY song_id"""
