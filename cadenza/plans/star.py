"""The star schema: one song-play fact and four dimensions.

Each builder is a function from staged DataFrames to DataFrames.  A builder
produces candidate rows, keeps those that pass the table's rules and sets the
others aside in a quarantine frame that lists the broken rules.

* The fact pairs every play by a known listener with every catalog record of
  exactly equal title and artist name (case, blanks and Unicode as stored),
  so repeated plays and repeated catalog records each yield their own row.
* ``fact_counts`` answers "how many fact rows per group" without building the
  fact: plays are first counted per (group, song, artist) and catalog records
  per (group, title, artist name), and only those counts are joined.  The
  result equals grouping the fact, but the join sees one row per distinct
  song instead of one per play, so a hit song no longer lands thousands of
  times in one join task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.rules import broken_rules, passes, rules_of
from cadenza.functions.time import calendar_parts, epoch_ms_to_timestamp
from cadenza.operators.latest import latest_per_key
from cadenza.operators.numbering import number_rows
from cadenza.schemas import (
    DIM_ARTISTS,
    DIM_SONGS,
    DIM_USERS,
    FACT_ORDER,
    FACT_SONGPLAYS,
    NEXT_SONG,
    TableSpec,
)

PLAY_SIDE = ("start_time", "user_id", "level", "session_id", "location", "user_agent")
CATALOG_SIDE = ("song_id", "artist_id")
FACT_COLUMNS = FACT_SONGPLAYS.names[1:]
USER_COLUMNS = DIM_USERS.names


@dataclass
class Split:
    """Rows that pass a table's rules, and those set aside with the rules they break."""

    kept: DataFrame
    quarantined: DataFrame


def split_by_rules(df: DataFrame, spec: TableSpec) -> Split:
    rules = rules_of(spec, df.columns)
    ok = passes(rules)
    return Split(df.filter(ok), df.filter(~ok).withColumn("broken_rules", broken_rules(rules)))


def song_plays(play_log: DataFrame) -> DataFrame:
    """Plays: rows of page exactly 'NextSong' by a known listener."""
    return play_log.filter((F.col("page") == NEXT_SONG) & F.col("user_id").isNotNull())


def play_rows(play_log: DataFrame) -> DataFrame:
    """Plays with their fact ``start_time``."""
    return song_plays(play_log).withColumn("start_time", epoch_ms_to_timestamp("ts"))


def fact_play_rows(play_log: DataFrame) -> DataFrame:
    """Plays, with ``start_time``, whose fact columns pass the fact's rules."""
    return play_rows(play_log).filter(passes(rules_of(FACT_SONGPLAYS, list(PLAY_SIDE))))


def fact_catalog_rows(catalog: DataFrame) -> DataFrame:
    """Catalog records whose song and artist ids pass the fact's rules."""
    return catalog.filter(passes(rules_of(FACT_SONGPLAYS, list(CATALOG_SIDE))))


def _match(plays: DataFrame, catalog: DataFrame, tolerance: float | None) -> Column:
    cond = (plays["song"] == catalog["title"]) & (plays["artist"] == catalog["artist_name"])
    if tolerance is not None:
        cond = cond & (F.abs(plays["length"] - catalog["duration"].cast("double")) < F.lit(tolerance))
    return cond


def fact_candidates(play_log: DataFrame, catalog: DataFrame, tolerance: float | None = None) -> DataFrame:
    """Every (play, matching catalog record) pair, as fact columns, before the rules."""
    return fact_candidates_from(play_rows(play_log), catalog, tolerance)


def fact_split(
    play_log: DataFrame,
    catalog: DataFrame,
    tolerance: float | None = None,
    materialize: Callable[[DataFrame], DataFrame] | None = None,
) -> Split:
    """Fact rows without ids, and the quarantined candidates.

    ``materialize`` (for example a checkpoint) is applied to the matched rows, so that the table and
    its quarantine come from one pass over the log."""
    return split_by_rules(_once(fact_candidates(play_log, catalog, tolerance), materialize), FACT_SONGPLAYS)


def fact_candidates_from(plays: DataFrame, catalog: DataFrame, tolerance: float | None = None, also: Sequence[str] = ()) -> DataFrame:
    """Fact columns of every match of ``plays`` (with ``start_time``), and the columns ``also`` of the play."""
    p = plays.alias("p")
    c = catalog.alias("c")
    return p.join(c, _match(p, c, tolerance), "inner").select(
        *[F.col(f"p.{x}") if x in PLAY_SIDE else F.col(f"c.{x}") for x in FACT_COLUMNS], *[F.col(f"p.{x}") for x in also]
    )


def number_fact(kept: DataFrame, start: int = 0, partitions: int | None = None) -> DataFrame:
    """Number fact rows from ``start`` in the fact order; columns in table order."""
    numbered = number_rows(kept.select(*FACT_ORDER), FACT_ORDER, "songplay_id", start=start, partitions=partitions)
    return numbered.select(*FACT_SONGPLAYS.names)


def fact_songplays(
    play_log: DataFrame,
    catalog: DataFrame,
    tolerance: float | None = None,
    partitions: int | None = None,
    materialize: Callable[[DataFrame], DataFrame] | None = None,
) -> Split:
    """The fact with ``songplay_id`` numbering kept rows 0 to n-1, and its quarantine."""
    s = fact_split(play_log, catalog, tolerance, materialize)
    return Split(number_fact(s.kept, partitions=partitions), s.quarantined)


def latest_plays(play_log: DataFrame) -> DataFrame:
    """Each listener's latest play: greatest ts (null last), then level descending, then names and
    gender ascending, nulls last.  Columns user_id, ts, level, first_name, last_name, gender."""
    return latest_per_key(song_plays(play_log), "user_id", "ts", desc=["level"], asc=["first_name", "last_name", "gender"])


def user_candidates(play_log: DataFrame) -> DataFrame:
    """User rows from each listener's latest play, before the rules."""
    return latest_plays(play_log).select(*USER_COLUMNS)


def _once(df: DataFrame, materialize: Callable[[DataFrame], DataFrame] | None) -> DataFrame:
    return df if materialize is None else materialize(df)


def dim_users_latest(play_log: DataFrame, materialize: Callable[[DataFrame], DataFrame] | None = None) -> Split:
    """One user row per listener from the latest play.  ``materialize`` (for example a checkpoint)
    is applied to the candidate rows, so that writing the kept rows and the quarantine does not
    aggregate all plays twice."""
    return split_by_rules(_once(user_candidates(play_log), materialize), DIM_USERS)


def dim_users_distinct(play_log: DataFrame) -> Split:
    """Every distinct user tuple seen in a play (a listener on two levels gives two rows)."""
    return split_by_rules(song_plays(play_log).select(*USER_COLUMNS).distinct(), DIM_USERS)


def dim_songs(catalog: DataFrame) -> Split:
    """Catalog records with a song id, duplicates kept."""
    return split_by_rules(catalog.filter(F.col("song_id").isNotNull()).select(*DIM_SONGS.names), DIM_SONGS)


def dim_artists(catalog: DataFrame, materialize: Callable[[DataFrame], DataFrame] | None = None) -> Split:
    """Distinct artist tuples with an artist id: one row per variant of name, location and place."""
    rows = (
        catalog.filter(F.col("artist_id").isNotNull())
        .select(
            "artist_id",
            "artist_name",
            "artist_location",
            F.col("artist_latitude").alias("latitude"),
            F.col("artist_longitude").alias("longitude"),
        )
        .distinct()
    )
    return split_by_rules(_once(rows, materialize), DIM_ARTISTS)


def event_times(play_log: DataFrame, *by: str) -> DataFrame:
    """Distinct event times of all activity rows with a ts, any page; with ``by``, for each value of these columns."""
    return play_log.filter(F.col("ts").isNotNull()).select(epoch_ms_to_timestamp("ts").alias("start_time"), *by).distinct()


def time_candidates(play_log: DataFrame) -> DataFrame:
    """Calendar rows before numbering."""
    return event_times(play_log).select("start_time", *calendar_parts("start_time"))


def dim_times(play_log: DataFrame, partitions: int | None = None) -> DataFrame:
    """The calendar, ``time_id`` numbering distinct start times 0 to n-1 in ascending order."""
    times = event_times(play_log)
    numbered = number_rows(times, ["start_time"], "time_id", partitions=partitions, distinct=True)
    return numbered.select("time_id", "start_time", *calendar_parts("start_time"))


@dataclass
class Star:
    fact_songplays: Split
    dim_users: Split
    dim_songs: Split
    dim_artists: Split
    dim_times: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "fact_songplays": self.fact_songplays.kept,
            "dim_users": self.dim_users.kept,
            "dim_songs": self.dim_songs.kept,
            "dim_artists": self.dim_artists.kept,
            "dim_times": self.dim_times,
        }

    def quarantines(self) -> dict[str, DataFrame]:
        return {
            "fact_songplays": self.fact_songplays.quarantined,
            "dim_users": self.dim_users.quarantined,
            "dim_songs": self.dim_songs.quarantined,
            "dim_artists": self.dim_artists.quarantined,
        }


def build_star(
    play_log: DataFrame,
    catalog: DataFrame,
    partitions: int | None = None,
    materialize: Callable[[DataFrame], DataFrame] | None = None,
) -> Star:
    """All five star tables from staged activity records and the staged catalog.  ``materialize``
    is applied to the candidates that feed both a table and its quarantine."""
    return Star(
        fact_songplays(play_log, catalog, partitions=partitions, materialize=materialize),
        dim_users_latest(play_log, materialize),
        dim_songs(catalog),
        dim_artists(catalog, materialize),
        dim_times(play_log, partitions=partitions),
    )


def _named(keys: Sequence[str] | Mapping[str, Column]) -> list[Column]:
    if isinstance(keys, Mapping):
        return [c.alias(n) for n, c in keys.items()]
    return [F.col(k) for k in keys]


def play_counts(play_log: DataFrame, play_keys: Sequence[str] | Mapping[str, Column] = ()) -> DataFrame:
    """Plays passing the fact's play-side rules, counted per (play keys, song, artist) as ``_n``."""
    plays = fact_play_rows(play_log)
    return plays.groupBy(*_named(play_keys), F.col("song").alias("_song"), F.col("artist").alias("_artist")).agg(
        F.count(F.lit(1)).alias("_n")
    )


def counts_from(
    counted_plays: DataFrame,
    catalog: DataFrame,
    play_keys: Sequence[str] = (),
    catalog_keys: Sequence[str] | Mapping[str, Column] = (),
    count_col: str = "play_count",
) -> DataFrame:
    """Fact rows per (play keys, catalog keys) from plays already counted by ``play_counts``
    (whose keys include ``play_keys``)."""
    p = counted_plays
    if set(p.columns) != set(play_keys) | {"_song", "_artist", "_n"}:
        p = p.groupBy(*play_keys, "_song", "_artist").agg(F.sum("_n").alias("_n"))
    recs = fact_catalog_rows(catalog)
    c = recs.groupBy(*_named(catalog_keys), F.col("title").alias("_title"), F.col("artist_name").alias("_artist_name")).agg(
        F.count(F.lit(1)).alias("_m")
    )
    joined = p.join(c, (p["_song"] == c["_title"]) & (p["_artist"] == c["_artist_name"]), "inner")
    key_names = list(play_keys) + _keys(catalog_keys)
    return joined.groupBy(*key_names).agg(F.sum(F.col("_n") * F.col("_m")).alias(count_col))


def fact_counts(
    play_log: DataFrame,
    catalog: DataFrame,
    play_keys: Sequence[str] | Mapping[str, Column] = (),
    catalog_keys: Sequence[str] | Mapping[str, Column] = (),
    count_col: str = "play_count",
) -> DataFrame:
    """Number of fact rows per (play keys, catalog keys), counted without building the fact.

    ``play_keys`` are expressions over the play's fact columns (``start_time``, ``user_id``,
    ``level``, ``session_id``, ``location``, ``user_agent``, plus the raw play columns);
    ``catalog_keys`` over catalog columns.  Rule breakers are excluded as in the fact.
    """
    return counts_from(play_counts(play_log, play_keys), catalog, _keys(play_keys), catalog_keys, count_col)


def _keys(keys: Sequence[str] | Mapping[str, Column]) -> list[str]:
    return list(keys.keys()) if isinstance(keys, Mapping) else list(keys)


# ---------------------------------------------------------------- equivalent SQL (DuckDB)
# The same tables written as plain SQL over the staged tables play_log and song_catalog;
# the tests compare the builders with these statements.

START_TIME_SQL = "make_timestamp(CAST(ts AS BIGINT) * 1000)"

PLAYS_CTE = "plays AS (SELECT * FROM play_log WHERE page = 'NextSong' AND user_id IS NOT NULL)"

FACT_RULES_SQL = (
    "start_time IS NOT NULL AND user_id IS NOT NULL AND level IS NOT NULL AND length(level) <= 10"
    " AND song_id IS NOT NULL AND length(song_id) <= 50 AND artist_id IS NOT NULL AND length(artist_id) <= 50"
    " AND session_id IS NOT NULL AND location IS NOT NULL AND length(location) <= 255"
    " AND user_agent IS NOT NULL AND length(user_agent) <= 255"
)


def fact_cte_sql(tolerance: float | None = None) -> str:
    extra = "" if tolerance is None else f" AND abs(p.length - CAST(c.duration AS DOUBLE)) < {tolerance}"
    return f"""fact_candidates AS (
    SELECT make_timestamp(CAST(p.ts AS BIGINT) * 1000) AS start_time, p.user_id, p.level, c.song_id, c.artist_id,
           p.session_id, p.location, p.user_agent, p.length, c.duration
    FROM play_log p JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name{extra}
    WHERE p.page = 'NextSong' AND p.user_id IS NOT NULL
), fact AS (SELECT * FROM fact_candidates WHERE {FACT_RULES_SQL})"""


FACT_CTE = fact_cte_sql()

FACT_SELECT_SQL = """SELECT row_number() OVER (ORDER BY start_time, user_id, session_id, song_id, artist_id, level,
           location, user_agent) - 1 AS songplay_id,
       start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM fact"""

FACT_SONGPLAYS_SQL = f"WITH {FACT_CTE}\n{FACT_SELECT_SQL}"

FACT_SONGPLAYS_TOLERANCE_SQL = f"WITH {fact_cte_sql(2.0)}\n{FACT_SELECT_SQL}"

USER_RULES_SQL = (
    "first_name IS NOT NULL AND length(first_name) <= 20 AND last_name IS NOT NULL AND length(last_name) <= 20"
    " AND gender IS NOT NULL AND length(gender) <= 1 AND level IS NOT NULL AND length(level) <= 10"
    " AND user_id IS NOT NULL"
)

USERS_LATEST_CTE = f"""{PLAYS_CTE}, user_ranked AS (
    SELECT user_id, first_name, last_name, gender, level,
           row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, level DESC NULLS LAST,
               first_name ASC NULLS LAST, last_name ASC NULLS LAST, gender ASC NULLS LAST) AS rn
    FROM plays
), dim_users AS (
    SELECT user_id, first_name, last_name, gender, level FROM user_ranked WHERE rn = 1 AND {USER_RULES_SQL}
)"""

DIM_USERS_LATEST_SQL = f"WITH {USERS_LATEST_CTE}\nSELECT * FROM dim_users"

DIM_USERS_DISTINCT_SQL = f"""WITH {PLAYS_CTE}
SELECT DISTINCT user_id, first_name, last_name, gender, level FROM plays WHERE {USER_RULES_SQL}"""

SONGS_CTE = """dim_songs AS (
    SELECT song_id, title, artist_id, year, duration FROM song_catalog
    WHERE song_id IS NOT NULL AND length(song_id) <= 50 AND title IS NOT NULL AND length(title) <= 255
      AND artist_id IS NOT NULL AND length(artist_id) <= 50 AND duration IS NOT NULL
)"""

DIM_SONGS_SQL = f"WITH {SONGS_CTE}\nSELECT * FROM dim_songs"

ARTISTS_CTE = """dim_artists AS (
    SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude AS latitude, artist_longitude AS longitude
    FROM song_catalog
    WHERE artist_id IS NOT NULL AND length(artist_id) <= 50 AND artist_name IS NOT NULL
      AND length(artist_name) <= 255 AND (artist_location IS NULL OR length(artist_location) <= 255)
)"""

DIM_ARTISTS_SQL = f"WITH {ARTISTS_CTE}\nSELECT * FROM dim_artists"

TIMES_CTE = f"""event_times AS (
    SELECT DISTINCT {START_TIME_SQL} AS start_time FROM play_log WHERE ts IS NOT NULL
), dim_times AS (
    SELECT row_number() OVER (ORDER BY start_time) - 1 AS time_id, start_time,
           CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
           CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
           CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday
    FROM event_times
)"""

DIM_TIMES_SQL = f"WITH {TIMES_CTE}\nSELECT * FROM dim_times"
