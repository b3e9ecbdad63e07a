"""Data-quality jobs: rule audits, key audits and diagnostics of the raw inputs.

The star tables declare keys and required columns that parquet does not
enforce, so these jobs count what breaks them.  The diagnostics explain
where fact counts come from: plays that match no catalog record, artist ids
with several names, and (title, artist) pairs with several song ids.

Every count over fact candidates is taken from per-(song, artist) counts of
plays and catalog records, never from the multiplied pairs themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.rules import Rule, rules_of
from cadenza.functions.time import epoch_ms_to_timestamp, file_date
from cadenza.operators.copies import distinct_rows, part_copies
from cadenza.plans import star
from cadenza.plans.warehouse import read_star, store_star
from cadenza.schemas import (
    DIM_ARTISTS,
    DIM_SONGS,
    DIM_TIMES,
    DIM_USERS,
    FACT_SONGPLAYS,
    PLAY_LOG_COLUMNS,
)
from cadenza.storage import checkpointed, fresh_dir, read_source, table_path, write_parquet

def _sources(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_source(spark, source_dir, "play_log"), read_source(spark, source_dir, "song_catalog")


def _rule_rows(totals: DataFrame, rules: list[Rule]) -> DataFrame:
    """Turn a one-row frame of per-rule totals (columns r0, r1, ...) into one row per rule."""
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(r.table_name).alias("table_name"),
                    F.lit(r.column_name).alias("column_name"),
                    F.lit(r.rule).alias("rule"),
                    F.lit(r.max_length).cast("int").alias("max_length"),
                    F.coalesce(F.col(f"r{i}"), F.lit(0)).cast("long").alias("violations"),
                )
                for i, r in enumerate(rules)
            ]
        )
    )
    return totals.select(rows.alias("x")).select("x.*")


def audit_rules(df: DataFrame, rules: list[Rule], weight: Column | None = None) -> DataFrame:
    """Violations of each rule over ``df`` in one aggregation; ``weight`` counts a row several times."""
    w = F.lit(1) if weight is None else weight
    totals = df.agg(*[F.sum(F.when(r.broken(), w).otherwise(0)).alias(f"r{i}") for i, r in enumerate(rules)])
    return _rule_rows(totals, rules)


def audit_fact_rules(play_log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rule violations among fact candidates, counted from pre-aggregated plays and catalog records."""
    rules = rules_of(FACT_SONGPLAYS)
    play_rules = [r for r in rules if r.column_name in star.PLAY_SIDE]
    cat_rules = [r for r in rules if r.column_name in star.CATALOG_SIDE]
    plays = star.play_rows(play_log)
    p = plays.groupBy(
        F.col("song").alias("_song"), F.col("artist").alias("_artist"), *[r.broken().alias(f"p{i}") for i, r in enumerate(play_rules)]
    ).agg(F.count(F.lit(1)).alias("_n"))
    c = catalog.groupBy(
        F.col("title").alias("_title"),
        F.col("artist_name").alias("_artist_name"),
        *[r.broken().alias(f"c{i}") for i, r in enumerate(cat_rules)],
    ).agg(F.count(F.lit(1)).alias("_m"))
    j = p.join(c, (p["_song"] == c["_title"]) & (p["_artist"] == c["_artist_name"]))
    pairs = F.col("_n") * F.col("_m")
    aggs = []
    for r in rules:
        if r.column_name in star.PLAY_SIDE:
            flag = F.col(f"p{play_rules.index(r)}")
        else:
            flag = F.col(f"c{cat_rules.index(r)}")
        aggs.append(F.sum(F.when(flag, pairs).otherwise(0)).alias(f"r{len(aggs)}"))
    return _rule_rows(j.agg(*aggs), rules)


def audit_constraints(play_log: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per required-column and length rule of the five star tables, with the number of
    candidate rows (before quarantine) that break it."""
    parts = [
        audit_fact_rules(play_log, catalog),
        audit_rules(star.user_candidates(play_log), rules_of(DIM_USERS)),
        audit_rules(catalog.filter(F.col("song_id").isNotNull()).select(*DIM_SONGS.names), rules_of(DIM_SONGS)),
        audit_rules(
            catalog.filter(F.col("artist_id").isNotNull())
            .select(
                "artist_id",
                "artist_name",
                "artist_location",
                F.col("artist_latitude").alias("latitude"),
                F.col("artist_longitude").alias("longitude"),
            )
            .distinct(),
            rules_of(DIM_ARTISTS),
        ),
        audit_rules(star.time_candidates(play_log), rules_of(DIM_TIMES)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_constraints_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit_constraints(*_sources(spark, source_dir))


KEYS = {
    "fact_songplays": "songplay_id",
    "dim_users": "user_id",
    "dim_songs": "song_id",
    "dim_artists": "artist_id",
    "dim_times": "time_id",
}


def audit_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values stored more than once, per star table: (table_name, key_value, copies)."""
    out = None
    for name, key in KEYS.items():
        dup = (
            tables[name]
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1)
            .select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("key_value"), "copies")
        )
        out = dup if out is None else out.unionByName(dup)
    return out


def audit_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose user, song or artist id is missing from the stored dimension."""
    fact = tables["fact_songplays"]
    out = None
    for col, dim in (("user_id", "dim_users"), ("song_id", "dim_songs"), ("artist_id", "dim_artists")):
        keys = tables[dim].select(col).distinct()
        miss = fact.join(keys, col, "left_anti").select(
            "songplay_id", F.lit(col).alias("column_name"), F.col(col).cast("string").alias("missing_value")
        )
        out = miss if out is None else out.unionByName(miss)
    return out


def _stored_star(spark: SparkSession, source_dir: str, warehouse_dir: str | None) -> dict[str, DataFrame]:
    """The star stored in ``warehouse_dir``, as it is; without one, a star built from the sources."""
    if warehouse_dir is None:
        warehouse_dir = fresh_dir(spark, "star-audit")
        store_star(star.build_star(*_sources(spark, source_dir), materialize=checkpointed), warehouse_dir)
    return read_star(spark, warehouse_dir)


def audit_primary_keys_job(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Report duplicated key values of the star stored in ``warehouse_dir``, or of a new one."""
    return audit_primary_keys(_stored_star(spark, source_dir, warehouse_dir))


def audit_foreign_keys_job(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Report fact references missing from the dimensions of the star stored in ``warehouse_dir``, or of a new one."""
    return audit_foreign_keys(_stored_star(spark, source_dir, warehouse_dir))


def loosened(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def unmatched_plays(play_log: DataFrame, catalog: DataFrame) -> DataFrame:
    """(song, artist) spellings of plays with no exactly matching catalog record, with their play
    count and whether a match exists after trimming and lower-casing."""
    pairs = star.song_plays(play_log).groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    exact = catalog.select(F.col("title").alias("song"), F.col("artist_name").alias("artist")).distinct()
    unmatched = pairs.join(exact, (pairs["song"] == exact["song"]) & (pairs["artist"] == exact["artist"]), "left_anti")
    loose = catalog.select(loosened(F.col("title")).alias("_ls"), loosened(F.col("artist_name")).alias("_la")).distinct()
    flagged = unmatched.join(
        loose, (loosened(unmatched["song"]) == loose["_ls"]) & (loosened(unmatched["artist"]) == loose["_la"]), "left"
    )
    return flagged.select("song", "artist", "plays", F.col("_ls").isNotNull().alias("near_match"))


def unmatched_plays_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return unmatched_plays(*_sources(spark, source_dir))


def duplicate_log_records(play_log: DataFrame) -> DataFrame:
    """Distinct activity records (all columns equal, nulls equal) that occur more than once."""
    cols = [F.col(c) for c in play_log.columns]
    _, repeated = part_copies(play_log)
    return repeated.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def duplicate_log_records_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_log_records(read_source(spark, source_dir, "play_log"))


def dedupe_play_log(play_log: DataFrame, path: str) -> DataFrame:
    """Store each distinct activity record once; return the stored table."""
    return write_parquet(distinct_rows(play_log), path)


def dedupe_play_log_job(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    base = warehouse_dir or fresh_dir(spark, "dedupe")
    return dedupe_play_log(read_source(spark, source_dir, "play_log").select(*PLAY_LOG_COLUMNS), table_path(base, "staging_events"))


def late_arrivals(play_log: DataFrame) -> DataFrame:
    """Late records per (arrival date, days of delay): the log file's date after the event's."""
    rows = play_log.filter(F.col("ts").isNotNull()).select(
        F.to_date(epoch_ms_to_timestamp("ts")).alias("event_date"), file_date("log_file").alias("arrival_date")
    )
    late = rows.filter(F.col("arrival_date") > F.col("event_date"))
    return late.groupBy("arrival_date", F.datediff("arrival_date", "event_date").alias("lateness_days")).agg(
        F.count(F.lit(1)).alias("records")
    )


def late_arrivals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_arrivals(read_source(spark, source_dir, "play_log"))


def artist_name_variants(catalog: DataFrame) -> DataFrame:
    """Artist ids carrying at least two distinct names, with the sorted names."""
    names = catalog.filter(F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull()).select(
        "artist_id", "artist_name"
    ).distinct()
    grouped = names.groupBy("artist_id").agg(
        F.count(F.lit(1)).cast("int").alias("name_count"), F.array_sort(F.collect_list("artist_name")).alias("names")
    )
    return grouped.filter(F.col("name_count") >= 2)


def artist_name_variants_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return artist_name_variants(read_source(spark, source_dir, "song_catalog"))


def ambiguous_song_matches(play_log: DataFrame, catalog: DataFrame) -> DataFrame:
    """(title, artist_name) pairs with several song ids, and how many plays each pair matches."""
    ids = catalog.filter(F.col("song_id").isNotNull()).select("title", "artist_name", "song_id").distinct()
    pairs = ids.groupBy("title", "artist_name").agg(F.array_sort(F.collect_list("song_id")).alias("song_ids")).filter(
        F.size("song_ids") >= 2
    )
    plays = star.song_plays(play_log).groupBy("song", "artist").agg(F.count(F.lit(1)).alias("_n"))
    j = pairs.join(plays, (pairs["title"] == plays["song"]) & (pairs["artist_name"] == plays["artist"]), "left")
    return j.select("title", "artist_name", "song_ids", F.coalesce(F.col("_n"), F.lit(0)).alias("matched_plays"))


def ambiguous_song_matches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ambiguous_song_matches(*_sources(spark, source_dir))


def match_rate_by_day(play_log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per day: plays by known listeners, how many match a catalog record, and the rate."""
    plays = star.song_plays(play_log).filter(F.col("ts").isNotNull())
    per = plays.groupBy(F.to_date(epoch_ms_to_timestamp("ts")).alias("play_date"), "song", "artist").agg(
        F.count(F.lit(1)).alias("_n")
    )
    exact = catalog.select(F.col("title").alias("_t"), F.col("artist_name").alias("_a"), F.lit(True).alias("_hit")).distinct()
    j = per.join(exact, (per["song"] == exact["_t"]) & (per["artist"] == exact["_a"]), "left")
    day = j.groupBy("play_date").agg(
        F.sum("_n").alias("plays"), F.sum(F.when(F.col("_hit"), F.col("_n")).otherwise(0)).alias("matched")
    )
    return day.select("play_date", "plays", "matched", (F.col("matched") / F.col("plays")).alias("match_rate"))


def match_rate_by_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return match_rate_by_day(*_sources(spark, source_dir))


# ---------------------------------------------------------------- equivalent SQL (DuckDB)


def _rule_sql(r: Rule, source: str) -> str:
    if r.rule == "required":
        cond, limit = f"{r.column_name} IS NULL", "CAST(NULL AS INTEGER)"
    else:
        cond, limit = f"length({r.column_name}) > {r.max_length}", f"CAST({r.max_length} AS INTEGER)"
    return (
        f"SELECT '{r.table_name}' AS table_name, '{r.column_name}' AS column_name, '{r.rule}' AS rule,"
        f" {limit} AS max_length, count(*) FILTER (WHERE {cond}) AS violations FROM {source}"
    )


def _audit_constraints_sql() -> str:
    sources = {
        "fact_songplays": "fact_candidates",
        "dim_users": "user_candidates",
        "dim_songs": "song_candidates",
        "dim_artists": "artist_candidates",
        "dim_times": "dim_times",
    }
    selects = []
    for spec in (FACT_SONGPLAYS, DIM_USERS, DIM_SONGS, DIM_ARTISTS, DIM_TIMES):
        selects += [_rule_sql(r, sources[spec.name]) for r in rules_of(spec)]
    union = "\nUNION ALL ".join(selects)
    return f"""WITH {star.FACT_CTE}, {star.USERS_LATEST_CTE}, {star.TIMES_CTE},
user_candidates AS (SELECT user_id, first_name, last_name, gender, level FROM user_ranked WHERE rn = 1),
song_candidates AS (SELECT song_id, title, artist_id, year, duration FROM song_catalog WHERE song_id IS NOT NULL),
artist_candidates AS (
    SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude AS latitude, artist_longitude AS longitude
    FROM song_catalog WHERE artist_id IS NOT NULL
)
{union}"""


AUDIT_CONSTRAINTS_SQL = _audit_constraints_sql()

_STAR_CTES = f"""{star.FACT_CTE}, fact_ids AS ({star.FACT_SELECT_SQL}), {star.USERS_LATEST_CTE}, {star.SONGS_CTE},
{star.ARTISTS_CTE}, {star.TIMES_CTE}"""

AUDIT_PRIMARY_KEYS_SQL = f"""WITH {_STAR_CTES}
SELECT 'fact_songplays' AS table_name, CAST(songplay_id AS VARCHAR) AS key_value, count(*) AS copies
FROM fact_ids GROUP BY songplay_id HAVING count(*) > 1
UNION ALL SELECT 'dim_users', CAST(user_id AS VARCHAR), count(*) FROM dim_users GROUP BY user_id HAVING count(*) > 1
UNION ALL SELECT 'dim_songs', song_id, count(*) FROM dim_songs GROUP BY song_id HAVING count(*) > 1
UNION ALL SELECT 'dim_artists', artist_id, count(*) FROM dim_artists GROUP BY artist_id HAVING count(*) > 1
UNION ALL SELECT 'dim_times', CAST(time_id AS VARCHAR), count(*) FROM dim_times GROUP BY time_id HAVING count(*) > 1"""

AUDIT_FOREIGN_KEYS_SQL = f"""WITH {_STAR_CTES}
SELECT songplay_id, 'user_id' AS column_name, CAST(user_id AS VARCHAR) AS missing_value FROM fact_ids
WHERE user_id NOT IN (SELECT user_id FROM dim_users)
UNION ALL SELECT songplay_id, 'song_id', song_id FROM fact_ids WHERE song_id NOT IN (SELECT song_id FROM dim_songs)
UNION ALL SELECT songplay_id, 'artist_id', artist_id FROM fact_ids WHERE artist_id NOT IN (SELECT artist_id FROM dim_artists)"""

_LOOSE = "lower(regexp_replace({}, '^\\s+|\\s+$', '', 'g'))"

UNMATCHED_PLAYS_SQL = f"""WITH {star.PLAYS_CTE},
pairs AS (SELECT song, artist, count(*) AS plays FROM plays GROUP BY song, artist),
unmatched AS (
    SELECT * FROM pairs p
    WHERE NOT EXISTS (SELECT 1 FROM song_catalog c WHERE c.title = p.song AND c.artist_name = p.artist)
)
SELECT song, artist, plays,
       EXISTS (SELECT 1 FROM song_catalog c WHERE {_LOOSE.format('c.title')} = {_LOOSE.format('u.song')}
               AND {_LOOSE.format('c.artist_name')} = {_LOOSE.format('u.artist')}) AS near_match
FROM unmatched u"""

DUPLICATE_LOG_RECORDS_SQL = f"""SELECT {", ".join(PLAY_LOG_COLUMNS)}, count(*) AS copies
FROM play_log GROUP BY ALL HAVING count(*) > 1"""

DEDUPE_PLAY_LOG_SQL = f"SELECT DISTINCT {', '.join(PLAY_LOG_COLUMNS)} FROM play_log"

LATE_ARRIVALS_SQL = f"""WITH rows AS (
    SELECT CAST({star.START_TIME_SQL} AS DATE) AS event_date,
           CAST(regexp_extract(log_file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE) AS arrival_date
    FROM play_log WHERE ts IS NOT NULL
)
SELECT arrival_date, CAST(arrival_date - event_date AS INTEGER) AS lateness_days, count(*) AS records
FROM rows WHERE arrival_date > event_date GROUP BY 1, 2"""

ARTIST_NAME_VARIANTS_SQL = """SELECT artist_id, CAST(count(DISTINCT artist_name) AS INTEGER) AS name_count,
       list_sort(list(DISTINCT artist_name)) AS names
FROM song_catalog WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL
GROUP BY artist_id HAVING count(DISTINCT artist_name) >= 2"""

AMBIGUOUS_SONG_MATCHES_SQL = f"""WITH {star.PLAYS_CTE}, ids AS (
    SELECT title, artist_name, list_sort(list(DISTINCT song_id)) AS song_ids FROM song_catalog
    WHERE song_id IS NOT NULL GROUP BY title, artist_name HAVING count(DISTINCT song_id) >= 2
)
SELECT i.title, i.artist_name, i.song_ids,
       (SELECT count(*) FROM plays p WHERE p.song = i.title AND p.artist = i.artist_name) AS matched_plays
FROM ids i"""

MATCH_RATE_BY_DAY_SQL = f"""WITH plays AS (
    SELECT *, CAST({star.START_TIME_SQL} AS DATE) AS play_date FROM play_log
    WHERE page = 'NextSong' AND user_id IS NOT NULL AND ts IS NOT NULL
), flagged AS (
    SELECT play_date, EXISTS (SELECT 1 FROM song_catalog c WHERE c.title = p.song AND c.artist_name = p.artist) AS hit
    FROM plays p
)
SELECT play_date, count(*) AS plays, count(*) FILTER (WHERE hit) AS matched,
       count(*) FILTER (WHERE hit) / count(*) AS match_rate
FROM flagged GROUP BY play_date"""


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Refused records per (table, column, reason): rows of the rejects table and distinct records."""
    return rejects.groupBy("table_name", "column_name", "reason").agg(
        F.count(F.lit(1)).alias("failures"),
        F.countDistinct("file_path", "raw_record").alias("records"),
    )


def reject_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from cadenza.plans.loading import load_rejects

    return reject_summary(load_rejects(read_source(spark, source_dir, "log_lines"), read_source(spark, source_dir, "song_files")))


def _reject_summary_sql() -> str:
    from cadenza.sources.activity_logs import log_rejects_sql
    from cadenza.sources.song_documents import song_rejects_sql

    start = "TIMESTAMP '1970-01-01 00:00:00'"
    return f"""SELECT table_name, column_name, reason, count(*) AS failures,
       count(DISTINCT (file_path, raw_record)) AS records
FROM (({log_rejects_sql(start)}) UNION ALL ({song_rejects_sql(start)}))
GROUP BY table_name, column_name, reason"""


REJECT_SUMMARY_SQL = _reject_summary_sql()
