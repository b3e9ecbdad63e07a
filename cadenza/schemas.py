"""Table specifications: column types, required columns, length limits and keys.

Every table of the warehouse is declared here once. Loaders use the staging
specs to cast raw JSON values; the star builders use the star specs to split
candidate rows into kept rows and quarantined rule breakers; the audits read
the same rules to count violations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Col:
    """One column: name, Spark type, whether it is required, and its maximum length in characters."""

    name: str
    dtype: T.DataType
    required: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Col, ...]
    key: tuple[str, ...] = ()
    generated: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    def column(self, name: str) -> Col:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def rule_columns(self) -> list[Col]:
        """Columns that carry a rule, surrogate keys excluded."""
        return [c for c in self.columns if c.name not in self.generated]


S = T.StringType()
INT = T.IntegerType()
LONG = T.LongType()
DOUBLE = T.DoubleType()
TS = T.TimestampNTZType()

STAGING_EVENTS = TableSpec(
    "staging_events",
    (
        Col("artist", S),
        Col("auth", S),
        Col("first_name", S, max_length=20),
        Col("gender", S, max_length=3),
        Col("item_in_session", INT),
        Col("last_name", S, max_length=20),
        Col("length", DOUBLE),
        Col("level", S, max_length=10),
        Col("location", S),
        Col("method", S, max_length=5),
        Col("page", S, max_length=50),
        Col("registration", T.DecimalType(15, 0)),
        Col("session_id", INT),
        Col("song", S),
        Col("status", INT),
        Col("ts", T.DecimalType(20, 0)),
        Col("user_agent", S),
        Col("user_id", LONG),
    ),
)

# JSON key of each staging_events column, in table order (keys are matched exactly).
EVENT_JSON_KEYS = {
    "artist": "artist",
    "auth": "auth",
    "first_name": "firstName",
    "gender": "gender",
    "item_in_session": "itemInSession",
    "last_name": "lastName",
    "length": "length",
    "level": "level",
    "location": "location",
    "method": "method",
    "page": "page",
    "registration": "registration",
    "session_id": "sessionId",
    "song": "song",
    "status": "status",
    "ts": "ts",
    "user_agent": "userAgent",
    "user_id": "userId",
}

STAGING_SONGS = TableSpec(
    "staging_songs",
    (
        Col("num_songs", INT),
        Col("artist_id", S, max_length=20),
        Col("artist_latitude", DOUBLE),
        Col("artist_longitude", DOUBLE),
        Col("artist_location", S),
        Col("artist_name", S, max_length=255),
        Col("song_id", S, max_length=50),
        Col("title", S, max_length=255),
        Col("duration", T.DecimalType(10, 5)),
        Col("year", INT),
    ),
)

FACT_SONGPLAYS = TableSpec(
    "fact_songplays",
    (
        Col("songplay_id", LONG),
        Col("start_time", TS, required=True),
        Col("user_id", LONG, required=True),
        Col("level", S, required=True, max_length=10),
        Col("song_id", S, required=True, max_length=50),
        Col("artist_id", S, required=True, max_length=50),
        Col("session_id", INT, required=True),
        Col("location", S, required=True, max_length=255),
        Col("user_agent", S, required=True, max_length=255),
    ),
    key=("songplay_id",),
    generated=("songplay_id",),
)

# Order that numbers fact rows 0 to n-1.
FACT_ORDER = ("start_time", "user_id", "session_id", "song_id", "artist_id", "level", "location", "user_agent")

DIM_USERS = TableSpec(
    "dim_users",
    (
        Col("user_id", LONG, required=True),
        Col("first_name", S, required=True, max_length=20),
        Col("last_name", S, required=True, max_length=20),
        Col("gender", S, required=True, max_length=1),
        Col("level", S, required=True, max_length=10),
    ),
    key=("user_id",),
)

DIM_SONGS = TableSpec(
    "dim_songs",
    (
        Col("song_id", S, required=True, max_length=50),
        Col("title", S, required=True, max_length=255),
        Col("artist_id", S, required=True, max_length=50),
        Col("year", INT),
        Col("duration", T.DecimalType(10, 5), required=True),
    ),
    key=("song_id",),
)

DIM_ARTISTS = TableSpec(
    "dim_artists",
    (
        Col("artist_id", S, required=True, max_length=50),
        Col("artist_name", S, required=True, max_length=255),
        Col("artist_location", S, max_length=255),
        Col("latitude", DOUBLE),
        Col("longitude", DOUBLE),
    ),
    key=("artist_id",),
)

DIM_TIMES = TableSpec(
    "dim_times",
    (
        Col("time_id", LONG),
        Col("start_time", TS, required=True),
        Col("hour", INT, required=True),
        Col("day", INT, required=True),
        Col("week", INT, required=True),
        Col("month", INT, required=True),
        Col("year", INT, required=True),
        Col("weekday", INT, required=True),
    ),
    key=("time_id",),
    generated=("time_id",),
)

STAR_TABLES = (FACT_SONGPLAYS, DIM_USERS, DIM_SONGS, DIM_ARTISTS, DIM_TIMES)

REJECTS = TableSpec(
    "rejects",
    (
        Col("starttime", TS),
        Col("table_name", S),
        Col("file_path", S),
        Col("column_name", S),
        Col("raw_value", S),
        Col("raw_record", S),
        Col("reason", S),
    ),
)

PLAY_LOG_COLUMNS = STAGING_EVENTS.names + ["log_file"]

# Page name of a song play, and of a confirmed cancellation.
NEXT_SONG = "NextSong"
CANCELLATION_CONFIRMATION = "Cancellation Confirmation"

# Declared schemas of the stored input tables, so reads need no schema discovery.
SOURCE_SCHEMAS = {
    "play_log": T.StructType(STAGING_EVENTS.struct.fields + [T.StructField("log_file", S)]),
    "song_catalog": STAGING_SONGS.struct,
    "log_lines": T.StructType(
        [T.StructField("file_path", S), T.StructField("line_no", INT), T.StructField("line", S)]
    ),
    "song_files": T.StructType([T.StructField("file_path", S), T.StructField("body", S)]),
    "user_snapshot": T.StructType(
        [
            T.StructField("user_id", LONG),
            T.StructField("first_name", S),
            T.StructField("last_name", S),
            T.StructField("gender", S),
            T.StructField("level", S),
            T.StructField("last_seen", TS),
        ]
    ),
}
