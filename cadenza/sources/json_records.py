"""Typed loading of JSON records with per-field rejects.

Every record is parsed once with ``from_json`` against an all-string schema
keyed by the exact (case-sensitive) JSON key names, so each value arrives as
text: strings decoded, other values as numbers or JSON text, unknown keys
dropped.  Each target column then converts its text with ``try_cast``:

* a missing key, a JSON null, or an empty string in a non-string column is null;
* numbers must be written as such and be finite, integers whole and in range,
  decimals within their precision;
* strings keep their text exactly and must not exceed their length in characters.

A record whose text is not exactly one JSON object is ``malformed_json``; a
value that does not convert is ``bad_type``; an over-long string is
``too_long``.  The failures of a record are collected in one array, so the
staged rows and the rejects come from the same parse.

``from_json`` stops at the end of a value and ignores what follows.  So each
record is parsed as the first of two elements of an array, of which the second
is an end mark: anything after the record breaks the array or moves the mark.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.schemas import REJECTS, Col, TableSpec

END_MARK = "_end_of_record"
PARSED = "_parsed"
FAILURES = "_failures"


@dataclass
class Loaded:
    """Accepted records as typed rows, and one reject row per failed field or bad record.

    Both come from ``parsed``; persist it while storing both, and the text is parsed once."""

    staged: DataFrame
    rejects: DataFrame
    parsed: DataFrame


# How a number may be written: digits with at most one point, and an exponent.
NUMBER = r"\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*"

FAILURE_TYPE = "struct<json_key:string,column_name:string,raw_value:string,reason:string>"


def _marked_schema(keys: Sequence[str]) -> T.ArrayType:
    return T.ArrayType(T.StructType([T.StructField(k, T.StringType()) for k in [*keys, END_MARK]]))


def _whole_number(text: Column, target: T.DataType) -> Column:
    d = text.try_cast(T.DecimalType(38, 10))
    whole = F.when(d == F.floor(d), d)
    return whole.try_cast(target)


def convert(text: Column, col: Col) -> Column:
    """The typed value of one column from its JSON text (null when it does not convert)."""
    t = col.dtype
    if isinstance(t, T.StringType):
        return text
    blank = text.isNull() | (text == "")
    if isinstance(t, (T.IntegerType, T.LongType, T.ShortType)):
        value = _whole_number(text, t)
    elif isinstance(t, T.DecimalType) and not t.scale:
        # Times keep their whole milliseconds.
        value = F.floor(text.try_cast(T.DecimalType(38, 10))).try_cast(t)
    else:
        value = text.try_cast(t)
    if isinstance(t, T.DoubleType):
        value = F.when(F.abs(value) < float("inf"), value)
    return F.when(~blank & text.rlike(f"^{NUMBER}$"), value)


def failure(text: Column, col: Col, json_key: str) -> Column:
    """A (json_key, column_name, raw_value, reason) struct when the column's value fails, else null."""
    t = col.dtype
    if isinstance(t, T.StringType):
        if col.max_length is None:
            return F.lit(None).cast(FAILURE_TYPE)
        bad = F.coalesce(F.length(text) > col.max_length, F.lit(False))
        reason = F.lit("too_long")
    else:
        blank = text.isNull() | (text == "")
        bad = ~blank & convert(text, col).isNull()
        reason = F.lit("bad_type")
    names = [F.lit(json_key).alias("json_key"), F.lit(col.name).alias("column_name")]
    return F.when(bad, F.struct(*names, text.alias("raw_value"), reason.alias("reason")))


_GAP = re.compile(r"[\s,:]*")
_DECODER = json.JSONDecoder(strict=False, parse_int=str, parse_float=str)


def value_spelling(record: str | None, key: str | None) -> str | None:
    """A value of a JSON object exactly as the record writes it; None for strings and missing keys."""
    if record is None or key is None:
        return None
    found = None
    at = _GAP.match(record, record.index("{") + 1).end()
    while record[at] == '"':
        name, at = _DECODER.raw_decode(record, at)
        start = _GAP.match(record, at).end()
        _, at = _DECODER.raw_decode(record, start)
        if name == key:
            found = None if record[start] == '"' else record[start:at]
        at = _GAP.match(record, at).end()
    return found


def parse_records(
    records: DataFrame,
    text_col: str,
    spec: TableSpec,
    json_keys: Mapping[str, str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parsed records: the typed columns of ``spec``, the ``keep`` columns, an array of failures (empty
    for an accepted record) and the raw text of records with failures."""
    keys = [json_keys[c.name] for c in spec.columns]
    marked = F.concat(F.lit("["), F.col(text_col), F.lit(f',{{"{END_MARK}":"{END_MARK}"}}]'))
    elements = F.from_json(marked, _marked_schema(keys), {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    # The parse runs in a generator (one row per record), so later filters on the failures see
    # its output instead of being rewritten to parse each record again for every condition.
    parsed = records.select(*keep, F.col(text_col).alias("_raw"), F.explode(F.array(elements)).alias(PARSED))
    record = F.get(PARSED, F.lit(0))
    ended = (F.size(PARSED) == 2) & (F.get(PARSED, F.lit(1)).getField(END_MARK) == END_MARK)
    malformed = record.isNull() | ~F.coalesce(ended, F.lit(False))
    texts = {c.name: record.getField(json_keys[c.name]) for c in spec.columns}
    bad_record = F.struct(
        F.lit(None).cast("string").alias("json_key"),
        F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("string").alias("raw_value"),
        F.lit("malformed_json").alias("reason"),
    )
    field_failures = F.array_compact(F.array(*[failure(texts[c.name], c, json_keys[c.name]) for c in spec.columns]))
    typed = parsed.select(
        *keep,
        "_raw",
        *[F.when(~malformed, convert(texts[c.name], c)).alias(c.name) for c in spec.columns],
        F.when(malformed, F.array(bad_record)).otherwise(field_failures).alias(FAILURES),
    )
    return typed.withColumn("_raw", F.when(F.size(FAILURES) > 0, F.col("_raw")))


def starttime_literal(starttime: dt.datetime) -> Column:
    """A zone-free timestamp literal (the text form avoids any time-zone conversion)."""
    return F.lit(starttime.isoformat(sep=" ")).cast("timestamp_ntz")


def split_records(
    parsed: DataFrame, spec: TableSpec, keep: Sequence[str], file_col: str, starttime: dt.datetime
) -> Loaded:
    staged = parsed.filter(F.size(FAILURES) == 0).select(*spec.names, *keep)
    rejects = parsed.filter(F.size(FAILURES) > 0).select(
        F.col(file_col).alias("file_path"), F.col("_raw").alias("raw_record"), F.explode(FAILURES).alias("_f")
    )
    # Only refused values come this way, so the row-wise function sees few rows.
    spelling = F.udf(value_spelling, "string", useArrow=True)
    rejects = rejects.select(
        starttime_literal(starttime).alias("starttime"),
        F.lit(spec.name).alias("table_name"),
        "file_path",
        F.col("_f.column_name").alias("column_name"),
        F.coalesce(spelling("raw_record", "_f.json_key"), "_f.raw_value").alias("raw_value"),
        "raw_record",
        F.col("_f.reason").alias("reason"),
    )
    return Loaded(staged, rejects.select(*REJECTS.names), parsed)


# ---------------------------------------------------------------- equivalent SQL (DuckDB)
# The same conversion rules written as DuckDB SQL, generated from the table spec.


def _sql_type(t: T.DataType) -> str:
    if isinstance(t, T.IntegerType):
        return "INTEGER"
    if isinstance(t, T.LongType):
        return "BIGINT"
    if isinstance(t, T.DecimalType):
        return f"DECIMAL({t.precision},{t.scale})"
    if isinstance(t, T.DoubleType):
        return "DOUBLE"
    return "VARCHAR"


def _sql_convert(v: str, col: Col) -> str:
    t = col.dtype
    if isinstance(t, T.StringType):
        return v
    if isinstance(t, (T.IntegerType, T.LongType)):
        d = f"TRY_CAST({v} AS DECIMAL(38,10))"
        value = f"TRY_CAST(CASE WHEN {d} = floor({d}) THEN {d} END AS {_sql_type(t)})"
    elif isinstance(t, T.DecimalType) and not t.scale:
        value = f"TRY_CAST(floor(TRY_CAST({v} AS DECIMAL(38,10))) AS {_sql_type(t)})"
    else:
        value = f"TRY_CAST({v} AS {_sql_type(t)})"
    return f"CASE WHEN {v} IS NULL OR {v} = '' THEN NULL WHEN regexp_full_match({v}, '{NUMBER}') THEN {value} END"


def _sql_failure(v: str, col: Col) -> tuple[str, str] | None:
    if isinstance(col.dtype, T.StringType):
        if col.max_length is None:
            return None
        return f"coalesce(length({v}) > {col.max_length}, false)", "too_long"
    return f"({v} IS NOT NULL AND {v} <> '' AND ({_sql_convert(v, col)}) IS NULL)", "bad_type"


def staging_ctes_sql(
    table: str, text_col: str, spec: TableSpec, json_keys: Mapping[str, str], keep: Sequence[str], prefix: str = ""
) -> str:
    """CTEs ``<prefix>src`` (every record, with ``_ok`` for a JSON object) and ``<prefix>typed``
    (converted values ``<col>``, raw texts ``_t_<col>`` and failure flags ``_f_<col>``)."""
    k = ", ".join(keep)
    texts = ", ".join(f"_raw->>'$.{json_keys[c.name]}' AS _t_{c.name}" for c in spec.columns)
    conv = ", ".join(f"{_sql_convert(f'_t_{c.name}', c)} AS {c.name}" for c in spec.columns)
    flags = []
    for c in spec.columns:
        f = _sql_failure(f"_t_{c.name}", c)
        flags.append(f"{f[0] if f else 'false'} AS _f_{c.name}")
    p = prefix
    return f"""{p}src AS (
    SELECT {k}, {text_col} AS _raw,
           CASE WHEN json_valid({text_col}) THEN json_type({text_col}) = 'OBJECT' ELSE false END AS _ok
    FROM {table}
), {p}good AS (SELECT * FROM {p}src WHERE _ok),
{p}texts AS (SELECT {k}, _raw, {texts} FROM {p}good),
{p}typed AS (SELECT {k}, _raw, {conv}, {", ".join(flags)}, {", ".join(f"_t_{c.name}" for c in spec.columns)} FROM {p}texts)"""


def staged_select_sql(spec: TableSpec, keep: Sequence[str], prefix: str = "") -> str:
    ok = " AND ".join(f"NOT _f_{c.name}" for c in spec.columns)
    return f"SELECT {', '.join(spec.names + list(keep))} FROM {prefix}typed WHERE {ok}"


def rejects_select_sql(spec: TableSpec, file_col: str, starttime_sql: str, prefix: str = "") -> str:
    parts = [
        f"SELECT {starttime_sql} AS starttime, '{spec.name}' AS table_name, {file_col} AS file_path,"
        f" CAST(NULL AS VARCHAR) AS column_name, CAST(NULL AS VARCHAR) AS raw_value, _raw AS raw_record,"
        f" 'malformed_json' AS reason FROM {prefix}src WHERE NOT _ok"
    ]
    for c in spec.columns:
        f = _sql_failure(f"_t_{c.name}", c)
        if f is None:
            continue
        parts.append(
            f"SELECT {starttime_sql}, '{spec.name}', {file_col}, '{c.name}', _t_{c.name}, _raw, '{f[1]}'"
            f" FROM {prefix}typed WHERE _f_{c.name}"
        )
    return "\nUNION ALL ".join(parts)
