"""Parsing raw feed lines into typed pings.

A raw line is ``ts,line_id,pattern_id,congestion,lon,lat,delay_s,vehicle_id,
stop_id,at_stop``: headerless, comma-separated and unquoted.  Parsing is done
with native column expressions (regular expressions plus ``try_cast``) so
it runs inside whole-stage code generation and never raises on bad input:

* the line is stripped of surrounding white space and a leading byte-order
  mark, split on every comma, and each field is trimmed;
* a time must be written ``yyyy-MM-dd HH:mm:ss`` and be a real time;
* integers are an optional minus and digits within the column's range;
* ``lon``/``lat`` are decimal numbers; an empty pattern means NULL.

``permissive_pings`` nulls what does not parse, ``ingest_lines`` keeps every
line with a validity flag, ``rejected_lines`` gives each bad line its first
failure reason and ``file_report`` summarises each file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingworks.schema import FEED_COLUMNS, FEED_SCHEMA

# Time text accepted by the strict parser.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# Integer text: optional minus, then digits.
INT_PATTERN = r"^-?[0-9]+$"
# Decimal number text: optional minus, digits with an optional fraction.
DECIMAL_PATTERN = r"^-?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

_LEADING = r"^[\s\x{FEFF}]+"
_TRAILING = r"\s+$"
_TYPES = {f.name: f.dataType.simpleString() for f in FEED_SCHEMA.fields}


def strip_line(value: Column) -> Column:
    """The line without surrounding white space and a leading byte-order mark."""
    return F.regexp_replace(F.regexp_replace(value, _LEADING, ""), _TRAILING, "")


def _typed(field: Column, name: str) -> Column:
    """One trimmed text field cast to its feed column, NULL when it does not parse."""
    dtype = _TYPES[name]
    if name == "ts":
        return F.when(field.rlike(TIME_PATTERN), field.try_cast("timestamp_ntz"))
    if name == "pattern_id":
        return F.when(field != "", field)
    if dtype in ("double", "float"):
        return F.when(field.rlike(DECIMAL_PATTERN), field.try_cast(dtype))
    return F.when(field.rlike(INT_PATTERN), field.try_cast(dtype))


def parse_lines(lines: DataFrame, value="value") -> DataFrame:
    """Add parse columns to raw lines.

    Adds ``_stripped``, ``n_fields`` (0 for an empty line), the ten typed feed
    columns (NULL where a field is missing or does not parse), ``_time_ok``,
    ``_numbers_ok`` and ``is_valid`` (exactly ten fields, all required ones
    parsed).
    """
    stripped = strip_line(F.col(value))
    out = lines.withColumn("_stripped", stripped).withColumn(
        "_fields",
        F.transform(F.split(F.col("_stripped"), ",", -1), lambda x: F.regexp_replace(x, r"^\s+|\s+$", "")),
    )
    out = out.withColumn(
        "n_fields", F.when(F.col("_stripped") == "", F.lit(0)).otherwise(F.size("_fields")).cast("int")
    )
    typed = {name: _typed(F.get(F.col("_fields"), i), name).alias(name) for i, name in enumerate(FEED_COLUMNS)}
    out = out.withColumns(typed)
    numeric = [c for c in FEED_COLUMNS if c not in ("ts", "pattern_id")]
    numbers_ok = F.lit(True)
    for c in numeric:
        numbers_ok = numbers_ok & F.col(c).isNotNull()
    return (
        out.withColumn("_time_ok", F.col("ts").isNotNull())
        .withColumn("_numbers_ok", numbers_ok)
        .withColumn("is_valid", (F.col("n_fields") == 10) & F.col("_time_ok") & F.col("_numbers_ok"))
        .drop("_fields")
    )


def permissive_pings(lines: DataFrame) -> DataFrame:
    """Every non-empty line as a typed ping; unparsable or missing fields become NULL.

    Header and junk lines give rows of mostly NULLs; nothing is rejected.
    """
    parsed = parse_lines(lines)
    return parsed.where(F.col("_stripped") != "").select("file_name", "line_no", *FEED_COLUMNS)


def ingest_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``raw``, ``is_valid`` and the typed columns (all NULL when invalid)."""
    parsed = parse_lines(lines)
    typed = [F.when(F.col("is_valid"), F.col(c)).alias(c) for c in FEED_COLUMNS]
    return parsed.select("file_name", "line_no", F.col("value").alias("raw"), "is_valid", *typed)


def rejection_reason() -> Column:
    """First failure of a parsed line: empty, field_count, bad_time or bad_number (NULL if valid)."""
    return (
        F.when(F.col("n_fields") == 0, "empty")
        .when(F.col("n_fields") != 10, "field_count")
        .when(~F.col("_time_ok"), "bad_time")
        .when(~F.col("_numbers_ok"), "bad_number")
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """The invalid lines, each with its field count and first failure reason."""
    parsed = parse_lines(lines)
    return parsed.where(~F.col("is_valid")).select(
        "file_name", "line_no", F.col("value").alias("raw"), "n_fields", rejection_reason().alias("reason")
    )


def valid_pings(lines: DataFrame, keep=("file_name", "line_no")) -> DataFrame:
    """The valid lines as typed pings."""
    parsed = parse_lines(lines)
    return parsed.where(F.col("is_valid")).select(*keep, *FEED_COLUMNS)


def file_report(lines: DataFrame) -> DataFrame:
    """Per file: lines read, valid, rejected and empty, the valid time span and distinct vehicles."""
    parsed = parse_lines(lines)
    valid = F.col("is_valid")
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(valid).alias("valid_lines"),
        F.count_if(~valid).alias("rejected_lines"),
        F.count_if(F.col("n_fields") == 0).alias("empty_lines"),
        F.min(F.when(valid, F.col("ts"))).alias("first_ts"),
        F.max(F.when(valid, F.col("ts"))).alias("last_ts"),
        F.count_distinct(F.when(valid, F.col("vehicle_id"))).alias("vehicles"),
    )


# DuckDB statements computing the same results over tables registered under their names.
_PARSE_CTE = r"""
s AS (
  SELECT file_name, line_no, value,
         regexp_replace(regexp_replace(value, '^[\s\x{FEFF}]+', ''), '\s+$', '') AS st
  FROM ping_lines
),
f AS (
  SELECT *, list_transform(string_split(st, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS fl,
         CASE WHEN st = '' THEN 0 ELSE len(string_split(st, ',')) END AS n_fields
  FROM s
),
t AS (
  SELECT file_name, line_no, value, st, n_fields,
    CASE WHEN regexp_full_match(fl[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(fl[1], '%Y-%m-%d %H:%M:%S') END AS ts,
    CASE WHEN regexp_full_match(fl[2], '-?[0-9]+') THEN TRY_CAST(fl[2] AS BIGINT) END AS line_id,
    CASE WHEN fl[3] <> '' THEN fl[3] END AS pattern_id,
    CASE WHEN regexp_full_match(fl[4], '-?[0-9]+') THEN TRY_CAST(fl[4] AS INTEGER) END AS congestion,
    CASE WHEN regexp_full_match(fl[5], '-?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(fl[5] AS DOUBLE) END AS lon,
    CASE WHEN regexp_full_match(fl[6], '-?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(fl[6] AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(fl[7], '-?[0-9]+') THEN TRY_CAST(fl[7] AS INTEGER) END AS delay_s,
    CASE WHEN regexp_full_match(fl[8], '-?[0-9]+') THEN TRY_CAST(fl[8] AS BIGINT) END AS vehicle_id,
    CASE WHEN regexp_full_match(fl[9], '-?[0-9]+') THEN TRY_CAST(fl[9] AS BIGINT) END AS stop_id,
    CASE WHEN regexp_full_match(fl[10], '-?[0-9]+') THEN TRY_CAST(fl[10] AS INTEGER) END AS at_stop
  FROM f
),
v AS (
  SELECT *, (n_fields = 10 AND ts IS NOT NULL AND line_id IS NOT NULL AND congestion IS NOT NULL
             AND lon IS NOT NULL AND lat IS NOT NULL AND delay_s IS NOT NULL AND vehicle_id IS NOT NULL
             AND stop_id IS NOT NULL AND at_stop IS NOT NULL) AS is_valid
  FROM t
)"""

READ_PINGS_CSV_SQL = f"""
WITH {_PARSE_CTE}
SELECT file_name, line_no, ts, line_id, pattern_id, congestion, lon, lat, delay_s, vehicle_id, stop_id, at_stop
FROM v WHERE st <> ''
"""

INGEST_PING_LINES_SQL = f"""
WITH {_PARSE_CTE}
SELECT file_name, line_no, value AS raw, is_valid,
       CASE WHEN is_valid THEN ts END AS ts, CASE WHEN is_valid THEN line_id END AS line_id,
       CASE WHEN is_valid THEN pattern_id END AS pattern_id, CASE WHEN is_valid THEN congestion END AS congestion,
       CASE WHEN is_valid THEN lon END AS lon, CASE WHEN is_valid THEN lat END AS lat,
       CASE WHEN is_valid THEN delay_s END AS delay_s, CASE WHEN is_valid THEN vehicle_id END AS vehicle_id,
       CASE WHEN is_valid THEN stop_id END AS stop_id, CASE WHEN is_valid THEN at_stop END AS at_stop
FROM v
"""

QUARANTINE_REJECTED_LINES_SQL = f"""
WITH {_PARSE_CTE}
SELECT file_name, line_no, value AS raw, CAST(n_fields AS INTEGER) AS n_fields,
       CASE WHEN n_fields = 0 THEN 'empty' WHEN n_fields <> 10 THEN 'field_count'
            WHEN ts IS NULL THEN 'bad_time' ELSE 'bad_number' END AS reason
FROM v WHERE NOT is_valid
"""

INGEST_FILE_REPORT_SQL = f"""
WITH {_PARSE_CTE}
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE is_valid) AS valid_lines,
       count(*) FILTER (WHERE NOT is_valid) AS rejected_lines, count(*) FILTER (WHERE n_fields = 0) AS empty_lines,
       min(ts) FILTER (WHERE is_valid) AS first_ts, max(ts) FILTER (WHERE is_valid) AS last_ts,
       count(DISTINCT vehicle_id) FILTER (WHERE is_valid) AS vehicles
FROM v GROUP BY 1
"""

RELOAD_FEED_DAY_SQL = f"""
WITH {_PARSE_CTE}
SELECT file_name, line_no, ts, line_id, pattern_id, congestion, lon, lat, delay_s, vehicle_id, stop_id, at_stop
FROM v WHERE is_valid AND contains(value, '2013-02-02') AND CAST(ts AS DATE) = DATE '2013-02-02'
"""
