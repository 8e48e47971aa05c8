"""Per-vehicle sequences: numbering, successors, pairs in a time band, sessions and line changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingworks.functions.timecols import day_of, seconds_between
from pingworks.operators.aggregates import collect_ordered
from pingworks.operators.joins import later_pairs
from pingworks.operators.sequences import collapse_runs, fill_forward, number_rows, with_previous

NUMBER_ORDER = ["ts", "line_id", "stop_id", "delay_s", "lat", "lon"]


def number_vehicle_pings(pings: DataFrame) -> DataFrame:
    """Number each vehicle's pings of a day from 1 in time order (then line, stop, delay, lat, lon)."""
    rows = pings.where(F.col("ts").isNotNull()).select(
        "vehicle_id", day_of("ts").alias("day"), "ts", "line_id", "stop_id", "delay_s", "lat", "lon"
    )
    numbered = number_rows(rows, ["vehicle_id", "day"], NUMBER_ORDER, out="seq")
    return numbered.select("vehicle_id", "day", "seq", "ts", "line_id", "stop_id", "delay_s", "lat", "lon")


def next_ping(pings: DataFrame) -> DataFrame:
    """Each positioned report with the same vehicle's next one (order ts, lat, lon, across days).

    Every row that has a predecessor yields the pair (predecessor, row), which
    is exactly the set of (row, successor) pairs; a vehicle's last row has none.
    """
    rows = pings.where(F.col("ts").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "vehicle_id", "ts", "lat", "lon"
    )
    paired = with_previous(rows, ["vehicle_id"], ["ts", "lat", "lon"], ["ts", "lat", "lon"], prev="_prev")
    return paired.where(F.col("_prev").isNotNull()).select(
        "vehicle_id",
        F.col("_prev.ts").alias("ts"), F.col("_prev.lat").alias("lat"), F.col("_prev.lon").alias("lon"),
        F.col("ts").alias("next_ts"), F.col("lat").alias("next_lat"), F.col("lon").alias("next_lon"),
    )


def later_ping_pairs(pings: DataFrame, max_gap_s=120) -> DataFrame:
    """All pairs (a, b) of a vehicle's positioned reports with ``a.ts < b.ts <= a.ts + max_gap``."""
    rows = pings.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    pairs = later_pairs(rows, "vehicle_id", max_gap_s, ts="ts", cols=["lat", "lon"])
    return pairs.select("vehicle_id", "ts_a", "lat_a", "lon_a", "ts_b", "lat_b", "lon_b")


def vehicle_service_sessions(pings: DataFrame, gap_s=1800) -> DataFrame:
    """Split each vehicle's reports into sessions separated by silences longer than ``gap_s``.

    A row opens a session when it is the vehicle's first or comes more than
    ``gap_s`` after its predecessor; every row inherits the latest opening
    time by a forward fill, and sessions are then grouped.  Sessions may
    cross midnight.
    """
    rows = pings.where(F.col("ts").isNotNull()).select("vehicle_id", "ts", "line_id")
    paired = with_previous(rows, ["vehicle_id"], ["ts"], ["ts"], prev="_prev")
    opens = paired.withColumn(
        "_open",
        F.when(F.col("_prev").isNull() | (seconds_between(F.col("_prev.ts"), F.col("ts")) > gap_s), F.col("ts")),
    ).drop("_prev")
    # Of reports in one second, the one marked as opening comes first.
    opens = opens.withColumn("_later", F.col("_open").isNull())
    filled = fill_forward(opens, ["vehicle_id"], ["ts", "_later"], "_open", "session_start")
    return filled.groupBy("vehicle_id", "session_start").agg(
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("pings"),
        F.count_distinct("line_id").alias("lines"),
    )


def vehicle_line_changes(pings: DataFrame) -> DataFrame:
    """The sequence of lines each vehicle served per day (runs collapsed) and how often it switched."""
    rows = pings.where(F.col("ts").isNotNull() & F.col("line_id").isNotNull()).select(
        "vehicle_id", day_of("ts").alias("day"), "ts", "line_id"
    )
    runs = collapse_runs(rows, ["vehicle_id", "day"], ["ts", "line_id"], ["line_id"])
    seq = collect_ordered(runs, ["vehicle_id", "day"], ["ts", "line_id"], [], name="_runs")
    return seq.select(
        "vehicle_id", "day",
        F.transform("_runs", lambda r: r["line_id"]).alias("lines"),
        (F.size("_runs") - 1).cast("int").alias("changes"),
    )


# DuckDB statements computing the same results over tables registered under their names.
NUMBER_VEHICLE_PINGS_SQL = """
SELECT vehicle_id, CAST(ts AS DATE) AS day,
       CAST(row_number() OVER (PARTITION BY vehicle_id, CAST(ts AS DATE)
            ORDER BY ts, line_id NULLS LAST, stop_id NULLS LAST, delay_s NULLS LAST, lat NULLS LAST,
                     lon NULLS LAST) AS INTEGER) AS seq,
       ts, line_id, stop_id, delay_s, lat, lon
FROM bus_pings WHERE ts IS NOT NULL
"""

NEXT_PING_SQL = """
SELECT * FROM (
  SELECT vehicle_id, ts, lat, lon, lead(ts) OVER o AS next_ts, lead(lat) OVER o AS next_lat,
         lead(lon) OVER o AS next_lon
  FROM bus_pings WHERE ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
  WINDOW o AS (PARTITION BY vehicle_id ORDER BY ts, lat, lon)
) WHERE next_ts IS NOT NULL
"""

LATER_PING_PAIRS_SQL = """
WITH p AS (SELECT vehicle_id, ts, lat, lon FROM bus_pings WHERE ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL)
SELECT a.vehicle_id, a.ts AS ts_a, a.lat AS lat_a, a.lon AS lon_a, b.ts AS ts_b, b.lat AS lat_b, b.lon AS lon_b
FROM p a JOIN p b ON a.vehicle_id = b.vehicle_id AND a.ts < b.ts AND b.ts <= a.ts + INTERVAL 120 SECOND
"""

VEHICLE_SERVICE_SESSIONS_SQL = """
WITH s AS (
  SELECT vehicle_id, ts, line_id,
         CASE WHEN lag(ts) OVER o IS NULL OR date_diff('second', lag(ts) OVER o, ts) > 1800 THEN 1 ELSE 0 END AS f,
         row_number() OVER o AS rn
  FROM bus_pings WHERE ts IS NOT NULL WINDOW o AS (PARTITION BY vehicle_id ORDER BY ts)
),
g AS (SELECT *, sum(f) OVER (PARTITION BY vehicle_id ORDER BY rn ROWS UNBOUNDED PRECEDING) AS sid FROM s)
SELECT vehicle_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS pings,
       count(DISTINCT line_id) AS lines
FROM g GROUP BY vehicle_id, sid
"""

VEHICLE_LINE_CHANGES_SQL = """
WITH r AS (
  SELECT vehicle_id, CAST(ts AS DATE) AS day, ts, line_id,
         lag(line_id) OVER o AS pl, row_number() OVER o AS rn
  FROM bus_pings WHERE ts IS NOT NULL AND line_id IS NOT NULL
  WINDOW o AS (PARTITION BY vehicle_id, CAST(ts AS DATE) ORDER BY ts, line_id)
)
SELECT vehicle_id, day, list(line_id ORDER BY rn) AS lines, CAST(count(*) - 1 AS INTEGER) AS changes
FROM r WHERE rn = 1 OR pl <> line_id GROUP BY 1, 2
"""
