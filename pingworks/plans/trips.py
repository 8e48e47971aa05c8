"""Trips and duties of vehicles.

A *trip* is a maximal run of a vehicle's reports with one stop pattern within a
day and line; time gaps and reports on other lines don't end it.  A *duty* is a
stretch of a vehicle's reports on one line and day without a long silence.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingworks.functions.timecols import backwards, day_of, seconds_between
from pingworks.operators.sequences import fill_forward, with_previous

TRIP = ["vehicle_id", "day", "line_id", "pattern_id", "trip_start"]


def trip_rows(pings: DataFrame) -> DataFrame:
    """The reports with a time, line and pattern, each with its ``day`` and ``trip_start``."""
    rows = pings.where(F.col("ts").isNotNull() & F.col("line_id").isNotNull() & F.col("pattern_id").isNotNull()).select(
        "vehicle_id", day_of("ts").alias("day"), "line_id", "pattern_id", "ts", "delay_s", "stop_id", "at_stop")
    keys, order = ["vehicle_id", "day", "line_id"], ["ts", "pattern_id"]
    paired = with_previous(rows, keys, order, ["pattern_id"], prev="_prev")
    opens = F.col("_prev").isNull() | (F.col("_prev.pattern_id") != F.col("pattern_id"))
    # Of equal reports, the one that opens the trip comes first.
    return fill_forward(paired.withColumn("_opens", F.when(opens, F.col("ts"))), keys, [*order, "_opens"], "_opens", "trip_start")


def vehicle_delay_trend(pings: DataFrame) -> DataFrame:
    """Per trip: the first and last known delay and how much it changed under way."""
    known = F.when(F.col("delay_s").isNotNull(), F.struct("ts", "delay_s"))
    trips = trip_rows(pings).groupBy(*TRIP).agg(
        F.max("ts").alias("trip_end"), F.min(known).alias("_first"), F.max(known).alias("_last"))
    return trips.select(
        *TRIP, "trip_end", F.col("_first.delay_s").alias("start_delay_s"), F.col("_last.delay_s").alias("end_delay_s"),
        (F.col("_last.delay_s") - F.col("_first.delay_s")).alias("change_s"))


def skipped_stops_by_trip(pings: DataFrame, patterns: DataFrame) -> DataFrame:
    """Per trip: the positions of its pattern that were served and the stops passed by between them.

    A trip keeps its set of visited stops, bounded by the network, and meets
    its pattern's stop list once.
    """
    trips = trip_rows(pings).groupBy(*TRIP).agg(
        F.collect_set(F.when(F.col("at_stop") == 1, F.col("stop_id"))).alias("_visited"))
    routes = patterns.groupBy("pattern_id").agg(
        F.array_sort(F.collect_set(F.struct(F.col("seq").cast("int").alias("seq"), "stop_id"))).alias("_route"))
    visited = F.col("_visited")
    served = F.filter("_route", lambda x: F.array_contains(visited, x["stop_id"]))
    found = trips.join(routes, "pattern_id", "left").withColumn("_served", F.coalesce(served["seq"], F.array().cast("array<int>")))
    ends = found.withColumns({"first_seq": F.array_min("_served"), "last_seq": F.array_max("_served")})
    missed = F.filter("_route", lambda x: x["seq"].between(F.col("first_seq"), F.col("last_seq"))
                      & ~F.array_contains(F.col("_served"), x["seq"]))
    return ends.select(
        *TRIP, F.size("_served").cast("bigint").alias("served"), "first_seq", "last_seq",
        F.coalesce(missed["stop_id"], F.array().cast("array<bigint>")).alias("skipped_stop_ids"))


def peak_vehicles_by_line(pings: DataFrame, gap_s=1800) -> DataFrame:
    """Per line and day: its vehicles, the most on duty at one moment, and the earliest such moment.

    A duty ends at the last report before a silence of more than ``gap_s``.
    Only the ends of duties are put in order, not the reports.
    """
    group = ["vehicle_id", "line_id", "day"]
    rows = pings.where(F.col("ts").isNotNull() & F.col("line_id").isNotNull()).select(
        "vehicle_id", "line_id", day_of("ts").alias("day"), "ts")
    paired = with_previous(rows, group, ["ts"], ["ts"], prev="_prev")
    opens = paired.where(F.col("_prev").isNull() | (seconds_between("_prev.ts", "ts") > gap_s))
    lasts = rows.groupBy(*group).agg(F.max("ts").alias("ts"))
    ends = opens.where(F.col("_prev").isNotNull()).select("line_id", "day", F.col("_prev.ts").alias("ts")).unionByName(
        lasts.select("line_id", "day", "ts"))
    moments = opens.select("line_id", "day", "ts", F.lit(1).alias("_up"), F.lit(0).alias("_down")).unionByName(
        ends.select("line_id", "day", "ts", F.lit(0).alias("_up"), F.lit(1).alias("_down"))
    ).groupBy("line_id", "day", "ts").agg(F.sum("_up").alias("_up"), F.sum("_down").alias("_down"))
    upto = Window.partitionBy("line_id", "day").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A duty still counts at the moment it ends.
    on_duty = F.sum(F.col("_up") - F.col("_down")).over(upto) + F.col("_down")
    peaks = moments.withColumn("_n", on_duty).groupBy("line_id", "day").agg(
        F.max("_n").alias("peak_vehicles"), F.max_by("ts", F.struct("_n", backwards("ts"))).alias("peak_ts"))
    fleet = lasts.groupBy("line_id", "day").agg(F.count("vehicle_id").alias("vehicles"))
    return fleet.join(peaks, ["line_id", "day"]).select("line_id", "day", "vehicles", "peak_vehicles", "peak_ts")


# DuckDB statements computing the same results over tables registered under their names.
_TRIPS_CTE = """
r AS (
  SELECT DISTINCT vehicle_id, CAST(ts AS DATE) AS day, line_id, pattern_id, ts, delay_s, stop_id, at_stop
  FROM bus_pings WHERE ts IS NOT NULL AND line_id IS NOT NULL AND pattern_id IS NOT NULL
),
n AS (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id, day, line_id ORDER BY ts, pattern_id, delay_s NULLS LAST) AS rn
  FROM r
),
f AS (
  SELECT *, CASE WHEN lag(pattern_id) OVER (PARTITION BY vehicle_id, day, line_id ORDER BY rn) = pattern_id
                 THEN 0 ELSE 1 END AS opens
  FROM n
),
t AS (SELECT *, sum(opens) OVER (PARTITION BY vehicle_id, day, line_id ORDER BY rn ROWS UNBOUNDED PRECEDING) AS trip FROM f)"""

VEHICLE_DELAY_TREND_SQL = f"""
WITH {_TRIPS_CTE},
g AS (
  SELECT vehicle_id, day, line_id, pattern_id, trip, min(ts) AS trip_start, max(ts) AS trip_end,
         arg_min(delay_s, rn) FILTER (WHERE delay_s IS NOT NULL) AS d0,
         arg_max(delay_s, rn) FILTER (WHERE delay_s IS NOT NULL) AS d1
  FROM t GROUP BY 1, 2, 3, 4, 5
)
SELECT vehicle_id, day, line_id, pattern_id, trip_start, trip_end, d0 AS start_delay_s, d1 AS end_delay_s,
       d1 - d0 AS change_s
FROM g
"""

SKIPPED_STOPS_BY_TRIP_SQL = f"""
WITH {_TRIPS_CTE},
g AS (SELECT vehicle_id, day, line_id, pattern_id, trip, min(ts) AS trip_start FROM t GROUP BY 1, 2, 3, 4, 5),
s AS (
  SELECT vehicle_id, day, t.line_id, trip, count(DISTINCT seq) AS served, min(seq) AS first_seq, max(seq) AS last_seq,
         list(DISTINCT seq) AS seqs
  FROM t JOIN pattern_stops p USING (pattern_id, stop_id) WHERE at_stop = 1 GROUP BY 1, 2, 3, 4
),
m AS (
  SELECT vehicle_id, day, s.line_id, trip, list(p.stop_id ORDER BY p.seq) AS skipped
  FROM s JOIN g USING (vehicle_id, day, line_id, trip)
  JOIN (SELECT DISTINCT pattern_id, seq, stop_id FROM pattern_stops) p
    ON p.pattern_id = g.pattern_id AND p.seq BETWEEN first_seq AND last_seq AND NOT list_contains(seqs, p.seq)
  GROUP BY 1, 2, 3, 4
)
SELECT vehicle_id, day, line_id, pattern_id, trip_start, coalesce(served, 0) AS served,
       CAST(first_seq AS INTEGER) AS first_seq, CAST(last_seq AS INTEGER) AS last_seq,
       coalesce(skipped, []) AS skipped_stop_ids
FROM g LEFT JOIN s USING (vehicle_id, day, line_id, trip) LEFT JOIN m USING (vehicle_id, day, line_id, trip)
"""

PEAK_VEHICLES_BY_LINE_SQL = """
WITH r AS (
  SELECT DISTINCT vehicle_id, line_id, CAST(ts AS DATE) AS day, ts FROM bus_pings
  WHERE ts IS NOT NULL AND line_id IS NOT NULL
),
f AS (
  SELECT *, CASE WHEN date_diff('second', lag(ts) OVER o, ts) <= 1800 THEN 0 ELSE 1 END AS opens
  FROM r WINDOW o AS (PARTITION BY vehicle_id, line_id, day ORDER BY ts)
),
n AS (SELECT *, sum(opens) OVER (PARTITION BY vehicle_id, line_id, day ORDER BY ts) AS duty FROM f),
d AS (SELECT vehicle_id, line_id, day, duty, min(ts) AS a, max(ts) AS b FROM n GROUP BY 1, 2, 3, 4),
m AS (
  SELECT x.line_id, x.day, x.a AS ts, count(DISTINCT y.vehicle_id) AS on_duty
  FROM (SELECT DISTINCT line_id, day, a FROM d) x
  JOIN d y ON y.line_id = x.line_id AND y.day = x.day AND x.a BETWEEN y.a AND y.b
  GROUP BY 1, 2, 3
),
k AS (
  SELECT line_id, day, on_duty, ts, row_number() OVER (PARTITION BY line_id, day ORDER BY on_duty DESC, ts) AS place FROM m
)
SELECT line_id, day, v.vehicles, on_duty AS peak_vehicles, ts AS peak_ts
FROM k JOIN (SELECT line_id, day, count(DISTINCT vehicle_id) AS vehicles FROM d GROUP BY 1, 2) v USING (line_id, day)
WHERE place = 1
"""
