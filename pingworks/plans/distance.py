"""Trajectories and distance travelled.

A *segment* joins two consecutive positioned pings (ts, lat and lon not
NULL) of one vehicle and day, ordered by ``ts, lat, lon``.  Its great-circle
length counts towards the distance only when its time gap is positive and
its speed is at most the limit; a rejected segment's end still starts the
next segment.  Segments come from ``with_previous`` (a sliced ``lag``), never
from a self-join, and the per-vehicle sums are ordinary grouped
aggregations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingworks.functions.geo import great_circle_m
from pingworks.functions.labels import bucket_id, bucket_label
from pingworks.functions.timecols import day_of, seconds_between
from pingworks.operators.aggregates import histogram
from pingworks.operators.filters import on_day
from pingworks.operators.sequences import with_previous

TRACK_ORDER = ["ts", "lat", "lon"]
MAX_SPEED_MPS = 28.0


def positioned(pings: DataFrame) -> DataFrame:
    """Pings with a time and a position."""
    return pings.where(F.col("ts").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())


def _segment_columns(max_speed_mps):
    dist = great_circle_m(F.col("_prev.lat"), F.col("_prev.lon"), F.col("lat"), F.col("lon"))
    gap = seconds_between(F.col("_prev.ts"), F.col("ts"))
    speed = F.when(gap > 0, dist / gap)
    accepted = F.when(speed <= F.lit(float(max_speed_mps)), dist / 1000.0).otherwise(F.lit(0.0))
    return dist, gap, speed, accepted


def with_measures(paired: DataFrame, max_speed_mps=MAX_SPEED_MPS) -> DataFrame:
    """Add the measures of each segment to positions with their predecessor in ``_prev``."""
    dist, gap, speed, accepted = _segment_columns(max_speed_mps)
    has = F.col("_prev").isNotNull()
    return paired.select(
        "*",
        F.when(has, dist).alias("distance_m"),
        F.when(has, gap).alias("gap_s"),
        F.when(has, speed).alias("speed_mps"),
        F.when(has, accepted).otherwise(F.lit(0.0)).alias("accepted_km"),
    )


def paired_positions(pings: DataFrame, max_speed_mps=MAX_SPEED_MPS, extra=(), slice_seconds=3600) -> DataFrame:
    """Positioned pings with their predecessor of the same vehicle and day and the segment measures.

    Adds ``day``, ``_prev`` (NULL on a group's first row), ``distance_m``,
    ``gap_s``, ``speed_mps`` (NULL for a zero gap) and ``accepted_km``
    (0 for the first row).  ``extra`` columns are carried from the predecessor.
    """
    rows = positioned(pings).select("vehicle_id", day_of("ts").alias("day"), "ts", "lat", "lon", *extra)
    carry = ["ts", "lat", "lon", *extra]
    paired = with_previous(rows, ["vehicle_id", "day"], TRACK_ORDER + list(extra), carry, prev="_prev",
                           slice_seconds=slice_seconds)
    return with_measures(paired, max_speed_mps)


def trajectory_segments(pings: DataFrame, max_speed_mps=MAX_SPEED_MPS) -> DataFrame:
    """Every consecutive pair of a vehicle's positioned pings in a day, with distance, gap, speed and km."""
    paired = paired_positions(pings, max_speed_mps)
    return paired.where(F.col("_prev").isNotNull()).select(
        "vehicle_id", "day",
        F.col("_prev.ts").alias("start_ts"), F.col("ts").alias("end_ts"),
        F.col("_prev.lat").alias("start_lat"), F.col("_prev.lon").alias("start_lon"),
        F.col("lat").alias("end_lat"), F.col("lon").alias("end_lon"),
        "distance_m", "gap_s", "speed_mps", "accepted_km",
    )


def vehicle_daily_distance(pings: DataFrame, max_speed_mps=MAX_SPEED_MPS) -> DataFrame:
    """Kilometres per vehicle and day, with the number of segments and rejected segments.

    A vehicle-day with one positioned ping has 0 km and no segments.
    """
    paired = paired_positions(pings, max_speed_mps)
    seg = F.col("_prev").isNotNull()
    rejected = seg & (F.col("speed_mps").isNull() | (F.col("speed_mps") > F.lit(float(max_speed_mps))))
    return paired.groupBy("vehicle_id", "day").agg(
        F.sum("accepted_km").alias("km"),
        F.count_if(seg).alias("segments"),
        F.count_if(rejected).alias("rejected_segments"),
    )


def distance_histogram(pings: DataFrame, bucket_km=50, max_speed_mps=MAX_SPEED_MPS, day=None) -> DataFrame:
    """Vehicles per distance bucket for one day; empty buckets are omitted; ordered by bucket."""
    one_day = on_day(pings, day) if day is not None else pings
    km = vehicle_daily_distance(one_day, max_speed_mps)
    return histogram(km, "km", bucket_km, count_name="num_vehicles").orderBy("bucket_id")


def vehicle_distance_buckets(pings: DataFrame, bucket_km=1, max_speed_mps=MAX_SPEED_MPS, day=None) -> DataFrame:
    """Each vehicle's distance bucket for a day (vehicles with at least one segment), count 1 each."""
    one_day = on_day(pings, day) if day is not None else pings
    km = vehicle_daily_distance(one_day, max_speed_mps).where(F.col("segments") > 0)
    b = bucket_id(F.col("km"), bucket_km)
    return km.select(
        b.alias("bucket_id"),
        bucket_label(b, bucket_km).alias("bucket_label"),
        F.lit(1).cast("bigint").alias("num_vehicles"),
        "vehicle_id",
    ).orderBy("bucket_id", "vehicle_id")


def distance_histogram_by_day(pings: DataFrame, bucket_km=50, max_speed_mps=MAX_SPEED_MPS) -> DataFrame:
    """For every day, vehicles per distance bucket."""
    km = vehicle_daily_distance(pings, max_speed_mps)
    return histogram(km, "km", bucket_km, count_name="num_vehicles", by=["day"])


def gps_fault_report(pings: DataFrame, max_speed_mps=MAX_SPEED_MPS) -> DataFrame:
    """Per vehicle and day: missing and zero positions, over-speed and zero-gap segments.

    Unpositioned rows are unioned (not joined) back beside the paired rows, so
    one grouped aggregation produces every count.
    """
    timed = pings.where(F.col("ts").isNotNull())
    paired = paired_positions(timed, max_speed_mps).select(
        "vehicle_id", "day", "lat", "lon",
        (F.col("_prev").isNotNull() & (F.col("gap_s") == 0)).alias("_zero_gap"),
        (F.col("_prev").isNotNull() & (F.col("gap_s") > 0)
         & (F.col("speed_mps") > F.lit(float(max_speed_mps)))).alias("_over"),
    )
    unpositioned = timed.where(F.col("lat").isNull() | F.col("lon").isNull()).select(
        "vehicle_id", day_of("ts").alias("day"), "lat", "lon",
        F.lit(False).alias("_zero_gap"), F.lit(False).alias("_over"),
    )
    rows = paired.unionByName(unpositioned)
    return rows.groupBy("vehicle_id", "day").agg(
        F.count_if(F.col("lat").isNull() | F.col("lon").isNull()).alias("null_positions"),
        F.count_if((F.col("lat") == 0) & (F.col("lon") == 0)).alias("zero_positions"),
        F.count_if("_over").alias("over_speed_segments"),
        F.count_if("_zero_gap").alias("zero_gap_segments"),
    )


def speed_profile_by_line_hour(pings: DataFrame, max_speed_mps=MAX_SPEED_MPS) -> DataFrame:
    """Mean speed of accepted segments per line and hour, taken from each segment's start ping."""
    paired = paired_positions(pings, max_speed_mps, extra=["line_id"])
    ok = F.col("_prev").isNotNull() & (F.col("gap_s") > 0) & (F.col("speed_mps") <= F.lit(float(max_speed_mps)))
    seg = paired.where(ok).select(
        F.col("_prev.line_id").alias("line_id"), F.hour("_prev.ts").alias("hour"), "distance_m", "gap_s"
    )
    return seg.groupBy("line_id", "hour").agg(
        F.count(F.lit(1)).alias("segments"),
        (F.sum("distance_m") / F.sum("gap_s")).alias("mean_speed_mps"),
    )


def vehicle_activity_summary(pings: DataFrame, max_speed_mps=MAX_SPEED_MPS) -> DataFrame:
    """Per vehicle and day: first and last report, reports, lines served (ascending) and kilometres."""
    timed = pings.where(F.col("ts").isNotNull())
    paired = paired_positions(timed, max_speed_mps, extra=["line_id"]).select(
        "vehicle_id", "day", "ts", "line_id", "accepted_km"
    )
    rest = timed.where(F.col("lat").isNull() | F.col("lon").isNull()).select(
        "vehicle_id", day_of("ts").alias("day"), "ts", "line_id", F.lit(0.0).alias("accepted_km")
    )
    rows = paired.unionByName(rest)
    return rows.groupBy("vehicle_id", "day").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("pings"),
        F.sort_array(F.collect_set("line_id")).alias("lines"),
        F.sum("accepted_km").alias("km"),
    )


def depot_label(depot) -> F.Column:
    """Depot name trimmed and lower-cased; 'unknown' when NULL or empty."""
    cleaned = F.lower(F.regexp_replace(depot, r"^\s+|\s+$", ""))
    return F.when(cleaned.isNull() | (cleaned == ""), F.lit("unknown")).otherwise(cleaned)


def distance_by_depot_day(pings: DataFrame, vehicles: DataFrame, max_speed_mps=MAX_SPEED_MPS) -> DataFrame:
    """Kilometres and active vehicles per cleaned depot and day; unregistered vehicles apart."""
    km = vehicle_daily_distance(pings, max_speed_mps)
    reg = vehicles.select(F.col("vehicle_id").alias("_vid"), depot_label(F.col("depot")).alias("_depot"))
    joined = km.join(reg, km["vehicle_id"] == reg["_vid"], "left")
    labelled = joined.select(
        F.when(F.col("_vid").isNull(), F.lit("unregistered")).otherwise(F.col("_depot")).alias("depot"),
        "day", "vehicle_id", "km",
    )
    return labelled.groupBy("depot", "day").agg(
        F.count_distinct("vehicle_id").alias("vehicles"), F.sum("km").alias("km")
    )


def fleet_utilisation(pings: DataFrame, vehicles: DataFrame, max_speed_mps=MAX_SPEED_MPS) -> DataFrame:
    """For every registered vehicle, idle ones included: active days, reports, km, first and last report."""
    per_vehicle = pings.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("_pings"),
        F.count_distinct(day_of("ts")).alias("_days"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    km = vehicle_daily_distance(pings, max_speed_mps).groupBy("vehicle_id").agg(F.sum("km").alias("_km"))
    reg = vehicles.select("vehicle_id", "depot")
    out = reg.join(per_vehicle, "vehicle_id", "left").join(km, "vehicle_id", "left")
    return out.select(
        "vehicle_id", "depot",
        F.coalesce(F.col("_days"), F.lit(0)).cast("bigint").alias("active_days"),
        F.coalesce(F.col("_pings"), F.lit(0)).cast("bigint").alias("pings"),
        F.coalesce(F.col("_km"), F.lit(0.0)).alias("km"),
        "first_ts", "last_ts",
    )


# DuckDB statements computing the same results over tables registered under their names.
_SEGMENTS_CTE = """
p AS (
  SELECT vehicle_id, CAST(ts AS DATE) AS day, ts, lat, lon, line_id FROM bus_pings
  WHERE ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
),
s AS (
  SELECT *, lag(ts) OVER o AS pts, lag(lat) OVER o AS plat, lag(lon) OVER o AS plon,
         lag(line_id) OVER o AS pline
  FROM p WINDOW o AS (PARTITION BY vehicle_id, day ORDER BY ts, lat, lon, line_id NULLS LAST)
),
m AS (
  SELECT *,
    CASE WHEN pts IS NOT NULL THEN 2 * 6371008.8 * asin(least(1, sqrt(
      pow(sin(radians(lat - plat) / 2), 2) + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lon - plon) / 2), 2)
    ))) END AS d,
    CAST(date_diff('second', pts, ts) AS BIGINT) AS g
  FROM s
),
k AS (
  SELECT *, CASE WHEN g > 0 THEN d / g END AS v,
         CASE WHEN pts IS NOT NULL AND g > 0 AND d / g <= 28 THEN d / 1000 ELSE 0 END AS km
  FROM m
)"""

_DAILY_CTE = f"""{_SEGMENTS_CTE},
vd AS (
  SELECT vehicle_id, day, sum(km) AS km, count(pts) AS segments,
         count(*) FILTER (WHERE pts IS NOT NULL AND (v IS NULL OR v > 28)) AS rejected_segments
  FROM k GROUP BY 1, 2
)"""

TRAJECTORY_SEGMENTS_SQL = f"""
WITH {_SEGMENTS_CTE}
SELECT vehicle_id, day, pts AS start_ts, ts AS end_ts, plat AS start_lat, plon AS start_lon,
       lat AS end_lat, lon AS end_lon, d AS distance_m, g AS gap_s, v AS speed_mps, km AS accepted_km
FROM k WHERE pts IS NOT NULL
"""

VEHICLE_DAILY_DISTANCE_SQL = f"""
WITH {_DAILY_CTE}
SELECT vehicle_id, day, km, segments, rejected_segments FROM vd
"""

DISTANCE_HISTOGRAM_SQL = f"""
WITH {_DAILY_CTE}
SELECT b AS bucket_id, CAST(b * 50 AS VARCHAR) || '_' || CAST(b * 50 + 50 AS VARCHAR) AS bucket_label,
       count(*) AS num_vehicles
FROM (SELECT CAST(floor(km / 50) AS INTEGER) AS b FROM vd WHERE day = DATE '2013-01-07')
GROUP BY b ORDER BY b
"""

VEHICLE_DISTANCE_BUCKETS_SQL = f"""
WITH {_DAILY_CTE}
SELECT b AS bucket_id, CAST(b AS VARCHAR) || '_' || CAST(b + 1 AS VARCHAR) AS bucket_label,
       CAST(1 AS BIGINT) AS num_vehicles, vehicle_id
FROM (SELECT vehicle_id, CAST(floor(km) AS INTEGER) AS b FROM vd WHERE day = DATE '2013-01-07' AND segments > 0)
ORDER BY bucket_id, vehicle_id
"""

DISTANCE_HISTOGRAM_BY_DAY_SQL = f"""
WITH {_DAILY_CTE}
SELECT day, b AS bucket_id, CAST(b * 50 AS VARCHAR) || '_' || CAST(b * 50 + 50 AS VARCHAR) AS bucket_label,
       count(*) AS num_vehicles
FROM (SELECT day, CAST(floor(km / 50) AS INTEGER) AS b FROM vd)
GROUP BY day, b
"""

GPS_FAULT_REPORT_SQL = f"""
WITH {_SEGMENTS_CTE},
seg AS (
  SELECT vehicle_id, day, count(*) FILTER (WHERE pts IS NOT NULL AND g > 0 AND v > 28) AS o,
         count(*) FILTER (WHERE pts IS NOT NULL AND g = 0) AS z
  FROM k GROUP BY 1, 2
),
pos AS (
  SELECT vehicle_id, CAST(ts AS DATE) AS day,
         count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) AS np,
         count(*) FILTER (WHERE lat = 0 AND lon = 0) AS zp
  FROM bus_pings WHERE ts IS NOT NULL GROUP BY 1, 2
)
SELECT pos.vehicle_id, pos.day, np AS null_positions, zp AS zero_positions,
       coalesce(o, 0) AS over_speed_segments, coalesce(z, 0) AS zero_gap_segments
FROM pos LEFT JOIN seg ON pos.vehicle_id = seg.vehicle_id AND pos.day = seg.day
"""

SPEED_PROFILE_BY_LINE_HOUR_SQL = f"""
WITH {_SEGMENTS_CTE}
SELECT pline AS line_id, hour(pts) AS hour, count(*) AS segments, sum(d) / sum(g) AS mean_speed_mps
FROM k WHERE pts IS NOT NULL AND g > 0 AND v <= 28 GROUP BY 1, 2
"""

VEHICLE_ACTIVITY_SUMMARY_SQL = f"""
WITH {_DAILY_CTE},
t AS (
  SELECT vehicle_id, CAST(ts AS DATE) AS day, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS pings,
         list_sort(list(DISTINCT line_id) FILTER (WHERE line_id IS NOT NULL)) AS lines
  FROM bus_pings WHERE ts IS NOT NULL GROUP BY 1, 2
)
SELECT t.vehicle_id, t.day, first_ts, last_ts, pings, lines, coalesce(vd.km, 0.0) AS km
FROM t LEFT JOIN vd ON t.vehicle_id = vd.vehicle_id AND t.day = vd.day
"""

DISTANCE_BY_DEPOT_DAY_SQL = f"""
WITH {_DAILY_CTE},
lab AS (
  SELECT vd.vehicle_id, vd.day, vd.km,
         CASE WHEN v.vehicle_id IS NULL THEN 'unregistered'
              WHEN v.depot IS NULL OR regexp_replace(v.depot, '^\\s+|\\s+$', '', 'g') = '' THEN 'unknown'
              ELSE lower(regexp_replace(v.depot, '^\\s+|\\s+$', '', 'g')) END AS depot
  FROM vd LEFT JOIN vehicles v ON vd.vehicle_id = v.vehicle_id
)
SELECT depot, day, count(DISTINCT vehicle_id) AS vehicles, sum(km) AS km FROM lab GROUP BY 1, 2
"""

FLEET_UTILISATION_SQL = f"""
WITH {_DAILY_CTE},
a AS (
  SELECT vehicle_id, count(*) AS pings, count(DISTINCT CAST(ts AS DATE)) AS days, min(ts) AS first_ts,
         max(ts) AS last_ts
  FROM bus_pings GROUP BY 1
),
kk AS (SELECT vehicle_id, sum(km) AS km FROM vd GROUP BY 1)
SELECT v.vehicle_id, v.depot, coalesce(a.days, 0) AS active_days, coalesce(a.pings, 0) AS pings,
       coalesce(kk.km, 0.0) AS km, a.first_ts, a.last_ts
FROM vehicles v LEFT JOIN a ON v.vehicle_id = a.vehicle_id LEFT JOIN kk ON v.vehicle_id = kk.vehicle_id
"""
