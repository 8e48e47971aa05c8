"""Feed hygiene: copies, conflicts, faults, orphans and unknown references.

Duplicates are collapsed with grouped aggregations over the ten feed
columns (NULL equal to NULL, as in ``GROUP BY``).  Partial aggregation folds
copies map-side, so even a group of copies holding a third of the feed
reaches its reducer as one row per upstream task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingworks.functions.geo import great_circle_m
from pingworks.functions.timecols import day_of
from pingworks.operators.sequences import order_key_nulls_first
from pingworks.schema import FEED_COLUMNS


def dedupe_pings(pings: DataFrame) -> DataFrame:
    """One row per distinct report (ten feed columns), earliest ``received_at`` and number of copies."""
    return pings.groupBy(*FEED_COLUMNS).agg(
        F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("copies")
    )


LATEST_COLUMNS = ["vehicle_id", "ts", "line_id", "lat", "lon", "stop_id", "at_stop", "delay_s"]
LATEST_ORDER = ["ts", "received_at", "lat", "lon", "delay_s", "line_id", "stop_id"]


def latest_vehicle_position(pings: DataFrame) -> DataFrame:
    """Each vehicle's most recent positioned report; ties go to the latest delivery, then larger values.

    An arg-max per vehicle (``max_by``), folded map-side; arrival order never matters.
    """
    rows = pings.where(F.col("ts").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    picked = rows.groupBy("vehicle_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in LATEST_COLUMNS]), order_key_nulls_first(LATEST_ORDER)).alias("_r")
    )
    return picked.select(*[F.col(f"_r.{c}").alias(c) for c in LATEST_COLUMNS])


def ping_quality_report(pings: DataFrame, late_after_s=300) -> DataFrame:
    """Per vehicle and day (NULL day for NULL ts): repeats, conflicts, missing/zero positions, late rows.

    Three stacked aggregations, each smaller than the last: per distinct
    report, per (vehicle, day, ts), per (vehicle, day).
    """
    late = F.col("received_at") > F.timestamp_add("SECOND", F.lit(late_after_s), F.col("ts"))
    reports = pings.groupBy(*FEED_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(late).alias("_late")
    )
    per_ts = reports.groupBy("vehicle_id", day_of("ts").alias("day"), "ts").agg(
        F.sum("_n").alias("_rows"),
        F.count(F.lit(1)).alias("_reports"),
        F.sum(F.when(F.col("lat").isNull() | F.col("lon").isNull(), F.col("_n")).otherwise(0)).alias("_nullpos"),
        F.sum(F.when((F.col("lat") == 0) & (F.col("lon") == 0), F.col("_n")).otherwise(0)).alias("_zeropos"),
        F.sum("_late").alias("_late"),
    )
    return per_ts.groupBy("vehicle_id", "day").agg(
        F.sum("_rows").alias("rows"),
        (F.sum("_rows") - F.sum("_reports")).alias("repeats"),
        F.count_if(F.col("ts").isNotNull() & (F.col("_reports") >= 2)).alias("conflicts"),
        F.sum("_nullpos").alias("null_positions"),
        F.sum("_zeropos").alias("zero_positions"),
        F.sum("_late").alias("late_rows"),
    )


def orphan_pings(pings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Vehicles reporting positions that the fleet register does not know, with their activity.

    Pings are aggregated per vehicle first, so the anti-join sees one row per vehicle.
    """
    per_vehicle = pings.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("pings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_distinct(day_of("ts")).alias("days"),
    )
    return per_vehicle.join(vehicles.select("vehicle_id"), "vehicle_id", "left_anti")


def unknown_reference_ids(pings: DataFrame, lines: DataFrame, stops: DataFrame, patterns: DataFrame) -> DataFrame:
    """Lines, stops and patterns named in pings that the network tables do not know.

    Kinds: ``line``, ``stop`` (other than -1), ``pattern`` (exact text) and
    ``pattern_line`` (a known pattern reported with another line).  Pings are
    counted per id before each anti-join.
    """
    by_line = pings.where(F.col("line_id").isNotNull()).groupBy("line_id").agg(F.count(F.lit(1)).alias("pings"))
    bad_line = by_line.join(lines.select("line_id"), "line_id", "left_anti").select(
        F.lit("line").alias("kind"), F.col("line_id").cast("string").alias("value"), "pings"
    )
    by_stop = pings.where(F.col("stop_id").isNotNull() & (F.col("stop_id") != -1)).groupBy("stop_id").agg(
        F.count(F.lit(1)).alias("pings")
    )
    bad_stop = by_stop.join(stops.select("stop_id"), "stop_id", "left_anti").select(
        F.lit("stop").alias("kind"), F.col("stop_id").cast("string").alias("value"), "pings"
    )
    by_pattern_line = pings.where(F.col("pattern_id").isNotNull()).groupBy("pattern_id", "line_id").agg(
        F.count(F.lit(1)).alias("pings")
    )
    known_patterns = patterns.select("pattern_id").distinct()
    bad_pattern = (
        by_pattern_line.join(known_patterns, "pattern_id", "left_anti")
        .groupBy("pattern_id").agg(F.sum("pings").alias("pings"))
        .select(F.lit("pattern").alias("kind"), F.col("pattern_id").alias("value"), "pings")
    )
    pattern_lines = patterns.select("pattern_id", "line_id").distinct()
    known = by_pattern_line.where(F.col("line_id").isNotNull()).join(known_patterns, "pattern_id", "left_semi")
    bad_pattern_line = (
        known.join(pattern_lines, ["pattern_id", "line_id"], "left_anti")
        .groupBy("pattern_id").agg(F.sum("pings").alias("pings"))
        .select(F.lit("pattern_line").alias("kind"), F.col("pattern_id").alias("value"), "pings")
    )
    return bad_line.unionByName(bad_stop).unionByName(bad_pattern).unionByName(bad_pattern_line)


def stop_position_check(pings: DataFrame, stops: DataFrame, far_m=100.0) -> DataFrame:
    """Distance of at-stop pings from their stop's registered position, per stop."""
    rows = pings.where(
        (F.col("at_stop") == 1) & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    ).select("stop_id", "lat", "lon")
    ref = stops.select("stop_id", F.col("lat").alias("_slat"), F.col("lon").alias("_slon"))
    joined = rows.join(ref, "stop_id", "inner").withColumn(
        "_d", great_circle_m(F.col("lat"), F.col("lon"), F.col("_slat"), F.col("_slon"))
    )
    return joined.groupBy("stop_id").agg(
        F.count(F.lit(1)).alias("pings"),
        F.avg("_d").alias("mean_distance_m"),
        F.max("_d").alias("max_distance_m"),
        F.count_if(F.col("_d") > F.lit(far_m)).alias("far_pings"),
    )


def pattern_conformance(pings: DataFrame, patterns: DataFrame) -> DataFrame:
    """Per line and pattern: at-stop pings, those naming a stop on the reported pattern, and the rest.

    Pings are first counted per (line, pattern, stop), so the join with the
    pattern's stop list sees one row per distinct triple.
    """
    rows = pings.where(
        (F.col("at_stop") == 1) & F.col("pattern_id").isNotNull() & (F.col("stop_id") != -1)
    )
    per_stop = rows.groupBy("line_id", "pattern_id", "stop_id").agg(F.count(F.lit(1)).alias("_n"))
    on_pattern = patterns.select("pattern_id", "stop_id").distinct().withColumn("_on", F.lit(True))
    joined = per_stop.join(on_pattern, ["pattern_id", "stop_id"], "left")
    out = joined.groupBy("line_id", "pattern_id").agg(
        F.sum("_n").alias("pings"),
        F.sum(F.when(F.col("_on"), F.col("_n")).otherwise(0)).alias("conforming"),
    )
    return out.withColumn("off_pattern", F.col("pings") - F.col("conforming"))


# DuckDB statements computing the same results over tables registered under their names.
DEDUPE_PINGS_SQL = """
SELECT ts, line_id, pattern_id, congestion, lon, lat, delay_s, vehicle_id, stop_id, at_stop,
       min(received_at) AS received_at, count(*) AS copies
FROM bus_pings GROUP BY ALL
"""

LATEST_VEHICLE_POSITION_SQL = """
SELECT vehicle_id, ts, line_id, lat, lon, stop_id, at_stop, delay_s FROM (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY ts DESC, received_at DESC NULLS LAST,
      lat DESC NULLS LAST, lon DESC NULLS LAST, delay_s DESC NULLS LAST, line_id DESC NULLS LAST,
      stop_id DESC NULLS LAST) AS rn
  FROM bus_pings WHERE ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
) WHERE rn = 1
"""

PING_QUALITY_REPORT_SQL = """
WITH d AS (
  SELECT vehicle_id, CAST(ts AS DATE) AS day, ts, count(*) AS n
  FROM bus_pings GROUP BY ts, line_id, pattern_id, congestion, lon, lat, delay_s, vehicle_id, stop_id, at_stop
),
c AS (
  SELECT vehicle_id, day, count(*) AS conflicts FROM (
    SELECT vehicle_id, day, ts FROM d WHERE ts IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) >= 2
  ) GROUP BY 1, 2
),
dd AS (SELECT vehicle_id, day, count(*) AS distinct_rows FROM d GROUP BY 1, 2),
r AS (
  SELECT vehicle_id, CAST(ts AS DATE) AS day, count(*) AS rows,
         count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) AS null_positions,
         count(*) FILTER (WHERE lat = 0 AND lon = 0) AS zero_positions,
         count(*) FILTER (WHERE received_at > ts + INTERVAL 300 SECOND) AS late_rows
  FROM bus_pings GROUP BY 1, 2
)
SELECT r.vehicle_id, r.day, rows, rows - distinct_rows AS repeats, coalesce(conflicts, 0) AS conflicts,
       null_positions, zero_positions, late_rows
FROM r
JOIN dd ON r.vehicle_id = dd.vehicle_id AND r.day IS NOT DISTINCT FROM dd.day
LEFT JOIN c ON r.vehicle_id = c.vehicle_id AND r.day IS NOT DISTINCT FROM c.day
"""

ORPHAN_PINGS_SQL = """
SELECT vehicle_id, count(*) AS pings, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT CAST(ts AS DATE)) AS days
FROM bus_pings WHERE vehicle_id NOT IN (SELECT vehicle_id FROM vehicles) GROUP BY 1
"""

UNKNOWN_REFERENCE_IDS_SQL = """
SELECT 'line' AS kind, CAST(line_id AS VARCHAR) AS value, count(*) AS pings FROM bus_pings
WHERE line_id IS NOT NULL AND line_id NOT IN (SELECT line_id FROM bus_lines) GROUP BY 1, 2
UNION ALL
SELECT 'stop', CAST(stop_id AS VARCHAR), count(*) FROM bus_pings
WHERE stop_id IS NOT NULL AND stop_id <> -1 AND stop_id NOT IN (SELECT stop_id FROM bus_stops) GROUP BY 1, 2
UNION ALL
SELECT 'pattern', pattern_id, count(*) FROM bus_pings
WHERE pattern_id IS NOT NULL AND pattern_id NOT IN (SELECT pattern_id FROM pattern_stops) GROUP BY 1, 2
UNION ALL
SELECT 'pattern_line', p.pattern_id, count(*) FROM bus_pings p
WHERE p.pattern_id IN (SELECT pattern_id FROM pattern_stops) AND p.line_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM pattern_stops s WHERE s.pattern_id = p.pattern_id AND s.line_id = p.line_id)
GROUP BY 1, 2
"""

STOP_POSITION_CHECK_SQL = """
WITH j AS (
  SELECT p.stop_id, 2 * 6371008.8 * asin(least(1, sqrt(
      pow(sin(radians(s.lat - p.lat) / 2), 2) + cos(radians(p.lat)) * cos(radians(s.lat))
      * pow(sin(radians(s.lon - p.lon) / 2), 2)))) AS d
  FROM bus_pings p JOIN bus_stops s ON p.stop_id = s.stop_id
  WHERE p.at_stop = 1 AND p.lat IS NOT NULL AND p.lon IS NOT NULL
)
SELECT stop_id, count(*) AS pings, avg(d) AS mean_distance_m, max(d) AS max_distance_m,
       count(*) FILTER (WHERE d > 100) AS far_pings
FROM j GROUP BY 1
"""

PATTERN_CONFORMANCE_SQL = """
WITH r AS (
  SELECT p.line_id, p.pattern_id,
         EXISTS (SELECT 1 FROM pattern_stops s WHERE s.pattern_id = p.pattern_id AND s.stop_id = p.stop_id) AS ok
  FROM bus_pings p WHERE p.at_stop = 1 AND p.pattern_id IS NOT NULL AND p.stop_id <> -1
)
SELECT line_id, pattern_id, count(*) AS pings, count(*) FILTER (WHERE ok) AS conforming,
       count(*) FILTER (WHERE NOT ok) AS off_pattern
FROM r GROUP BY 1, 2
"""
