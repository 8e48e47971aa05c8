"""Conflicting reports: a vehicle that sent several different ones for the same second.

The report nearest to where the vehicle last was beyond dispute is kept.  That
place is filled forward over one row per vehicle and second, so a vehicle's
history is never gathered in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingworks.functions.geo import great_circle_m
from pingworks.operators.sequences import fill_forward, order_key
from pingworks.schema import FEED_COLUMNS
from pingworks.sources.sinks import materialize

MOMENT = ["vehicle_id", "ts"]
TIE_ORDER = ["lat", "lon", "delay_s", "line_id", "pattern_id", "congestion", "stop_id", "at_stop"]


def resolve_conflicting_reports(pings: DataFrame, folder: str) -> DataFrame:
    """All rivals of each conflict: the ten feed columns, ``reports`` in the conflict and whether it is ``kept``.

    Equal reports count once.  Of a conflict's reports, the nearest to the
    vehicle's last undisputed position before it is kept, those without a
    position last; ties and vehicles without such a position go by
    ``TIE_ORDER``, NULLs last.  The distinct reports are written to ``folder``.
    """
    reports = materialize(pings.where(F.col("ts").isNotNull()).select(*FEED_COLUMNS).distinct(), folder)
    placed = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    moments = reports.groupBy(*MOMENT).agg(
        F.count(F.lit(1)).alias("reports"), F.max(F.when(placed, F.struct("lat", "lon"))).alias("_place"))
    moments = moments.withColumn("_place", F.when(F.col("reports") == 1, F.col("_place")))
    disputed = fill_forward(moments, ["vehicle_id"], ["ts"], "_place", "_before").where("reports > 1").select(
        *MOMENT, "reports", "_before")
    rivals = reports.join(disputed, MOMENT).withColumn(
        "_off", great_circle_m(F.col("_before.lat"), F.col("_before.lon"), F.col("lat"), F.col("lon")))
    best = rivals.groupBy(*MOMENT).agg(F.min(order_key(["_off", *TIE_ORDER])).alias("_best"))
    return rivals.join(best, MOMENT).select(
        *FEED_COLUMNS, "reports", (order_key(["_off", *TIE_ORDER]) == F.col("_best")).alias("kept"))


def without_losers(pings: DataFrame, resolved: DataFrame) -> DataFrame:
    """The pings without the reports that lost a conflict, copies included."""
    lost = resolved.where(~F.col("kept")).select(*[F.col(c).alias(f"_lost_{c}") for c in FEED_COLUMNS])
    return pings.join(lost, [F.col(c).eqNullSafe(F.col(f"_lost_{c}")) for c in FEED_COLUMNS], "left_anti")


# DuckDB statement of the same result over a table registered as bus_pings.
RESOLVE_CONFLICTING_REPORTS_SQL = """
WITH r AS (
  SELECT DISTINCT ts, line_id, pattern_id, congestion, lon, lat, delay_s, vehicle_id, stop_id, at_stop
  FROM bus_pings WHERE ts IS NOT NULL
),
n AS (SELECT *, count(*) OVER (PARTITION BY vehicle_id, ts) AS reports FROM r),
sure AS (SELECT vehicle_id, ts, lat, lon FROM n WHERE reports = 1 AND lat IS NOT NULL AND lon IS NOT NULL),
b AS (
  SELECT n.*, sure.lat AS b_lat, sure.lon AS b_lon
  FROM (SELECT * FROM n WHERE reports > 1) n
  ASOF LEFT JOIN sure ON n.vehicle_id = sure.vehicle_id AND n.ts > sure.ts
),
d AS (
  SELECT *, 2 * 6371008.8 * asin(least(1, sqrt(
    pow(sin(radians(lat - b_lat) / 2), 2)
    + cos(radians(b_lat)) * cos(radians(lat)) * pow(sin(radians(lon - b_lon) / 2), 2)))) AS off
  FROM b
)
SELECT ts, line_id, pattern_id, congestion, lon, lat, delay_s, vehicle_id, stop_id, at_stop, reports,
       row_number() OVER (
         PARTITION BY vehicle_id, ts
         ORDER BY CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN off END NULLS LAST, lat NULLS LAST,
                  lon NULLS LAST, delay_s NULLS LAST, line_id NULLS LAST, pattern_id NULLS LAST,
                  congestion NULLS LAST, stop_id NULLS LAST, at_stop NULLS LAST) = 1 AS kept
FROM d
"""
