"""Which stops see the most vehicles.

Distinct vehicles per stop come from ``collect_set`` (whose size is the
distinct count, so one shuffle serves both).  Partial aggregation dedupes
(stop, vehicle) before the shuffle, so a stop's state is bounded by the
fleet size, not by its pings.  "Most" keeps every tie: the maximum is a
pre-aggregated one-row (or one-row-per-window) table joined back.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingworks.functions.timecols import day_of, epoch_seconds
from pingworks.operators.aggregates import distinct_members, top_with_ties
from pingworks.operators.filters import at_stops, within_horizon

def _epoch():
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def busiest_stops(pings: DataFrame, start, horizon_s) -> DataFrame:
    """Stops with the most distinct vehicles in ``[start, start + horizon]``, ties kept, by stop."""
    kept = pings.transform(lambda d: at_stops(d, strict=True)).transform(
        lambda d: within_horizon(d, start, horizon_s)
    )
    members = distinct_members(kept, ["stop_id"], "vehicle_id", count_name="num_vehicles", list_name="vehicle_ids")
    return top_with_ties(members, "num_vehicles").select("stop_id", "vehicle_ids").orderBy("stop_id")


def stop_vehicle_sets(pings: DataFrame) -> DataFrame:
    """Per stop and day, the distinct vehicles seen at the stop (ascending) and their number."""
    kept = pings.where(F.col("ts").isNotNull()).transform(lambda d: at_stops(d, strict=True)).select(
        "stop_id", day_of("ts").alias("day"), "vehicle_id"
    )
    members = distinct_members(kept, ["stop_id", "day"], "vehicle_id", count_name="num_vehicles",
                               list_name="vehicle_ids")
    return members.select("stop_id", "day", "num_vehicles", "vehicle_ids")


def approx_distinct_vehicles_per_stop_day(pings: DataFrame, rsd=0.02) -> DataFrame:
    """Approximate distinct vehicles per stop and day (HyperLogLog++, mergeable and fixed-size state)."""
    kept = pings.where(F.col("ts").isNotNull()).transform(lambda d: at_stops(d, strict=True))
    return kept.groupBy("stop_id", day_of("ts").alias("day")).agg(
        F.approx_count_distinct("vehicle_id", rsd).alias("approx_vehicles")
    )


def half_hour_start(ts) -> F.Column:
    """Start of the half-hour window holding ``ts`` (windows start at each whole and half hour)."""
    return F.timestamp_add("SECOND", F.floor(epoch_seconds(ts) / 1800) * 1800, _epoch())


def busiest_stops_by_window(pings: DataFrame, window_s=1800) -> DataFrame:
    """For every window with at-stop pings, the stops with the most distinct vehicles, ties kept."""
    kept = pings.where(F.col("ts").isNotNull()).transform(lambda d: at_stops(d, strict=True)).select(
        F.timestamp_add("SECOND", F.floor(epoch_seconds("ts") / window_s) * window_s, _epoch()).alias("window_start"),
        "stop_id", "vehicle_id",
    )
    members = distinct_members(kept, ["window_start", "stop_id"], "vehicle_id", count_name="num_vehicles",
                               list_name="vehicle_ids")
    return top_with_ties(members, "num_vehicles", by=["window_start"]).select(
        "window_start", "stop_id", "num_vehicles", "vehicle_ids"
    )


def top_stops_by_vehicles(pings: DataFrame, k=10) -> DataFrame:
    """The ``k`` stops with the most distinct vehicles over the whole period, ties at the cut kept.

    ``rank = 1 + stops with a strictly larger count``.  The cut value comes from
    a distributed top-k (``orderBy().limit()`` keeps ``k`` rows per partition)
    evaluated once as a scalar subquery, and ranks are computed only over the
    stops at or above it.
    """
    counts = (
        pings.transform(lambda d: at_stops(d, strict=True))
        .groupBy("stop_id")
        .agg(F.count_distinct("vehicle_id").alias("num_vehicles"))
    )
    cut = counts.orderBy(F.col("num_vehicles").desc()).limit(k).agg(F.min("num_vehicles"))
    kept = counts.where(F.col("num_vehicles") >= cut.scalar())
    return kept.withColumn(
        "rank", F.rank().over(Window.orderBy(F.col("num_vehicles").desc())).cast("int")
    ).select("stop_id", "num_vehicles", "rank")


def daily_vehicle_summaries(pings: DataFrame) -> DataFrame:
    """``stop_id, day, vehicles``: a sketch of the distinct vehicles at each stop and day, small and mergeable."""
    rows = pings.where((F.col("at_stop") == 1) & F.col("ts").isNotNull() & F.col("stop_id").isNotNull())
    return rows.groupBy("stop_id", day_of("ts").alias("day")).agg(F.hll_sketch_agg("vehicle_id", 12).alias("vehicles"))


def distinct_vehicles_by_period(summaries: DataFrame, periods) -> DataFrame:
    """About how many different vehicles came to each stop in each period, from daily summaries alone.

    ``periods`` lists first and last days, both included; they may overlap.
    Returns ``stop_id, first_day, last_day, approx_vehicles`` for the stops with
    vehicles in the period.  The standard error is about 1.6%, and small
    counts are exact.
    """
    listed = summaries.sparkSession.createDataFrame(sorted(set(periods)), "first_day string, last_day string").select(
        F.col("first_day").cast("date").alias("first_day"), F.col("last_day").cast("date").alias("last_day"))
    days = listed.where("first_day <= last_day").withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    return summaries.join(days, "day").groupBy("stop_id", "first_day", "last_day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("vehicles")).alias("approx_vehicles"))


# DuckDB statements computing the same results over tables registered under their names.
BUSIEST_STOPS_SQL = """
WITH c AS (
  SELECT stop_id, list_sort(list(DISTINCT vehicle_id)) AS vehicle_ids, count(DISTINCT vehicle_id) AS n
  FROM bus_pings
  WHERE at_stop = 1 AND ts BETWEEN TIMESTAMP '2013-01-07 06:30:00' AND TIMESTAMP '2013-01-07 07:00:00'
  GROUP BY stop_id
)
SELECT stop_id, vehicle_ids FROM c WHERE n = (SELECT max(n) FROM c) ORDER BY stop_id
"""

STOP_VEHICLE_SETS_SQL = """
SELECT stop_id, CAST(ts AS DATE) AS day, count(DISTINCT vehicle_id) AS num_vehicles,
       list_sort(list(DISTINCT vehicle_id)) AS vehicle_ids
FROM bus_pings WHERE at_stop = 1 AND ts IS NOT NULL GROUP BY 1, 2
"""

BUSIEST_STOPS_BY_WINDOW_SQL = """
WITH c AS (
  SELECT TIMESTAMP '1970-01-01' + to_seconds(CAST(floor(epoch(ts) / 1800) AS BIGINT) * 1800) AS window_start,
         stop_id, count(DISTINCT vehicle_id) AS num_vehicles, list_sort(list(DISTINCT vehicle_id)) AS vehicle_ids
  FROM bus_pings WHERE at_stop = 1 AND ts IS NOT NULL GROUP BY 1, 2
)
SELECT window_start, stop_id, num_vehicles, vehicle_ids FROM c
QUALIFY num_vehicles = max(num_vehicles) OVER (PARTITION BY window_start)
"""

TOP_STOPS_BY_VEHICLES_SQL = """
WITH c AS (SELECT stop_id, count(DISTINCT vehicle_id) AS num_vehicles FROM bus_pings WHERE at_stop = 1 GROUP BY 1),
r AS (SELECT stop_id, num_vehicles, CAST(rank() OVER (ORDER BY num_vehicles DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 10
"""
