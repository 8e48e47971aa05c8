"""How soon a passenger gets from every stop to every other by the buses that really ran, changes included."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingworks.functions.timecols import add_seconds, seconds_between
from pingworks.operators.filters import ts_literal
from pingworks.plans.arrivals import ARRIVALS_CTE
from pingworks.plans.journeys import passages
from pingworks.sources.sinks import materialize


def departures(pings: DataFrame, start, horizon_s) -> DataFrame:
    """``from_stop_id, to_stop_id, rides``: per section, its rides from ``start`` to ``start + horizon_s`` as ``(left, came)``.

    Of rides that leave in the same second only the fastest is kept, so a list
    has at most one entry a second, however many buses run.
    """
    begin, end = ts_literal(start), add_seconds(ts_literal(start), int(horizon_s))
    # A bus standing at a stop since before the start is told by its reports of that day.
    day = pings.where((F.col("ts") >= F.to_date(begin).cast("timestamp_ntz")) & (F.col("ts") <= end))
    section = ["from_stop_id", "to_stop_id"]
    return (
        passages(day).where((F.col("start_ts") >= begin) & F.col("from_stop_id").isNotNull() & F.col("to_stop_id").isNotNull())
        .groupBy(*section, F.col("start_ts").alias("left")).agg(F.min("end_ts").alias("came"))
        .groupBy(*section).agg(F.collect_list(F.struct("left", "came")).alias("rides"))
    )


def stops_reachable_in_time(pings: DataFrame, start, horizon_s, folder) -> DataFrame:
    """``from_stop_id, to_stop_id, arrival_ts, travel_s``: every other stop within ``horizon_s`` of ``start``, and how soon.

    Each round takes the stops reached sooner than before one ride further, by
    the ride that comes first of those still to leave; it ends when nothing
    gets sooner.  So a round has one row per pair of stops and section from
    there, not one per ride.  Rounds are tables under ``folder``.
    """
    spark = pings.sparkSession
    sections = materialize(departures(pings, start, horizon_s), f"{folder}/sections").select(
        F.col("from_stop_id").alias("_at"), F.col("to_stop_id").alias("_next"), "rides")
    pair = ["from_stop_id", "to_stop_id"]
    reached = sections.select(F.col("_at").alias("from_stop_id"), F.col("_at").alias("to_stop_id")).distinct().select(
        *pair, ts_literal(start).alias("arrival_ts"), F.lit(True).alias("sooner"))
    turn = 0
    while True:
        reached = materialize(reached, f"{folder}/round={turn}")
        if reached.where("sooner").isEmpty():
            break
        further = reached.where("sooner").join(sections, F.col("to_stop_id") == F.col("_at")).select(
            "from_stop_id", F.col("_next").alias("to_stop_id"),
            F.expr("array_min(transform(filter(rides, r -> r.left >= arrival_ts), r -> r.came))").alias("arrival_ts"),
        ).where(F.col("arrival_ts").isNotNull())
        known = reached.select(*pair, "arrival_ts", F.col("arrival_ts").alias("_before"))
        reached = known.unionByName(further, allowMissingColumns=True).groupBy(*pair).agg(
            F.min("arrival_ts").alias("arrival_ts"), F.min("_before").alias("_before")
        ).select(*pair, "arrival_ts", (F.col("_before").isNull() | (F.col("arrival_ts") < F.col("_before"))).alias("sooner"))
        turn += 1
    return spark.read.schema(reached.schema).parquet(f"{folder}/round={turn}").where("from_stop_id <> to_stop_id").select(
        *pair, "arrival_ts", seconds_between(ts_literal(start), "arrival_ts").alias("travel_s"))


STOPS_REACHABLE_IN_TIME_SQL = f"""
WITH RECURSIVE {ARRIVALS_CTE},
n AS (
  SELECT line_id, stop_id, arrival_ts, lead(line_id) OVER o AS next_line, lead(stop_id) OVER o AS next_stop,
         lead(arrival_ts) OVER o AS next_ts
  FROM a WINDOW o AS (PARTITION BY vehicle_id, day ORDER BY arrival_ts, line_id NULLS LAST, stop_id NULLS LAST)
),
rides AS (
  SELECT DISTINCT stop_id AS s, next_stop AS e, arrival_ts AS dep, next_ts AS arr FROM n
  WHERE line_id = next_line AND stop_id <> -1 AND next_stop <> -1
    AND arrival_ts >= TIMESTAMP '2013-01-07 06:30:00' AND next_ts <= TIMESTAMP '2013-01-07 07:00:00'
),
reach AS (
  SELECT DISTINCT s AS o, s AS here, TIMESTAMP '2013-01-07 06:30:00' AS t FROM rides
  UNION
  SELECT o, e, arr FROM reach JOIN rides ON s = here AND dep >= t
)
SELECT o AS from_stop_id, here AS to_stop_id, min(t) AS arrival_ts,
       date_diff('second', TIMESTAMP '2013-01-07 06:30:00', min(t)) AS travel_s
FROM reach WHERE o <> here GROUP BY o, here
"""
