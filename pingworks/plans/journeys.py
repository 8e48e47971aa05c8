"""Journeys between stops: how steady they are, what traffic costs them, and how long changing lines takes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingworks.functions.timecols import backwards, day_of, seconds_between
from pingworks.operators.aggregates import exact_percentiles
from pingworks.operators.sequences import fill_forward, spread, with_previous
from pingworks.plans.arrivals import ARRIVALS_CTE, arrivals, transitions


def passages(pings: DataFrame) -> DataFrame:
    """Moves between two known stops: ``vehicle_id, line_id, from_stop_id, to_stop_id, start_ts, end_ts, travel_s``."""
    return transitions(pings).where((F.col("from_stop_id") != -1) & (F.col("to_stop_id") != -1))


def stop_pair_reliability(pings: DataFrame, wide=1.0) -> DataFrame:
    """Per line, stop pair and hour of departure: exact percentiles of the travel time and their spread.

    A section is ``unreliable`` when the spread between the 10th and the 90th
    percentile exceeds ``wide`` times the median.
    """
    by = ["line_id", "from_stop_id", "to_stop_id", "hour"]
    found = exact_percentiles(passages(pings).withColumn("hour", F.hour("start_ts")), by, "travel_s", [10, 50, 90])
    spread = F.col("p90") - F.col("p10")
    return found.select(
        *by, F.col("n").alias("travels"), F.col("p10").alias("p10_s"), F.col("p50").alias("p50_s"),
        F.col("p90").alias("p90_s"), spread.alias("spread_s"), (spread > F.col("p50") * F.lit(wide)).alias("unreliable"),
    )


def traffic_time_lost(pings: DataFrame) -> DataFrame:
    """Per stop pair: passages with and without a traffic jam, the usual free time and the seconds lost to jams.

    A passage is jammed when the vehicle reported a jam between its two
    arrivals.  The last such report up to the second arrival tells, so no
    passage is joined with the reports under way.
    """
    asked = passages(pings).select(
        "vehicle_id", F.col("end_ts").alias("ts"), "start_ts", "from_stop_id", "to_stop_id", "travel_s", F.lit(1).alias("_ask"))
    jams = pings.where(F.col("ts").isNotNull() & (F.col("congestion") == 1)).select(
        "vehicle_id", "ts", F.col("ts").alias("_jam"), F.lit(0).alias("_ask"))
    told = fill_forward(asked.unionByName(jams, allowMissingColumns=True), ["vehicle_id"], ["ts", "_ask"], "_jam", "_last_jam")
    pair = ["from_stop_id", "to_stop_id"]
    judged = told.where(F.col("_ask") == 1).select(
        *pair, "travel_s", F.coalesce(F.col("_last_jam") >= F.col("start_ts"), F.lit(False)).alias("_jammed"))
    free = exact_percentiles(judged.where(~F.col("_jammed")), pair, "travel_s", [50]).select(*pair, F.col("p50").alias("free_s"))
    totals = judged.groupBy(*pair).agg(
        F.count_if("_jammed").alias("jammed"), F.count_if(~F.col("_jammed")).alias("free"),
        F.sum(F.when(F.col("_jammed"), F.col("travel_s")).otherwise(0)).alias("_jammed_s"),
    )
    return totals.join(free, pair, "left").select(
        *pair, "jammed", "free", "free_s", (F.col("_jammed_s") - F.col("jammed") * F.col("free_s")).alias("lost_s"))


def traffic_incidents(pings: DataFrame, within_s=1800) -> DataFrame:
    """Several buses in a row held up between two stops: when, how many, and the seconds they lost.

    A passage is slow when it takes more than twice the section's lower median
    ``usual_s``.  An incident is a run of slow passages of one section and day,
    each starting within ``within_s`` of the one before, by two vehicles or
    more; any other passage in between ends it.
    """
    pair = ["from_stop_id", "to_stop_id"]
    moves = passages(pings)
    usual = exact_percentiles(moves, pair, "travel_s", [50]).select(
        *pair, F.col("n").alias("passages"), F.col("p50").alias("usual_s"))
    judged = moves.join(usual, pair).withColumns({
        "day": day_of("start_ts"), "_slow": F.col("travel_s") > 2 * F.col("usual_s"), "_shorter": -F.col("travel_s")})
    group, order = [*pair, "day"], ["start_ts", "_shorter", "vehicle_id", "line_id"]
    paired = with_previous(judged, group, order, ["_slow", "start_ts"], prev="_prev", ts="start_ts")
    follows = F.col("_prev._slow") & (seconds_between("_prev.start_ts", "start_ts") <= within_s)
    opens = F.when(F.col("_slow") & ~F.coalesce(follows, F.lit(False)), F.col("start_ts"))
    runs = fill_forward(paired.withColumn("_opens", opens).drop("_prev"), group, order, "_opens", "_run", ts="start_ts")
    return runs.where("_slow").groupBy(*pair, "_run", "usual_s", "passages").agg(
        F.max("end_ts").alias("end_ts"), F.count_distinct("vehicle_id").alias("vehicles"),
        F.sum(F.col("travel_s") - F.col("usual_s")).alias("lost_s"),
    ).where("vehicles > 1").select(
        *pair, F.col("_run").alias("start_ts"), "end_ts", "vehicles", "lost_s", "usual_s", "passages")


def transfer_waits(pings: DataFrame) -> DataFrame:
    """Per stop and pair of lines: how long after an arrival of one line the other's next bus comes that day.

    Each arrival asks once for every other line of the stop and day; the
    answer is filled in backwards in time, without pairing arrivals.  Arrivals
    are gathered by stop and day once, in more tasks as the reports grow.
    """
    known = arrivals(pings).where(F.col("line_id").isNotNull() & (F.col("stop_id") != -1))
    came = spread(known.select("stop_id", "day", "line_id", "arrival_ts"), "stop_id", "day").groupBy(
        "stop_id", "day", "line_id", "arrival_ts").agg(F.count(F.lit(1)).alias("n"))
    others = came.select("stop_id", "day", F.col("line_id").alias("to_line_id")).distinct()
    asked = came.join(others, ["stop_id", "day"]).where(F.col("line_id") != F.col("to_line_id")).select(
        "stop_id", "day", "to_line_id", F.col("line_id").alias("from_line_id"), "arrival_ts", "n", F.lit(1).alias("_ask"))
    buses = came.select("stop_id", "day", F.col("line_id").alias("to_line_id"), "arrival_ts",
                        F.col("arrival_ts").alias("_bus"), F.lit(0).alias("_ask"))
    both = asked.unionByName(buses, allowMissingColumns=True).withColumn("_back", backwards("arrival_ts"))
    met = fill_forward(both, ["stop_id", "day", "to_line_id"], ["_back", "_ask"], "_bus", "_next", ts="_back")
    waits = met.where((F.col("_ask") == 1) & F.col("_next").isNotNull()).withColumn(
        "_wait", seconds_between("arrival_ts", "_next"))
    return waits.groupBy("stop_id", "from_line_id", "to_line_id").agg(
        F.sum("n").alias("transfers"),
        (F.sum(F.col("_wait") * F.col("n")) / F.sum("n")).alias("mean_wait_s"),
        F.max("_wait").alias("max_wait_s"),
    )


# DuckDB statements computing the same results over tables registered under their names.
_PASSAGES_CTE = f"""{ARRIVALS_CTE},
p AS (
  SELECT *, lag(line_id) OVER o AS pl, lag(stop_id) OVER o AS from_stop_id, lag(arrival_ts) OVER o AS start_ts
  FROM a
  WINDOW o AS (PARTITION BY vehicle_id, day ORDER BY arrival_ts, line_id NULLS LAST, stop_id NULLS LAST)
),
h AS (
  SELECT vehicle_id, line_id, from_stop_id, stop_id AS to_stop_id, start_ts, arrival_ts AS end_ts,
         date_diff('second', start_ts, arrival_ts) AS s
  FROM p WHERE pl = line_id AND from_stop_id <> -1 AND stop_id <> -1
)"""

STOP_PAIR_RELIABILITY_SQL = f"""
WITH {_PASSAGES_CTE},
c AS (
  SELECT *, hour(start_ts) AS hour,
         cume_dist() OVER (PARTITION BY line_id, from_stop_id, to_stop_id, hour(start_ts) ORDER BY s) AS share
  FROM h
),
q AS (
  SELECT line_id, from_stop_id, to_stop_id, CAST(hour AS INTEGER) AS hour, count(*) AS travels,
         min(s) FILTER (WHERE share >= 0.1) AS p10_s, min(s) FILTER (WHERE share >= 0.5) AS p50_s,
         min(s) FILTER (WHERE share >= 0.9) AS p90_s
  FROM c GROUP BY ALL
)
SELECT *, p90_s - p10_s AS spread_s, p90_s - p10_s > p50_s AS unreliable FROM q
"""

TRAFFIC_TIME_LOST_SQL = f"""
WITH {_PASSAGES_CTE},
j AS (
  SELECT from_stop_id, to_stop_id, s, EXISTS (
    SELECT 1 FROM bus_pings b
    WHERE b.vehicle_id = h.vehicle_id AND b.congestion = 1 AND b.ts BETWEEN h.start_ts AND h.end_ts) AS jam
  FROM h
),
c AS (SELECT *, cume_dist() OVER (PARTITION BY from_stop_id, to_stop_id, jam ORDER BY s) AS share FROM j),
f AS (
  SELECT from_stop_id, to_stop_id, count(*) FILTER (WHERE jam) AS jammed, count(*) FILTER (WHERE NOT jam) AS free,
         min(s) FILTER (WHERE NOT jam AND share >= 0.5) AS free_s, coalesce(sum(s) FILTER (WHERE jam), 0) AS jam_s
  FROM c GROUP BY 1, 2
)
SELECT from_stop_id, to_stop_id, jammed, free, free_s, CAST(jam_s - jammed * free_s AS BIGINT) AS lost_s FROM f
"""

TRAFFIC_INCIDENTS_SQL = f"""
WITH {_PASSAGES_CTE},
c AS (
  SELECT *, cume_dist() OVER (PARTITION BY from_stop_id, to_stop_id ORDER BY s) AS share,
         count(*) OVER (PARTITION BY from_stop_id, to_stop_id) AS passages
  FROM h
),
u AS (
  SELECT *, min(s) FILTER (WHERE share >= 0.5) OVER (PARTITION BY from_stop_id, to_stop_id) AS usual_s FROM c
),
f AS (
  SELECT *, s > 2 * usual_s AS slow, row_number() OVER o AS rn,
         lag(s > 2 * usual_s) OVER o AS slow_before, lag(start_ts) OVER o AS start_before
  FROM u
  WINDOW o AS (PARTITION BY from_stop_id, to_stop_id, CAST(start_ts AS DATE) ORDER BY start_ts, s DESC, vehicle_id, line_id)
),
g AS (
  SELECT *, count(*) FILTER (WHERE NOT slow OR slow_before IS NOT TRUE OR start_ts > start_before + INTERVAL 1800 SECOND)
    OVER (PARTITION BY from_stop_id, to_stop_id, CAST(start_ts AS DATE) ORDER BY rn) AS run
  FROM f
)
SELECT from_stop_id, to_stop_id, min(start_ts) AS start_ts, max(end_ts) AS end_ts, count(DISTINCT vehicle_id) AS vehicles,
       CAST(sum(s - usual_s) AS BIGINT) AS lost_s, usual_s, passages
FROM g WHERE slow
GROUP BY from_stop_id, to_stop_id, CAST(start_ts AS DATE), run, usual_s, passages HAVING count(DISTINCT vehicle_id) > 1
"""

TRANSFER_WAITS_SQL = f"""
WITH {ARRIVALS_CTE},
k AS (SELECT * FROM a WHERE line_id IS NOT NULL AND stop_id <> -1),
o AS (SELECT DISTINCT stop_id, day, line_id FROM k),
q AS (
  SELECT k.stop_id, k.line_id AS from_line_id, o.line_id AS to_line_id, date_diff('second', k.arrival_ts, (
    SELECT min(n.arrival_ts) FROM k n
    WHERE n.stop_id = k.stop_id AND n.day = k.day AND n.line_id = o.line_id AND n.arrival_ts >= k.arrival_ts)) AS s
  FROM k JOIN o ON o.stop_id = k.stop_id AND o.day = k.day AND o.line_id <> k.line_id
)
SELECT stop_id, from_line_id, to_line_id, count(*) AS transfers, avg(s) AS mean_wait_s, max(s) AS max_wait_s
FROM q WHERE s IS NOT NULL GROUP BY 1, 2, 3
"""
