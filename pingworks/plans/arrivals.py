"""Stop arrivals and punctuality.

An *arrival* is derived from at-stop pings (``at_stop != 0``) of one
vehicle and day.  Three definitions are offered, as they answer different
questions:

* ``first visits``: the earliest ping per (line, stop); revisits vanish.
* ``arrivals by line``: within each line separately, a new arrival at each
  change of stop; pings of other lines never end a run.
* ``arrivals``: in overall time order, a new arrival at each change of
  (line, stop), NULL equal to NULL.

Pings are ordered by time, then line, stop and delay (NULLs last), which
makes ties harmless.  A vehicle's day is split into time slices (see
``operators.sequences``) so the busiest vehicle never runs on one core.
The fleet-wide versions return ``vehicle_id, day, line_id, stop_id,
arrival_ts, delay_s, on_time``; the one-vehicle reports select a vehicle
and day first (pushed into the scan) and print the time as ``HH:mm:ss``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingworks.functions.labels import on_time_flag, percentage
from pingworks.functions.timecols import clock_time, day_of, seconds_between
from pingworks.operators.aggregates import collect_ordered, earliest_per_key, flatten_groups
from pingworks.operators.filters import at_stops, for_vehicle, on_day
from pingworks.operators.sequences import collapse_runs, fill_forward, with_previous

ARRIVAL_ORDER = ["ts", "line_id", "stop_id", "delay_s"]
FLEET_COLUMNS = ["vehicle_id", "day", "line_id", "stop_id", "arrival_ts", "delay_s", "on_time"]


def at_stop_rows(pings: DataFrame) -> DataFrame:
    """At-stop pings with a time, as ``vehicle_id, day, ts, line_id, stop_id, delay_s``."""
    return (
        pings.where(F.col("ts").isNotNull())
        .transform(at_stops)
        .select("vehicle_id", day_of("ts").alias("day"), "ts", "line_id", "stop_id", "delay_s")
    )


def arrivals(pings: DataFrame, slice_seconds=3600) -> DataFrame:
    """Arrivals in overall time order: ``vehicle_id, day, line_id, stop_id, arrival_ts, delay_s``."""
    kept = collapse_runs(
        at_stop_rows(pings), ["vehicle_id", "day"], ARRIVAL_ORDER, ["line_id", "stop_id"],
        slice_seconds=slice_seconds,
    )
    return kept.select("vehicle_id", "day", "line_id", "stop_id", F.col("ts").alias("arrival_ts"), "delay_s")


def arrivals_by_line(pings: DataFrame, slice_seconds=3600) -> DataFrame:
    """Arrivals per line: a new arrival at each change of stop within one (vehicle, day, line)."""
    kept = collapse_runs(
        at_stop_rows(pings), ["vehicle_id", "day", "line_id"], ["ts", "stop_id", "delay_s"], ["stop_id"],
        slice_seconds=slice_seconds,
    )
    return kept.select("vehicle_id", "day", "line_id", "stop_id", F.col("ts").alias("arrival_ts"), "delay_s")


def first_visits(pings: DataFrame) -> DataFrame:
    """Earliest at-stop ping per (vehicle, day, line, stop), by time then delay (NULL last)."""
    picked = earliest_per_key(
        at_stop_rows(pings), ["vehicle_id", "day", "line_id", "stop_id"], ["ts", "delay_s"], ["ts", "delay_s"]
    )
    return picked.select("vehicle_id", "day", "line_id", "stop_id", F.col("ts").alias("arrival_ts"), "delay_s")


def _fleet(df: DataFrame, delay_limit, inclusive) -> DataFrame:
    return df.withColumn("on_time", on_time_flag("delay_s", delay_limit, inclusive)).select(*FLEET_COLUMNS)


def stop_arrivals_fleet(pings: DataFrame, delay_limit=60) -> DataFrame:
    """Every vehicle's arrivals per day in time order; on time when ``|delay| < limit`` strictly."""
    return _fleet(arrivals(pings), delay_limit, inclusive=False)


def stop_arrivals_by_line_fleet(pings: DataFrame, delay_limit=60) -> DataFrame:
    """Every vehicle's arrivals per day and line; on time when ``|delay| <= limit``."""
    return _fleet(arrivals_by_line(pings), delay_limit, inclusive=True)


def stop_first_visits_fleet(pings: DataFrame, delay_limit=60) -> DataFrame:
    """Every vehicle's first arrival per day at each (line, stop); on time when ``|delay| <= limit``."""
    return _fleet(first_visits(pings), delay_limit, inclusive=True)


def _one_vehicle(pings: DataFrame, vehicle_id, day) -> DataFrame:
    return pings.transform(lambda d: for_vehicle(d, vehicle_id)).transform(lambda d: on_day(d, day))


def _report(fleet: DataFrame) -> DataFrame:
    return fleet.select(
        "line_id", "stop_id", clock_time("arrival_ts").alias("arrival_time"), "on_time", "arrival_ts"
    ).orderBy("arrival_ts", "line_id", "stop_id").drop("arrival_ts")


def stop_first_visits(pings: DataFrame, vehicle_id, day, delay_limit=60) -> DataFrame:
    """One vehicle's first arrival per (line, stop) on a day, ordered by arrival time."""
    return _report(stop_first_visits_fleet(_one_vehicle(pings, vehicle_id, day), delay_limit))


def stop_arrivals_by_line(pings: DataFrame, vehicle_id, day, delay_limit=60) -> DataFrame:
    """One vehicle's arrivals on a day, a new one at each change of stop within a line."""
    return _report(stop_arrivals_by_line_fleet(_one_vehicle(pings, vehicle_id, day), delay_limit))


def stop_arrivals(pings: DataFrame, vehicle_id, day, delay_limit=60) -> DataFrame:
    """One vehicle's arrivals on a day, a new one at each change of (line, stop) in time order."""
    return _report(stop_arrivals_fleet(_one_vehicle(pings, vehicle_id, day), delay_limit))


def _rate(df: DataFrame, by, delay_limit) -> DataFrame:
    rated = F.col("delay_s").isNotNull()
    out = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count_if(rated).alias("rated"),
        F.count_if(rated & (F.abs(F.col("delay_s")) < F.lit(delay_limit))).alias("on_time"),
    )
    return out.withColumn("percentage", percentage(F.col("on_time"), F.col("rated")))


def on_time_rate_by_line(pings: DataFrame, delay_limit=60) -> DataFrame:
    """Share of arrivals on time (``|delay| < limit``) per line and day, over arrivals with a delay."""
    return _rate(arrivals(pings), ["line_id", "day"], delay_limit)


def on_time_rate_by_stop(pings: DataFrame, delay_limit=60) -> DataFrame:
    """Share of arrivals on time per stop over the whole period."""
    return _rate(arrivals(pings), ["stop_id"], delay_limit)


def stop_dwell_times(pings: DataFrame, slice_seconds=3600) -> DataFrame:
    """Per arrival, the last ping of its run (departure), the dwell in seconds and the run's pings.

    A run is an arrival and the at-stop pings after it up to the next arrival
    of that vehicle and day.  Each ping inherits its run's arrival time by a
    forward fill; the runs are then an ordinary grouped aggregation.
    """
    rows = at_stop_rows(pings)
    paired = with_previous(rows, ["vehicle_id", "day"], ARRIVAL_ORDER, ["line_id", "stop_id"], prev="_prev",
                           slice_seconds=slice_seconds)
    same = F.col("line_id").eqNullSafe(F.col("_prev.line_id")) & F.col("stop_id").eqNullSafe(F.col("_prev.stop_id"))
    flagged = paired.withColumn("_start", F.when(F.col("_prev").isNull() | ~same, F.col("ts"))).drop("_prev")
    # Of equal reports, the one marked as the run's start comes first.
    flagged = flagged.withColumn("_later", F.col("_start").isNull())
    filled = fill_forward(flagged, ["vehicle_id", "day"], [*ARRIVAL_ORDER, "_later"], "_start", "arrival_ts",
                          slice_seconds=slice_seconds)
    runs = filled.groupBy("vehicle_id", "day", "line_id", "stop_id", "arrival_ts").agg(
        F.max("ts").alias("departure_ts"), F.count(F.lit(1)).alias("pings")
    )
    return runs.select(
        "vehicle_id", "day", "line_id", "stop_id", "arrival_ts", "departure_ts",
        seconds_between("arrival_ts", "departure_ts").alias("dwell_s"), "pings",
    )


def stop_headways(pings: DataFrame, slice_seconds=3600) -> DataFrame:
    """Seconds between consecutive arrivals at a stop of one line and day (any vehicles).

    Arrivals without a line or at stop -1 are dropped.  The per-stop sequence
    is sliced by time too, so a central stop does not run on one core.
    """
    arr = arrivals(pings, slice_seconds).where(F.col("line_id").isNotNull() & (F.col("stop_id") != -1))
    paired = with_previous(
        arr.withColumn("ts", F.col("arrival_ts")),
        ["line_id", "stop_id", "day"], ["ts", "vehicle_id"], ["arrival_ts", "vehicle_id"], prev="_prev",
        slice_seconds=slice_seconds,
    )
    return paired.where(F.col("_prev").isNotNull()).select(
        "line_id", "stop_id", "day", "arrival_ts", "vehicle_id",
        F.col("_prev.vehicle_id").alias("prev_vehicle_id"),
        seconds_between("_prev.arrival_ts", "arrival_ts").alias("headway_s"),
    )


def headway_stats_by_line(pings: DataFrame) -> DataFrame:
    """Per line and day: number, mean and maximum of stop headways."""
    return stop_headways(pings).groupBy("line_id", "day").agg(
        F.count(F.lit(1)).alias("headways"),
        F.avg("headway_s").alias("mean_headway_s"),
        F.max("headway_s").alias("max_headway_s"),
    )


def bunching_events(pings: DataFrame, max_gap_s=60) -> DataFrame:
    """Bus bunching: a vehicle reaching a stop of its line within ``max_gap_s`` of another vehicle.

    Consecutive arrivals at one (line, stop, day) by two different vehicles,
    close in time: the classic sign of buses running in pairs, which leaves
    long gaps elsewhere on the line.
    """
    return stop_headways(pings).where(
        (F.col("headway_s") <= max_gap_s) & (F.col("vehicle_id") != F.col("prev_vehicle_id"))
    )


def clean_stop_name(name) -> F.Column:
    """Stop name without surrounding white space and with inner runs of white space as one space."""
    return F.regexp_replace(F.regexp_replace(name, r"^\s+|\s+$", ""), r"\s+", " ")


def arrivals_with_stop_details(pings: DataFrame, stops: DataFrame, lines: DataFrame) -> DataFrame:
    """Readable arrivals: line code, stop code and cleaned stop name beside each arrival.

    Left joins against the fixed-size network tables, so no arrival is lost;
    AQE broadcasts them when their measured size allows.
    """
    arr = arrivals(pings).withColumn("on_time", on_time_flag("delay_s", 60, inclusive=False))
    stop_info = stops.select(
        F.col("stop_id").alias("_sid"), "stop_code", clean_stop_name(F.col("stop_name")).alias("stop_name")
    )
    line_info = lines.select(F.col("line_id").alias("_lid"), "line_code")
    out = arr.join(stop_info, (arr["stop_id"] == stop_info["_sid"]) & (arr["stop_id"] != -1), "left").join(
        line_info, arr["line_id"] == line_info["_lid"], "left"
    )
    return out.select(
        "vehicle_id", "arrival_ts", "line_id", "line_code", "stop_id", "stop_code", "stop_name", "on_time"
    )


def stop_visit_counts_by_hour(pings: DataFrame) -> DataFrame:
    """Arrivals and distinct vehicles per stop and hour of day, all days together."""
    return (
        arrivals(pings)
        .groupBy("stop_id", F.hour("arrival_ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("arrivals"), F.count_distinct("vehicle_id").alias("vehicles"))
    )


SEQUENCE_ORDER = ["arrival_ts", "line_id", "stop_id"]


def vehicle_stop_sequences(pings: DataFrame) -> DataFrame:
    """Each vehicle's ordered list of (arrival_ts, line_id, stop_id) per day, with its length.

    The list of one vehicle-day is the result itself, so it is built in one
    row; it is bounded by a day of one vehicle's arrivals.
    """
    seq = collect_ordered(arrivals(pings), ["vehicle_id", "day"], SEQUENCE_ORDER, [], name="stops")
    return seq.withColumn("n_arrivals", F.size("stops"))


def expand_stop_sequences(sequences: DataFrame) -> DataFrame:
    """Flatten stop sequences back to one row per arrival with its 1-based position."""
    return flatten_groups(sequences, "stops", keep=["vehicle_id", "day"])


def transitions(pings: DataFrame, slice_seconds=3600) -> DataFrame:
    """Consecutive arrivals of a vehicle and day on the same non-NULL line: from stop, to stop, seconds."""
    arr = arrivals(pings, slice_seconds).withColumn("ts", F.col("arrival_ts"))
    paired = with_previous(arr, ["vehicle_id", "day"], ["ts", "line_id", "stop_id"],
                           ["arrival_ts", "line_id", "stop_id"], prev="_prev", slice_seconds=slice_seconds)
    return paired.where(
        F.col("_prev").isNotNull() & F.col("line_id").isNotNull() & (F.col("_prev.line_id") == F.col("line_id"))
    ).select(
        "vehicle_id", "line_id",
        F.col("_prev.stop_id").alias("from_stop_id"),
        F.col("stop_id").alias("to_stop_id"),
        F.col("_prev.arrival_ts").alias("start_ts"),
        F.col("arrival_ts").alias("end_ts"),
        seconds_between("_prev.arrival_ts", "arrival_ts").alias("travel_s"),
    )


def stop_transitions(pings: DataFrame) -> DataFrame:
    """Observed stop-to-stop moves per line: count and mean travel seconds."""
    return transitions(pings).groupBy("line_id", "from_stop_id", "to_stop_id").agg(
        F.count(F.lit(1)).alias("transitions"), F.avg("travel_s").alias("mean_travel_s")
    )


def travel_time_percentiles(pings: DataFrame, accuracy=10000) -> DataFrame:
    """Approximate median and 90th percentile of travel seconds between consecutive stops of a line.

    ``percentile_approx`` keeps a mergeable quantile sketch per key, so the
    aggregation is partial before the shuffle; its rank error is ``n / accuracy``.
    """
    return transitions(pings).groupBy("line_id", "from_stop_id", "to_stop_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("travel_s", [0.5, 0.9], accuracy).alias("_p"),
    ).select(
        "line_id", "from_stop_id", "to_stop_id", "n",
        F.col("_p")[0].cast("bigint").alias("p50_s"), F.col("_p")[1].cast("bigint").alias("p90_s"),
    )



# DuckDB statements computing the same results over tables registered under their names.
ARRIVALS_CTE = """
r AS (
  SELECT vehicle_id, CAST(ts AS DATE) AS day, ts, line_id, stop_id, delay_s
  FROM bus_pings WHERE ts IS NOT NULL AND at_stop <> 0
),
w AS (
  SELECT *, lag(line_id) OVER o AS pl, lag(stop_id) OVER o AS ps, row_number() OVER o AS rn
  FROM r
  WINDOW o AS (PARTITION BY vehicle_id, day
               ORDER BY ts, line_id NULLS LAST, stop_id NULLS LAST, delay_s NULLS LAST)
),
a AS (
  SELECT vehicle_id, day, line_id, stop_id, ts AS arrival_ts, delay_s FROM w
  WHERE rn = 1 OR pl IS DISTINCT FROM line_id OR ps IS DISTINCT FROM stop_id
)"""

STOP_ARRIVALS_FLEET_SQL = f"""
WITH {ARRIVALS_CTE}
SELECT vehicle_id, day, line_id, stop_id, arrival_ts, delay_s,
       CASE WHEN delay_s IS NULL THEN NULL WHEN abs(delay_s) < 60 THEN 1 ELSE 0 END AS on_time
FROM a
"""

STOP_ARRIVALS_SQL = f"""
WITH {ARRIVALS_CTE}
SELECT line_id, stop_id, strftime(arrival_ts, '%H:%M:%S') AS arrival_time,
       CASE WHEN delay_s IS NULL THEN NULL WHEN abs(delay_s) < 60 THEN 1 ELSE 0 END AS on_time
FROM a WHERE vehicle_id = 33145 AND day = DATE '2013-01-02'
ORDER BY arrival_time
"""

_BY_LINE_CTE = """
r AS (
  SELECT vehicle_id, CAST(ts AS DATE) AS day, ts, line_id, stop_id, delay_s
  FROM bus_pings WHERE ts IS NOT NULL AND at_stop <> 0
),
w AS (
  SELECT *, lag(stop_id) OVER o AS ps, row_number() OVER o AS rn
  FROM r
  WINDOW o AS (PARTITION BY vehicle_id, day, line_id ORDER BY ts, stop_id NULLS LAST, delay_s NULLS LAST)
),
a AS (
  SELECT vehicle_id, day, line_id, stop_id, ts AS arrival_ts, delay_s FROM w
  WHERE rn = 1 OR ps IS DISTINCT FROM stop_id
)"""

STOP_ARRIVALS_BY_LINE_FLEET_SQL = f"""
WITH {_BY_LINE_CTE}
SELECT vehicle_id, day, line_id, stop_id, arrival_ts, delay_s,
       CASE WHEN delay_s IS NULL THEN NULL WHEN abs(delay_s) <= 60 THEN 1 ELSE 0 END AS on_time
FROM a
"""

STOP_ARRIVALS_BY_LINE_SQL = f"""
WITH {_BY_LINE_CTE}
SELECT line_id, stop_id, strftime(arrival_ts, '%H:%M:%S') AS arrival_time,
       CASE WHEN delay_s IS NULL THEN NULL WHEN abs(delay_s) <= 60 THEN 1 ELSE 0 END AS on_time
FROM a WHERE vehicle_id = 33145 AND day = DATE '2013-01-02'
ORDER BY arrival_time
"""

_FIRST_VISITS_CTE = """
r AS (
  SELECT vehicle_id, CAST(ts AS DATE) AS day, ts, line_id, stop_id, delay_s,
         row_number() OVER (PARTITION BY vehicle_id, CAST(ts AS DATE), line_id, stop_id
                            ORDER BY ts, delay_s NULLS LAST) AS rn
  FROM bus_pings WHERE ts IS NOT NULL AND at_stop <> 0
),
a AS (SELECT vehicle_id, day, line_id, stop_id, ts AS arrival_ts, delay_s FROM r WHERE rn = 1)"""

STOP_FIRST_VISITS_FLEET_SQL = f"""
WITH {_FIRST_VISITS_CTE}
SELECT vehicle_id, day, line_id, stop_id, arrival_ts, delay_s,
       CASE WHEN delay_s IS NULL THEN NULL WHEN abs(delay_s) <= 60 THEN 1 ELSE 0 END AS on_time
FROM a
"""

STOP_FIRST_VISITS_SQL = f"""
WITH {_FIRST_VISITS_CTE}
SELECT line_id, stop_id, strftime(arrival_ts, '%H:%M:%S') AS arrival_time,
       CASE WHEN delay_s IS NULL THEN NULL WHEN abs(delay_s) <= 60 THEN 1 ELSE 0 END AS on_time
FROM a WHERE vehicle_id = 33145 AND day = DATE '2013-01-02'
ORDER BY arrival_time
"""

ON_TIME_RATE_BY_LINE_SQL = f"""
WITH {ARRIVALS_CTE}
SELECT line_id, day, n AS arrivals, rated, ok AS on_time,
       CASE WHEN rated = 0 THEN NULL ELSE ((20000 * ok + rated) // (2 * rated)) / 100.0 END AS percentage
FROM (SELECT line_id, day, count(*) AS n, count(delay_s) AS rated,
             count(*) FILTER (WHERE abs(delay_s) < 60) AS ok FROM a GROUP BY 1, 2)
"""

ON_TIME_RATE_BY_STOP_SQL = f"""
WITH {ARRIVALS_CTE}
SELECT stop_id, n AS arrivals, rated, ok AS on_time,
       CASE WHEN rated = 0 THEN NULL ELSE ((20000 * ok + rated) // (2 * rated)) / 100.0 END AS percentage
FROM (SELECT stop_id, count(*) AS n, count(delay_s) AS rated,
             count(*) FILTER (WHERE abs(delay_s) < 60) AS ok FROM a GROUP BY 1)
"""

STOP_DWELL_TIMES_SQL = """
WITH r AS (
  SELECT vehicle_id, CAST(ts AS DATE) AS day, ts, line_id, stop_id, delay_s
  FROM bus_pings WHERE ts IS NOT NULL AND at_stop <> 0
),
w AS (
  SELECT *, lag(line_id) OVER o AS pl, lag(stop_id) OVER o AS ps, row_number() OVER o AS rn
  FROM r
  WINDOW o AS (PARTITION BY vehicle_id, day
               ORDER BY ts, line_id NULLS LAST, stop_id NULLS LAST, delay_s NULLS LAST)
),
f AS (
  SELECT *, CASE WHEN rn = 1 OR pl IS DISTINCT FROM line_id OR ps IS DISTINCT FROM stop_id THEN 1 ELSE 0 END AS s
  FROM w
),
g AS (
  SELECT *, sum(s) OVER (PARTITION BY vehicle_id, day ORDER BY rn ROWS UNBOUNDED PRECEDING) AS run FROM f
)
SELECT vehicle_id, day, any_value(line_id) AS line_id, any_value(stop_id) AS stop_id,
       min(ts) AS arrival_ts, max(ts) AS departure_ts,
       CAST(date_diff('second', min(ts), max(ts)) AS BIGINT) AS dwell_s, count(*) AS pings
FROM g GROUP BY vehicle_id, day, run
"""

_HEADWAYS_CTE = f"""{ARRIVALS_CTE},
h AS (
  SELECT line_id, stop_id, day, arrival_ts, vehicle_id,
         lag(vehicle_id) OVER o AS prev_vehicle_id, lag(arrival_ts) OVER o AS prev_ts
  FROM a WHERE line_id IS NOT NULL AND stop_id <> -1
  WINDOW o AS (PARTITION BY line_id, stop_id, day ORDER BY arrival_ts, vehicle_id)
)"""

STOP_HEADWAYS_SQL = f"""
WITH {_HEADWAYS_CTE}
SELECT line_id, stop_id, day, arrival_ts, vehicle_id, prev_vehicle_id,
       CAST(date_diff('second', prev_ts, arrival_ts) AS BIGINT) AS headway_s
FROM h WHERE prev_ts IS NOT NULL
"""

BUNCHING_EVENTS_SQL = f"""
WITH {_HEADWAYS_CTE}
SELECT line_id, stop_id, day, arrival_ts, vehicle_id, prev_vehicle_id,
       CAST(date_diff('second', prev_ts, arrival_ts) AS BIGINT) AS headway_s
FROM h WHERE prev_ts IS NOT NULL AND date_diff('second', prev_ts, arrival_ts) <= 60
  AND vehicle_id <> prev_vehicle_id
"""

HEADWAY_STATS_BY_LINE_SQL = f"""
WITH {_HEADWAYS_CTE}
SELECT line_id, day, count(*) AS headways, avg(date_diff('second', prev_ts, arrival_ts)) AS mean_headway_s,
       CAST(max(date_diff('second', prev_ts, arrival_ts)) AS BIGINT) AS max_headway_s
FROM h WHERE prev_ts IS NOT NULL GROUP BY line_id, day
"""

ARRIVALS_WITH_STOP_DETAILS_SQL = f"""
WITH {ARRIVALS_CTE}
SELECT a.vehicle_id, a.arrival_ts, a.line_id, l.line_code, a.stop_id, s.stop_code,
       regexp_replace(regexp_replace(s.stop_name, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') AS stop_name,
       CASE WHEN a.delay_s IS NULL THEN NULL WHEN abs(a.delay_s) < 60 THEN 1 ELSE 0 END AS on_time
FROM a
LEFT JOIN bus_stops s ON a.stop_id = s.stop_id AND a.stop_id <> -1
LEFT JOIN bus_lines l ON a.line_id = l.line_id
"""

STOP_VISIT_COUNTS_BY_HOUR_SQL = f"""
WITH {ARRIVALS_CTE}
SELECT stop_id, hour(arrival_ts) AS hour, count(*) AS arrivals, count(DISTINCT vehicle_id) AS vehicles
FROM a GROUP BY 1, 2
"""

VEHICLE_STOP_SEQUENCES_SQL = f"""
WITH {ARRIVALS_CTE}
SELECT vehicle_id, day,
       list({{'arrival_ts': arrival_ts, 'line_id': line_id, 'stop_id': stop_id}}
            ORDER BY arrival_ts, line_id NULLS LAST, stop_id NULLS LAST) AS stops,
       CAST(count(*) AS INTEGER) AS n_arrivals
FROM a GROUP BY vehicle_id, day
"""

EXPAND_STOP_SEQUENCES_SQL = f"""
WITH {ARRIVALS_CTE}
SELECT vehicle_id, day,
       CAST(row_number() OVER (PARTITION BY vehicle_id, day
                               ORDER BY arrival_ts, line_id NULLS LAST, stop_id NULLS LAST) AS INTEGER) AS position,
       arrival_ts, line_id, stop_id
FROM a
"""

_TRANSITIONS_CTE = f"""{ARRIVALS_CTE},
t AS (
  SELECT line_id, stop_id AS to_stop_id,
         lag(stop_id) OVER o AS from_stop_id, lag(line_id) OVER o AS pl, lag(arrival_ts) OVER o AS pts,
         arrival_ts
  FROM a
  WINDOW o AS (PARTITION BY vehicle_id, day ORDER BY arrival_ts, line_id NULLS LAST, stop_id NULLS LAST)
)"""

STOP_TRANSITIONS_SQL = f"""
WITH {_TRANSITIONS_CTE}
SELECT line_id, from_stop_id, to_stop_id, count(*) AS transitions,
       avg(date_diff('second', pts, arrival_ts)) AS mean_travel_s
FROM t WHERE pts IS NOT NULL AND line_id IS NOT NULL AND pl = line_id
GROUP BY 1, 2, 3
"""
