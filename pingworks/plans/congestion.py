"""Congestion shares: by hour inside an area, by line, weekday, grid cell, stop and sliding window.

Every share counts ``congestion == 1`` as congested and NULL as not, and
reports ``100 * congested / pings`` rounded half up to two decimals.  They
are single grouped aggregations (partial aggregation before the shuffle),
so a hot line or cell never ships its raw rows.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pingworks.functions.labels import percentage
from pingworks.functions.timecols import day_of, epoch_seconds, hour_label, iso_weekday
from pingworks.operators.aggregates import flag_rate
from pingworks.operators.filters import in_hours, on_weekdays, within_box
from pingworks.operators.joins import keep_listed, values_table

# The standard area (a latitude/longitude box) and hours of the congestion-by-hour report.
DEFAULT_BOX = {"north": 53.3702027, "east": -6.2043634, "south": 53.3343619, "west": -6.2886331}
DEFAULT_HOURS = ("07", "08", "09")


def congestion_by_hour(pings: DataFrame, north, east, south, west, hours) -> DataFrame:
    """Share of congested pings per listed hour, Monday to Friday, inside a box (edges included).

    ``hours`` are two-digit labels taken as a set; ``'7'`` matches nothing.
    Rows are ordered by percentage descending, then hour.
    """
    kept = (
        pings.where(F.col("ts").isNotNull())
        .transform(lambda d: within_box(d, north, east, south, west))
        .transform(on_weekdays)
        .transform(lambda d: in_hours(d, hours))
        .select(hour_label("ts").alias("hour"), "congestion")
    )
    rates = flag_rate(
        kept, ["hour"], count_name="num_measurements", flagged_name="congestion_measurements", pct_first=True
    )
    return rates.orderBy(F.col("percentage").desc(), F.col("hour"))


def congestion_by_line_hour(pings: DataFrame) -> DataFrame:
    """Congestion share per line and hour of day over all days (NULL line is a value)."""
    rows = pings.where(F.col("ts").isNotNull()).select("line_id", F.hour("ts").alias("hour"), "congestion")
    return flag_rate(rows, ["line_id", "hour"])


def congestion_by_weekday_hour(pings: DataFrame) -> DataFrame:
    """City-wide congestion share per weekday (1 Monday to 7 Sunday) and hour."""
    rows = pings.where(F.col("ts").isNotNull()).select(
        iso_weekday("ts").alias("weekday"), F.hour("ts").alias("hour"), "congestion"
    )
    return flag_rate(rows, ["weekday", "hour"])


def congestion_grid_hourly(pings: DataFrame, cell_deg=0.005) -> DataFrame:
    """Congestion share per grid cell (``floor(deg / cell)``) and hour: hot spots on a map."""
    rows = pings.where(F.col("ts").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        F.floor(F.col("lat") / F.lit(cell_deg)).alias("cell_lat"),
        F.floor(F.col("lon") / F.lit(cell_deg)).alias("cell_lon"),
        F.hour("ts").alias("hour"),
        "congestion",
    )
    return flag_rate(rows, ["cell_lat", "cell_lon", "hour"])


def congestion_by_stop_hour(pings: DataFrame) -> DataFrame:
    """Weekday congestion share near each stop (closest stop, not -1) by hour."""
    rows = (
        pings.where(F.col("ts").isNotNull() & (F.col("stop_id") != -1))
        .transform(on_weekdays)
        .select("stop_id", F.hour("ts").alias("hour"), "congestion")
    )
    return flag_rate(rows, ["stop_id", "hour"])


def sliding_congestion_by_line(pings: DataFrame, window_s=3600, slide_s=900) -> DataFrame:
    """Congestion share per line in windows ``[w, w + window)`` starting every ``slide`` seconds.

    Each row is expanded to the ``window / slide`` windows that contain it
    (a bounded fan-out) before the grouped aggregation.
    """
    if window_s % slide_s:
        raise ValueError("the window must be a whole number of slides")
    n = window_s // slide_s
    epoch0 = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    first = F.floor(epoch_seconds("ts") / F.lit(slide_s)) * F.lit(slide_s)
    rows = pings.where(F.col("ts").isNotNull()).select(
        "line_id",
        "congestion",
        F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("_k"),
        first.alias("_first"),
    )
    rows = rows.select(
        "line_id",
        "congestion",
        F.timestamp_add("SECOND", F.col("_first") - F.col("_k") * F.lit(slide_s), epoch0).alias("window_start"),
    )
    return flag_rate(rows, ["line_id", "window_start"])


def line_daily_summary(pings: DataFrame) -> DataFrame:
    """Per line and day: pings, distinct vehicles, congestion share and mean delay."""
    rows = pings.where(F.col("ts").isNotNull()).select(
        "line_id", day_of("ts").alias("day"), "vehicle_id", "congestion", "delay_s"
    )
    out = rows.groupBy("line_id", "day").agg(
        F.count(F.lit(1)).alias("pings"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.count_if(F.col("congestion") == 1).alias("congested"),
        F.avg("delay_s").alias("mean_delay_s"),
    )
    return out.select(
        "line_id", "day", "pings", "vehicles", "congested",
        percentage(F.col("congested"), F.col("pings")).alias("percentage"), "mean_delay_s",
    )


def special_day_impact(pings: DataFrame, days) -> DataFrame:
    """Each line's pings, congestion and delay on listed days against the other dates of the same weekday.

    Everything follows from one small table of sums per day and line.  A figure
    that would divide by 0 is NULL; a NULL line is a line of its own.
    """
    daily = pings.where(F.col("ts").isNotNull()).groupBy(day_of("ts").alias("day"), "line_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("congestion") == 1).alias("jams"),
        F.count("delay_s").alias("delays"), F.sum("delay_s").alias("delay"))
    listed = values_table(pings.sparkSession, [date.fromisoformat(d) for d in days], "day", T.DateType()).distinct()
    sums = ["n", "jams", "delays", "delay"]
    usual = daily.join(listed, "day", "left_anti").withColumn("weekday", iso_weekday("day")).drop("day")
    dates = daily.select("day").distinct().join(listed, "day", "left_anti").groupBy(
        iso_weekday("day").alias("weekday")).agg(F.count(F.lit(1)).alias("usual_days"))
    special = listed.withColumn("weekday", iso_weekday("day"))
    before = special.join(usual, "weekday").select("day", "line_id", *[F.col(c).alias(f"usual_{c}") for c in sums])
    both = keep_listed(daily, listed, "day").unionByName(before, allowMissingColumns=True).groupBy("day", "line_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in [*sums, *(f"usual_{c}" for c in sums)]])
    counted = both.join(special.join(dates, "weekday", "left").select("day", "usual_days"), "day")
    return counted.select(
        "day", "line_id", F.col("n").alias("pings"), percentage("jams", "n").alias("percentage"),
        F.try_divide(F.col("delay").cast("double"), F.col("delays")).alias("mean_delay_s"),
        F.try_divide(F.col("usual_n").cast("double"), F.col("usual_days")).alias("usual_pings"),
        percentage("usual_jams", "usual_n").alias("usual_percentage"),
        F.try_divide(F.col("usual_delay").cast("double"), F.col("usual_delays")).alias("usual_mean_delay_s"),
    )


# DuckDB statements computing the same results over tables registered under
# their names; ``((20000 * k + n) // (2 * n)) / 100.0`` is 100·k/n rounded half up.
CONGESTION_BY_HOUR_SQL = """
SELECT hour,
       ((20000 * c + n) // (2 * n)) / 100.0 AS percentage,
       n AS num_measurements, c AS congestion_measurements
FROM (
  SELECT lpad(CAST(hour(ts) AS VARCHAR), 2, '0') AS hour,
         count(*) AS n, count(*) FILTER (WHERE congestion = 1) AS c
  FROM bus_pings
  WHERE ts IS NOT NULL AND lat BETWEEN 53.3343619 AND 53.3702027
    AND lon BETWEEN -6.2886331 AND -6.2043634
    AND isodow(ts) < 6 AND lpad(CAST(hour(ts) AS VARCHAR), 2, '0') IN ('07', '08', '09')
  GROUP BY 1
)
ORDER BY percentage DESC, hour
"""

CONGESTION_BY_LINE_HOUR_SQL = """
SELECT line_id, hour, n AS pings, c AS congested, ((20000 * c + n) // (2 * n)) / 100.0 AS percentage
FROM (SELECT line_id, hour(ts) AS hour, count(*) AS n, count(*) FILTER (WHERE congestion = 1) AS c
      FROM bus_pings WHERE ts IS NOT NULL GROUP BY 1, 2)
"""

CONGESTION_BY_WEEKDAY_HOUR_SQL = """
SELECT weekday, hour, n AS pings, c AS congested, ((20000 * c + n) // (2 * n)) / 100.0 AS percentage
FROM (SELECT isodow(ts) AS weekday, hour(ts) AS hour, count(*) AS n,
             count(*) FILTER (WHERE congestion = 1) AS c
      FROM bus_pings WHERE ts IS NOT NULL GROUP BY 1, 2)
"""

CONGESTION_GRID_HOURLY_SQL = """
SELECT cell_lat, cell_lon, hour, n AS pings, c AS congested, ((20000 * c + n) // (2 * n)) / 100.0 AS percentage
FROM (SELECT CAST(floor(lat / 0.005) AS BIGINT) AS cell_lat, CAST(floor(lon / 0.005) AS BIGINT) AS cell_lon,
             hour(ts) AS hour, count(*) AS n, count(*) FILTER (WHERE congestion = 1) AS c
      FROM bus_pings WHERE ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2, 3)
"""

CONGESTION_BY_STOP_HOUR_SQL = """
SELECT stop_id, hour, n AS pings, c AS congested, ((20000 * c + n) // (2 * n)) / 100.0 AS percentage
FROM (SELECT stop_id, hour(ts) AS hour, count(*) AS n, count(*) FILTER (WHERE congestion = 1) AS c
      FROM bus_pings WHERE ts IS NOT NULL AND isodow(ts) < 6 AND stop_id <> -1 GROUP BY 1, 2)
"""

SLIDING_CONGESTION_BY_LINE_SQL = """
WITH w AS (
  SELECT line_id, congestion,
         TIMESTAMP '1970-01-01' + to_seconds(
           (CAST(floor(epoch(ts) / 900) AS BIGINT) - k) * 900) AS window_start
  FROM bus_pings, range(0, 4) AS r(k)
  WHERE ts IS NOT NULL
)
SELECT line_id, window_start, n AS pings, c AS congested, ((20000 * c + n) // (2 * n)) / 100.0 AS percentage
FROM (SELECT line_id, window_start, count(*) AS n, count(*) FILTER (WHERE congestion = 1) AS c
      FROM w GROUP BY 1, 2)
"""

LINE_DAILY_SUMMARY_SQL = """
SELECT line_id, day, n AS pings, v AS vehicles, c AS congested,
       ((20000 * c + n) // (2 * n)) / 100.0 AS percentage, mean_delay_s
FROM (SELECT line_id, CAST(ts AS DATE) AS day, count(*) AS n, count(DISTINCT vehicle_id) AS v,
             count(*) FILTER (WHERE congestion = 1) AS c, avg(delay_s) AS mean_delay_s
      FROM bus_pings WHERE ts IS NOT NULL GROUP BY 1, 2)
"""

SPECIAL_DAY_IMPACT_SQL = """
WITH s AS (SELECT unnest([DATE '2013-01-01', DATE '2013-01-07']) AS day),
r AS (SELECT CAST(ts AS DATE) AS d, line_id, congestion, delay_s FROM bus_pings WHERE ts IS NOT NULL),
x AS (
  SELECT s.day, r.*, r.d = s.day AS own
  FROM s JOIN r ON r.d = s.day OR (isodow(r.d) = isodow(s.day) AND r.d NOT IN (SELECT day FROM s))
),
u AS (SELECT day, count(DISTINCT d) AS days FROM x WHERE NOT own GROUP BY 1)
SELECT x.day, line_id, count(*) FILTER (WHERE own) AS pings,
       round(100.0 * count(*) FILTER (WHERE own AND congestion = 1) / nullif(count(*) FILTER (WHERE own), 0), 2) AS percentage,
       avg(delay_s) FILTER (WHERE own) AS mean_delay_s,
       CAST(count(*) FILTER (WHERE NOT own) AS DOUBLE) / any_value(u.days) AS usual_pings,
       round(100.0 * count(*) FILTER (WHERE NOT own AND congestion = 1) / nullif(count(*) FILTER (WHERE NOT own), 0), 2)
         AS usual_percentage,
       avg(delay_s) FILTER (WHERE NOT own) AS usual_mean_delay_s
FROM x LEFT JOIN u ON u.day = x.day GROUP BY 1, 2
"""
