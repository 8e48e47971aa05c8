"""Row filters on typed ping columns.

All of them are plain ``where`` clauses on scan columns, so Catalyst pushes
them into the Parquet reader (or a partition filter on a day-partitioned
table) instead of filtering after a shuffle.
"""

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingworks.functions.timecols import add_seconds, hour_label


def ts_literal(value):
    """A wall-clock (``timestamp_ntz``) literal from a string or a datetime."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(str(value)).cast("timestamp_ntz")


def date_literal(value):
    """A date literal from a string or a date."""
    return F.lit(str(value)).cast("date")


def within_box(df: DataFrame, north, east, south, west, lat="lat", lon="lon") -> DataFrame:
    """Keep rows inside a latitude/longitude box, edges included (no antimeridian wrap)."""
    return df.where(F.col(lat).between(south, north) & F.col(lon).between(west, east))


def on_weekdays(df: DataFrame, ts="ts") -> DataFrame:
    """Keep Monday to Friday."""
    return df.where(F.weekday(F.col(ts)) < 5)


def in_hours(df: DataFrame, hours, ts="ts") -> DataFrame:
    """Keep rows whose two-digit hour label is listed; the list is a set, so repeats count once."""
    return df.where(hour_label(ts).isin(sorted(set(hours))))


def for_vehicle(df: DataFrame, vehicle_id, col="vehicle_id") -> DataFrame:
    """Keep one vehicle."""
    return df.where(F.col(col) == F.lit(vehicle_id))


def at_stops(df: DataFrame, strict=False, col="at_stop") -> DataFrame:
    """Keep at-stop rows: ``at_stop == 1`` when strict, else ``at_stop != 0``; NULL drops."""
    return df.where(F.col(col) == 1) if strict else df.where(F.col(col) != 0)


def on_day(df: DataFrame, day, ts="ts") -> DataFrame:
    """Keep one calendar day.

    Written as a half-open time range so it prunes Parquet row groups; on a
    table partitioned by ``day`` (see ``partition_pings_by_day``) the same
    day is also named on the partition column, so only its folder is read.
    """
    start = ts_literal(f"{day} 00:00:00")
    end = F.timestamp_add("DAY", F.lit(1), start)
    cond = (F.col(ts) >= start) & (F.col(ts) < end)
    if "day" in df.columns:
        cond = cond & (F.col("day") == date_literal(day))
    return df.where(cond)


def within_horizon(df: DataFrame, start, horizon_s, ts="ts") -> DataFrame:
    """Keep ``start <= ts <= start + horizon``, both ends included (also pruning ``day`` partitions)."""
    lo = ts_literal(start)
    hi = add_seconds(lo, int(horizon_s))
    cond = F.col(ts).between(lo, hi)
    if "day" in df.columns:
        cond = cond & F.col("day").between(F.to_date(lo), F.to_date(hi))
    return df.where(cond)


def lines_containing(df: DataFrame, text, col="value") -> DataFrame:
    """Keep raw lines containing a substring anywhere (a pre-parse filter)."""
    return df.where(F.col(col).contains(text))


__all__ = [
    "ts_literal",
    "date_literal",
    "within_box",
    "on_weekdays",
    "in_hours",
    "for_vehicle",
    "at_stops",
    "on_day",
    "within_horizon",
    "lines_containing",
]
