"""Layouts written for later readers: the pings table partitioned by day."""

from pyspark.sql import DataFrame

from pingworks.functions.timecols import day_of
from pingworks.sources.sinks import write_partitioned


def partition_pings_by_day(pings: DataFrame, path: str) -> DataFrame:
    """Write the pings partitioned by calendar day and return the table read back.

    Rows with a NULL time land in the NULL day.  Dynamic partition overwrite
    replaces exactly the days being written, so rewriting from the same input
    never appends duplicates, and a reader filtering on ``day`` (or on ``ts``
    through ``to_date``) scans only its day's folder.
    """
    return write_partitioned(pings.withColumn("day", day_of("ts")), path, ["day"])


# DuckDB statement giving the same rows as the written table read back.
PARTITION_PINGS_BY_DAY_SQL = """
SELECT ts, line_id, pattern_id, congestion, lon, lat, delay_s, vehicle_id, stop_id, at_stop, received_at,
       CAST(ts AS DATE) AS day
FROM bus_pings
"""
