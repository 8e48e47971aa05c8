"""Distribution of reported delay per line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingworks.operators.aggregates import histogram


def delay_histogram_by_line(pings: DataFrame, width_s=60) -> DataFrame:
    """Pings per line and delay bucket ``floor(delay / width)``; negative buckets are early."""
    rows = pings.where(F.col("delay_s").isNotNull()).select("line_id", "delay_s")
    return histogram(rows, "delay_s", width_s, count_name="pings", by=["line_id"])


def delay_percentiles_by_line(pings: DataFrame, accuracy=10000) -> DataFrame:
    """Exact count and approximate 50th, 90th and 99th percentile of delay per line.

    ``percentile_approx`` returns observed values with rank error at most
    ``n / accuracy`` and merges partial sketches before the shuffle, so a line
    carrying a tenth of the feed never ships its raw delays.
    """
    rows = pings.where(F.col("delay_s").isNotNull())
    return rows.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("delay_s", [0.5, 0.9, 0.99], accuracy).alias("_p"),
    ).select(
        "line_id", "n",
        F.col("_p")[0].cast("int").alias("p50_s"),
        F.col("_p")[1].cast("int").alias("p90_s"),
        F.col("_p")[2].cast("int").alias("p99_s"),
    )


# DuckDB statement computing the same histogram over tables registered under their names.
DELAY_HISTOGRAM_BY_LINE_SQL = """
SELECT line_id, b AS bucket_id, CAST(b * 60 AS VARCHAR) || '_' || CAST(b * 60 + 60 AS VARCHAR) AS bucket_label,
       count(*) AS pings
FROM (SELECT line_id, CAST(floor(delay_s / 60) AS INTEGER) AS b FROM bus_pings WHERE delay_s IS NOT NULL)
GROUP BY line_id, b
"""
