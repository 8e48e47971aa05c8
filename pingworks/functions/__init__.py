"""Column expressions used inside the table operators.

They are plain ``pyspark.sql.Column`` builders, so they compile into
whole-stage code generation; none of them is a Python UDF.
"""

from pingworks.functions.geo import EARTH_RADIUS_M, great_circle_m
from pingworks.functions.labels import (
    bucket_id,
    bucket_label,
    on_time_flag,
    percentage,
)
from pingworks.functions.timecols import (
    add_seconds,
    clock_time,
    day_of,
    epoch_seconds,
    hour_label,
    iso_weekday,
    seconds_between,
)

__all__ = [
    "EARTH_RADIUS_M",
    "great_circle_m",
    "bucket_id",
    "bucket_label",
    "on_time_flag",
    "percentage",
    "add_seconds",
    "clock_time",
    "day_of",
    "epoch_seconds",
    "hour_label",
    "iso_weekday",
    "seconds_between",
]
