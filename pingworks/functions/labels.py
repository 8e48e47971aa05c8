"""Flags, shares and bucket labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def on_time_flag(delay="delay_s", limit=60, inclusive=True) -> Column:
    """1 when ``|delay| <= limit`` (``<`` when not inclusive), else 0; NULL delay gives NULL.

    Being too early fails as much as being too late.
    """
    d = F.abs(_c(delay))
    ok = d <= F.lit(abs(limit)) if inclusive else d < F.lit(limit)
    return F.when(_c(delay).isNull(), F.lit(None).cast("int")).when(ok, 1).otherwise(0)


def percentage(part, whole) -> Column:
    """``100 * part / whole`` rounded half up to two decimals; NULL when ``whole`` is 0."""
    return F.round(F.try_divide(_c(part).cast("double") * 100.0, _c(whole).cast("double")), 2)


def _is_whole(width) -> bool:
    return float(width) == int(width)


def bucket_id(value, width) -> Column:
    """Index of the fixed-width, half-open bucket holding ``value``: ``floor(value / width)``."""
    if width <= 0:
        raise ValueError("bucket width must be positive")
    return F.floor(_c(value) / F.lit(width)).cast("int")


def bucket_label(index, width) -> Column:
    """Label 'lo_hi' of bucket ``index``; whole widths print as whole numbers."""
    if width <= 0:
        raise ValueError("bucket width must be positive")
    if _is_whole(width):
        lo = _c(index).cast("bigint") * F.lit(int(width))
        hi = lo + F.lit(int(width))
    else:
        lo = _c(index).cast("double") * F.lit(float(width))
        hi = lo + F.lit(float(width))
    return F.concat_ws("_", lo.cast("string"), hi.cast("string"))
