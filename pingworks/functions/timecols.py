"""Wall-clock time expressions.

Feed times carry no zone (``timestamp_ntz``).  Every expression here works
on the wall-clock fields directly, so the session time zone never shifts a
result (``date_format``/``date_trunc`` would round-trip through it).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

def _epoch():
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def day_of(ts="ts") -> Column:
    """Calendar date of a wall-clock time."""
    return F.to_date(_c(ts))


def hour_label(ts="ts") -> Column:
    """Hour of day as two-digit text, '00' to '23'."""
    return F.lpad(F.hour(_c(ts)).cast("string"), 2, "0")


def iso_weekday(ts="ts") -> Column:
    """Day of week, 1 for Monday to 7 for Sunday."""
    return F.weekday(_c(ts)) + 1


def clock_time(ts="ts") -> Column:
    """Time of day as 'HH:mm:ss' text, taken from the canonical string form."""
    return F.substring(_c(ts).cast("string"), 12, 8)


def epoch_seconds(ts="ts") -> Column:
    """Whole seconds since 1970-01-01 00:00:00 wall-clock."""
    return F.timestamp_diff("SECOND", _epoch(), _c(ts))


def seconds_between(start, end) -> Column:
    """Whole seconds elapsed from ``start`` to ``end`` (negative if earlier)."""
    return F.timestamp_diff("SECOND", _c(start), _c(end))


def add_seconds(ts, seconds) -> Column:
    """``ts`` moved by a number of seconds."""
    return F.timestamp_add("SECOND", F.lit(seconds) if not isinstance(seconds, Column) else seconds, _c(ts))


def backwards(ts="ts") -> Column:
    """A time that runs backwards: ordering by it ascending visits rows from the latest."""
    return F.timestamp_add("SECOND", -epoch_seconds(ts), _epoch())
