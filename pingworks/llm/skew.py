"""Joining rows with per-key values when a few keys may hold a large share of the rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEAVY_SHARE = 1000


def join_group_values(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` left-joined with ``groups`` (one row per ``key``, ``size`` = its rows in ``rows``).

    Keys holding at least one row in a thousand can only be a thousand keys, so
    those are broadcast whatever the size of the data; every other key is
    small enough to be shuffled to one task.  ``rows`` is read three times and
    should be a written table.  NULL keys match nothing.
    """
    total = rows.count()
    is_heavy = F.col(size) * HEAVY_SHARE >= total
    heavy = groups.where(is_heavy)
    hot = rows.join(F.broadcast(heavy), key)
    cold = rows.join(F.broadcast(heavy.select(key)), key, "left_anti").join(groups.where(~is_heavy), key, "left")
    return hot.unionByName(cold)
