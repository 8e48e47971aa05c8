"""Most likely paths: choosing among candidates for a sequence of rows so that the whole sequence fits best.

A choice depends on those before and after, so rows of one track must meet.
To keep a task small even when one vehicle holds much of the feed, tracks are
cut into time slices, each seeing some rows of its neighbours as context.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingworks.functions.timecols import epoch_seconds


def with_context(df: DataFrame, ts="ts", slice_s=14400, context_s=3600) -> DataFrame:
    """Each row in its own time slice (``_core`` true) and as context in slices that begin or end within ``context_s``."""
    if context_s > slice_s:
        raise ValueError("context_s must not exceed slice_s")
    now = epoch_seconds(ts)
    own = F.floor(now / slice_s)
    slices = F.array_distinct(F.array(own, F.floor((now - context_s) / slice_s), F.floor((now + context_s) / slice_s)))
    return df.withColumn("_slice", F.explode(slices)).withColumn("_core", F.col("_slice") == own)


def group_tracks(df: DataFrame, reports: DataFrame, ts="ts", slice_s=14400, group_rows=50_000, task_rows=200_000) -> DataFrame:
    """Deal the vehicles of ``with_context`` rows to groups of many tracks each; all columns plus ``_group``.

    Handling many tracks together costs little more than one.  The busiest time
    slice of ``reports``, from which the rows derive, sets the number of groups
    so that one holds about ``group_rows`` reports; a vehicle's slice stays whole.
    Rows lie in tasks by ``_group`` and ``_slice``, about ``task_rows`` reports in each.
    """
    counts = reports.groupBy(F.floor(epoch_seconds(ts) / slice_s)).count()
    busiest, total = counts.agg(F.coalesce(F.max("count"), F.lit(0)), F.coalesce(F.sum("count"), F.lit(0))).first()
    tasks = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // task_rows))
    groups = max(1, -(-busiest // group_rows))
    return df.withColumn("_group", F.pmod(F.xxhash64("vehicle_id"), F.lit(groups))).repartition(tasks, "_group", "_slice")


def changed(*columns) -> np.ndarray:
    """Whether each row differs from the one before in any of ``columns``; true for the first."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return differs


def best_paths(starts, first, scores, changes) -> np.ndarray:
    """The place of the chosen candidate for each row, maximising each track's scores and changes together.

    Candidates lie row by row and rows track by track: ``starts`` holds the
    place of each row's first candidate, ``first`` whether a row begins a track
    and ``scores`` a score for each candidate.  ``changes(rows, before, now)``
    returns what going from the candidates at places ``before`` to those at
    ``now`` adds on the way to each of ``rows``.  All tracks take their next step
    together.  Ties go to the earlier candidate.
    """
    counts = np.diff(np.append(starts, len(scores)))
    width = np.arange(counts.max())
    places = np.minimum(starts[:, None] + width, len(scores) - 1)
    total = np.where(width < counts[:, None], scores[places], -np.inf)
    back = np.zeros(total.shape, np.int32)
    step = np.arange(len(starts)) - np.flatnonzero(first)[np.cumsum(first) - 1]
    order = np.argsort(step, kind="stable")
    steps = np.split(order, np.flatnonzero(np.diff(step[order])) + 1)[1:]
    for rows in steps:
        ways = total[rows - 1][:, :, None] + changes(rows, places[rows - 1][:, :, None], places[rows][:, None, :])
        best = ways.argmax(axis=1)
        back[rows] = best
        total[rows] += np.take_along_axis(ways, best[:, None, :], axis=1)[:, 0]
    chosen = total.argmax(axis=1)
    for rows in reversed(steps):
        chosen[rows - 1] = back[rows, chosen[rows]]
    return starts + chosen
