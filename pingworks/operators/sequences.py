"""Per-vehicle sequence operators: previous row, run collapsing, numbering, fill-forward.

A plain ``Window.partitionBy(vehicle, day)`` sends every row of one group to
one task, so a single very busy vehicle (or a fleet-wide fault that stamps
one id on a third of the feed) would serialise the job on one core.  These
operators split each group into fixed time slices instead:

1. a pre-aggregated summary per ``(group, slice)`` (last row, row count, ...)
   is computed with partial aggregation, so it never shuffles raw rows;
2. a window over that small summary table gives what each slice inherits
   from the slices before it;
3. the raw rows are joined to their slice's inherited state and finished
   with a window partitioned by ``(group, slice)``.

The join shuffles on ``(group, slice)``, which is exactly the distribution
the final window needs, so the raw rows cross the network once.  They go to
more tasks as the input files grow, so what one task sorts stays bounded
whatever the session's number of shuffle partitions.  Passing
``slice_seconds=None`` falls back to one window per group.
"""

import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pingworks.functions.timecols import epoch_seconds

SLICE = "_slice"

# Bytes of compressed input files for each task; sorting their rows takes some thirty times as much memory.
TASK_BYTES = 12 << 20


def _cols(names):
    return [F.col(c) if isinstance(c, str) else c for c in names]


def window_order(order):
    """Ascending, NULLs-last sort columns for a window or ``orderBy``."""
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]


def order_key(order) -> Column:
    """A struct that compares like ``ORDER BY order ASC NULLS LAST`` (for ``max_by``/``min_by``)."""
    parts = []
    for c in _cols(order):
        parts += [c.isNull(), c]
    return F.struct(*parts)


def order_key_nulls_first(order) -> Column:
    """A struct that compares like ``ORDER BY order ASC NULLS FIRST``: NULL is the smallest value."""
    parts = []
    for c in _cols(order):
        parts += [c.isNotNull(), c]
    return F.struct(*parts)


def _group_columns(df: DataFrame, keys):
    """Replace nullable group keys by non-NULL (value, is-null) pairs.

    NULL is an ordinary group value here.  Plain equality on these pairs keeps
    the join hash-partitioned on exactly the columns the final window
    partitions by, so Spark plans a single exchange for both.
    """
    exprs = {}
    for i, k in enumerate(keys):
        dt = df.schema[k].dataType
        if isinstance(dt, T.StringType):
            default = F.lit("")
        elif isinstance(dt, T.DateType):
            default = F.lit("1970-01-01").cast("date")
        else:
            default = F.lit(0).cast(dt)
        exprs[f"_gv{i}"] = F.coalesce(F.col(k), default)
        exprs[f"_gn{i}"] = F.col(k).isNull()
    return df.withColumns(exprs), list(exprs)


def _input_bytes(df: DataFrame) -> int:
    """Size of the files that ``df`` reads, from their listing alone; 0 without files."""
    files = [re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(f)) for f in df.inputFiles()]
    if not files:
        return 0
    return df.sparkSession.read.format("binaryFile").load(files).agg(F.sum("length")).first()[0] or 0


def spread(df: DataFrame, *keys) -> DataFrame:
    """Gather rows by ``keys`` in as many tasks as the input files' size asks for, if the session's shuffles have fewer."""
    tasks = -(-_input_bytes(df) // TASK_BYTES)
    few = tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df if few else df.repartition(tasks, *keys)


def _join_slice_state(sliced: DataFrame, state: DataFrame, gkeys) -> DataFrame:
    """Left-join each row to its slice's inherited state, in as many tasks as the input's size asks for."""
    return spread(sliced, *gkeys, SLICE).join(state, on=list(gkeys) + [SLICE], how="left")


def _with_slice(df: DataFrame, keys, ts, slice_seconds):
    grouped, gkeys = _group_columns(df, keys)
    return grouped.withColumn(SLICE, F.floor(epoch_seconds(ts) / F.lit(int(slice_seconds)))), gkeys


def with_previous(df: DataFrame, keys, order, carry, prev="prev", ts="ts", slice_seconds=3600) -> DataFrame:
    """Add struct column ``prev`` holding ``carry`` of the previous row of the same group.

    Rows are ordered by ``order`` (ascending, NULLs last); ``order`` must start
    with the time column ``ts`` (no NULLs) when slicing.  The first row of a
    group gets NULL.  Rows equal in every ``order`` column may pair in either
    order, so callers include enough columns to make ties harmless.
    """
    carry_struct = F.struct(*_cols(carry))
    if slice_seconds is None:
        w = Window.partitionBy(*keys).orderBy(*window_order(order))
        return df.withColumn(prev, F.lag(carry_struct).over(w))
    sliced, gkeys = _with_slice(df, keys, ts, slice_seconds)
    last = sliced.groupBy(*gkeys, SLICE).agg(F.max_by(carry_struct, order_key(order)).alias("_seq_last"))
    inherited = last.select(
        *gkeys, SLICE, F.lag("_seq_last").over(Window.partitionBy(*gkeys).orderBy(SLICE)).alias("_seq_inherited")
    )
    joined = _join_slice_state(sliced, inherited, gkeys)
    w = Window.partitionBy(*gkeys, SLICE).orderBy(*window_order(order))
    return joined.withColumn(prev, F.coalesce(F.lag(carry_struct).over(w), F.col("_seq_inherited"))).drop(
        *gkeys, SLICE, "_seq_inherited"
    )


def run_starts(paired: DataFrame, run_cols) -> DataFrame:
    """Of rows with their previous row in ``_prev``, those that differ from it in ``run_cols`` (NULL equals NULL) or have none."""
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_prev.{c}")) for c in run_cols])
    return paired.where(F.col("_prev").isNull() | ~same).drop("_prev")


def collapse_runs(df: DataFrame, keys, order, run_cols, ts="ts", slice_seconds=3600) -> DataFrame:
    """Keep the first row of each run of consecutive rows equal in ``run_cols`` (NULL equals NULL).

    ``A A B A`` becomes ``A B A``; a time gap never ends a run.
    """
    return run_starts(with_previous(df, keys, order, run_cols, prev="_prev", ts=ts, slice_seconds=slice_seconds), run_cols)


def number_rows(df: DataFrame, keys, order, out="seq", start=1, ts="ts", slice_seconds=3600) -> DataFrame:
    """Number each group's rows from ``start`` in ``order`` (ascending, NULLs last)."""
    if slice_seconds is None:
        w = Window.partitionBy(*keys).orderBy(*window_order(order))
        return df.withColumn(out, (F.row_number().over(w) + F.lit(start - 1)).cast("int"))
    sliced, gkeys = _with_slice(df, keys, ts, slice_seconds)
    counts = sliced.groupBy(*gkeys, SLICE).agg(F.count(F.lit(1)).alias("_seq_n"))
    before = Window.partitionBy(*gkeys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*gkeys, SLICE, F.coalesce(F.sum("_seq_n").over(before), F.lit(0)).alias("_seq_offset"))
    joined = _join_slice_state(sliced, offsets, gkeys)
    w = Window.partitionBy(*gkeys, SLICE).orderBy(*window_order(order))
    return joined.withColumn(
        out, (F.row_number().over(w) + F.col("_seq_offset") + F.lit(start - 1)).cast("int")
    ).drop(*gkeys, SLICE, "_seq_offset")


def fill_forward(df: DataFrame, keys, order, value, out, ts="ts", slice_seconds=3600) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` at or before each row of its group."""
    upto = Window.unboundedPreceding, Window.currentRow
    if slice_seconds is None:
        w = Window.partitionBy(*keys).orderBy(*window_order(order)).rowsBetween(*upto)
        return df.withColumn(out, F.last(F.col(value), ignorenulls=True).over(w))
    sliced, gkeys = _with_slice(df, keys, ts, slice_seconds)
    val = F.col(value)
    last = sliced.groupBy(*gkeys, SLICE).agg(
        F.max_by(val, F.when(val.isNotNull(), order_key(order))).alias("_seq_last")
    )
    before = Window.partitionBy(*gkeys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    inherited = last.select(*gkeys, SLICE, F.last("_seq_last", ignorenulls=True).over(before).alias("_seq_inherited"))
    joined = _join_slice_state(sliced, inherited, gkeys)
    w = Window.partitionBy(*gkeys, SLICE).orderBy(*window_order(order)).rowsBetween(*upto)
    return joined.withColumn(out, F.coalesce(F.last(val, ignorenulls=True).over(w), F.col("_seq_inherited"))).drop(
        *gkeys, SLICE, "_seq_inherited"
    )
