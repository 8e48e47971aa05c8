"""Grouped aggregations.

Everything here is a built-in aggregate, so Spark plans a partial
(map-side) aggregation before the shuffle: a hot key arrives at its reducer
already folded to one row per upstream task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingworks.functions.labels import bucket_id, bucket_label, percentage
from pingworks.operators.sequences import order_key


def flag_rate(df: DataFrame, by, flag="congestion", count_name="pings", flagged_name="congested",
              pct_name="percentage", pct_first=False) -> DataFrame:
    """Per key: row count, rows with ``flag == 1`` (NULL is not flagged) and their percentage."""
    counted = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias(count_name),
        F.count_if(F.col(flag) == 1).alias(flagged_name),
    )
    pct = percentage(F.col(flagged_name), F.col(count_name)).alias(pct_name)
    if pct_first:
        return counted.select(*by, pct, count_name, flagged_name)
    return counted.select(*by, count_name, flagged_name, pct)


def earliest_per_key(df: DataFrame, by, order, cols) -> DataFrame:
    """Per key, the ``cols`` of the first row in ``order`` (ascending, NULLs last): an arg-min."""
    picked = df.groupBy(*by).agg(F.min_by(F.struct(*[F.col(c) for c in cols]), order_key(order)).alias("_row"))
    return picked.select(*by, *[F.col(f"_row.{c}").alias(c) for c in cols if c not in by])


def distinct_members(df: DataFrame, by, member, count_name="num_members", list_name="members") -> DataFrame:
    """Per key: the number of distinct non-NULL ``member`` values and their ascending list.

    The distinct count is the size of the set, so one shuffle serves both.
    """
    return (
        df.groupBy(*by)
        .agg(F.sort_array(F.collect_set(F.col(member))).alias(list_name))
        .withColumn(count_name, F.size(list_name).cast("bigint"))
    )


def histogram(df: DataFrame, value, width, count_name="count", by=()) -> DataFrame:
    """Counts per fixed-width, half-open bucket ``[k*width, (k+1)*width)`` with index and label."""
    return (
        df.withColumn("bucket_id", bucket_id(F.col(value), width))
        .groupBy(*by, "bucket_id")
        .agg(F.count(F.lit(1)).alias(count_name))
        .select(*by, "bucket_id", bucket_label(F.col("bucket_id"), width).alias("bucket_label"), count_name)
    )


def global_max(df: DataFrame, value, name="max_value") -> DataFrame:
    """The maximum over the whole table, as a one-row DataFrame (never collected)."""
    return df.agg(F.max(F.col(value)).alias(name))


def top_with_ties(df: DataFrame, value, by=()) -> DataFrame:
    """Rows whose ``value`` equals the maximum of their group (the whole table when ``by`` is empty).

    The maxima come from a pre-aggregated ``groupBy``; the whole-table maximum
    is a scalar subquery evaluated once.  No group is ever gathered into one task.
    """
    if not by:
        return df.where(F.col(value) == global_max(df, value).scalar())
    top = df.groupBy(*by).agg(F.max(F.col(value)).alias("_max"))
    cond = [df[k].eqNullSafe(top[k]) for k in by] + [df[value] == top["_max"]]
    return df.join(top, cond, "left_semi")


def collect_ordered(df: DataFrame, by, order, values, name="items") -> DataFrame:
    """Per key, a list of ``(order..., values...)`` structs sorted by ``order`` (NULLs last).

    The list of one key is materialised in one row, so use it only where the
    list itself is the result (bounded by the key, e.g. one vehicle's day).
    """
    fields = list(dict.fromkeys(list(order) + list(values)))
    keyed = F.struct(order_key(order).alias("_k"), F.struct(*[F.col(c) for c in fields]).alias("_v"))
    return df.groupBy(*by).agg(
        F.transform(F.sort_array(F.collect_list(keyed)), lambda x: x["_v"]).alias(name)
    )


def flatten_groups(df: DataFrame, column, keep=(), position="position") -> DataFrame:
    """Expand ``(key, list)`` rows to one row per element with its 1-based position; undoes ``collect_ordered``."""
    exploded = df.select(*keep, F.posexplode(column).alias("_pos", "_item"))
    return exploded.select(*keep, (F.col("_pos") + 1).cast("int").alias(position), "_item.*")


def exact_percentiles(df: DataFrame, by, value, percents) -> DataFrame:
    """Per group: ``n`` rows and, as ``p<X>``, the smallest value that at least X% of them don't exceed.

    Equal values are counted before they are put in order, so a group is only
    as large as its number of distinct values.
    """
    counted = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*by)
    upto = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumns({"_upto": F.sum("_n").over(upto), "_all": F.sum("_n").over(group)})
    return ranked.groupBy(*by).agg(F.sum("_n").alias("n"), *[
        F.min(F.when(F.col("_upto") * 100 >= F.col("_all") * p, F.col(value))).alias(f"p{p}") for p in percents])
