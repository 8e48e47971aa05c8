"""Joins: semi-join filters, band self-joins and count attachment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pingworks.functions.timecols import epoch_seconds


def values_table(spark: SparkSession, values, name="value", dtype=None) -> DataFrame:
    """A one-column table from a parameter list; an explicit schema makes an empty list work."""
    dtype = dtype or T.StringType()
    schema = T.StructType([T.StructField(name, dtype)])
    return spark.createDataFrame([(v,) for v in values], schema)


def keep_listed(df: DataFrame, lookup: DataFrame, on) -> DataFrame:
    """Keep rows whose ``on`` value is in ``lookup``.

    A semi-join, so a repeated lookup value never multiplies rows.  No
    broadcast hint: a lookup built by ``values_table`` is tiny and AQE
    broadcasts it by its measured size, while a large lookup stays a shuffle
    join.
    """
    return df.join(lookup.select(on).distinct(), on, "left_semi")


def attach_group_count(df: DataFrame, by, name="count") -> DataFrame:
    """Attach to every row the number of rows of its group (pre-aggregated, then joined back).

    Rows with a NULL key form a group too.
    """
    counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))
    keyed = counts.select(*[F.col(c).alias(f"_key{i}") for i, c in enumerate(by)], name)
    same = [F.col(c).eqNullSafe(F.col(f"_key{i}")) for i, c in enumerate(by)]
    return df.join(keyed, same, "inner").select(*df.columns, name)


def later_pairs(df: DataFrame, key, max_gap_s, ts="ts", cols=()) -> DataFrame:
    """Band self-join: each row ``a`` with every row ``b`` of the same key with ``a.ts < b.ts <= a.ts + gap``.

    Both sides are bucketed into ``max_gap_s``-wide time bins; ``b`` can only lie
    in ``a``'s bin or the next, so ``a`` is emitted under both bins and the
    join is an equi-join on ``(key, bin)`` with the exact band as a residual
    condition.  A busy key is split by time, never cross-joined, and AQE can
    split a still-skewed bin.  Output columns are ``key`` and ``<c>_a``/``<c>_b``
    for ``ts`` and ``cols``.
    """
    if max_gap_s <= 0:
        raise ValueError("max_gap_s must be positive")
    fields = [ts] + [c for c in cols if c != ts]
    base = df.where(F.col(ts).isNotNull() & F.col(key).isNotNull()).select(
        key, *fields, F.floor(epoch_seconds(ts) / F.lit(int(max_gap_s))).alias("_bin")
    )
    a = base.select(
        F.col(key).alias("_key"),
        F.explode(F.array(F.col("_bin"), F.col("_bin") + 1)).alias("_bin"),
        *[F.col(c).alias(f"{c}_a") for c in fields],
    )
    b = base.select(F.col(key).alias("_key"), "_bin", *[F.col(c).alias(f"{c}_b") for c in fields])
    joined = a.join(b, ["_key", "_bin"], "inner").where(
        (F.col(f"{ts}_a") < F.col(f"{ts}_b"))
        & (F.col(f"{ts}_b") <= F.timestamp_add("SECOND", F.lit(int(max_gap_s)), F.col(f"{ts}_a")))
    )
    return joined.select(
        F.col("_key").alias(key), *[f"{c}_a" for c in fields], *[f"{c}_b" for c in fields]
    )
