"""Streaming jobs over the ping feed and the raw feed lines."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pingworks.functions.labels import on_time_flag, percentage
from pingworks.functions.timecols import day_of, epoch_seconds, hour_label
from pingworks.operators.aggregates import top_with_ties
from pingworks.operators.filters import in_hours, on_weekdays, within_box
from pingworks.operators.sequences import order_key, order_key_nulls_first, run_starts, window_order
from pingworks.plans.arrivals import ARRIVAL_ORDER, FLEET_COLUMNS
from pingworks.plans.distance import TRACK_ORDER, positioned, with_measures
from pingworks.plans.quality import LATEST_COLUMNS, LATEST_ORDER
from pingworks.schema import FEED_COLUMNS
from pingworks.sources.rawlines import parse_lines, rejection_reason
from pingworks.sources.versions import VersionedTable, publish, published


def _run(stream: DataFrame, batch_fn, checkpoint: str, output_mode="append", trigger=None):
    """Start ``foreachBatch(batch_fn)`` with a checkpoint; with the default trigger, run until caught up."""
    writer = (
        stream.writeStream.foreachBatch(batch_fn)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
    )
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(**trigger)
    query = writer.start()
    if trigger is None:
        query.awaitTermination()
    return query


def _read(spark: SparkSession, path: str):
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _days_filter(batch_rows: DataFrame):
    """A filter on ``day`` naming the days present in a micro-batch (a short list of dates).

    Applied to a day-partitioned table it reads only those days' folders.
    """
    days = [r[0] for r in batch_rows.select("day").distinct().collect()]
    known = [d for d in days if d is not None]
    cond = F.col("day").isin(known) if known else F.lit(False)
    return cond | F.col("day").isNull() if None in days else cond


def _overwrite(df: DataFrame, path: str, partition_by=None) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


# Small keyed state in the state store ---------------------------------------------

def stream_congestion_by_hour(source: DataFrame, state: str, north, east, south, west, hours,
                              trigger=None) -> DataFrame:
    """Weekday congestion by hour inside a box, kept current as pings arrive.

    The per-hour counts live in the state store (one entry per listed hour);
    every micro-batch replaces the result table with the complete counts, at once.
    """
    spark = source.sparkSession
    counts = (
        source.where(F.col("ts").isNotNull())
        .transform(lambda d: within_box(d, north, east, south, west))
        .transform(on_weekdays)
        .transform(lambda d: in_hours(d, hours))
        .groupBy(hour_label("ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("num_measurements"),
             F.count_if(F.col("congestion") == 1).alias("congestion_measurements"))
    )
    result = VersionedTable(spark, f"{state}/result")

    def batch(df, batch_id):
        result.replace(df, batch_id)

    _run(counts, batch, f"{state}/checkpoint", "complete", trigger)
    out = result.read()
    if out is None:
        return spark.createDataFrame([], "hour string, percentage double, num_measurements bigint, "
                                         "congestion_measurements bigint")
    return out.select(
        "hour", percentage(F.col("congestion_measurements"), F.col("num_measurements")).alias("percentage"),
        "num_measurements", "congestion_measurements",
    ).orderBy(F.col("percentage").desc(), "hour")


def stream_latest_vehicle_position(source: DataFrame, state: str, trigger=None) -> DataFrame:
    """Each vehicle's latest positioned report, upserted as pings arrive.

    The state store keeps one arg-max per vehicle; a late row with an older
    time never wins.  Each micro-batch replaces the per-vehicle table at once:
    whoever reads it meanwhile gets the old or the new one.
    """
    spark = source.sparkSession
    latest = (
        source.where(F.col("ts").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy("vehicle_id")
        .agg(F.max_by(F.struct(*[F.col(c) for c in LATEST_COLUMNS]), order_key_nulls_first(LATEST_ORDER)).alias("_r"))
        .select(*[F.col(f"_r.{c}").alias(c) for c in LATEST_COLUMNS])
    )
    result = VersionedTable(spark, f"{state}/vehicles")

    def batch(df, batch_id):
        result.replace(df, batch_id)

    _run(latest, batch, f"{state}/checkpoint", "complete", trigger)
    out = result.read()
    return out.select(*LATEST_COLUMNS) if out is not None else None


def stream_busiest_stops_windows(source: DataFrame, state: str, window_s=1800, trigger=None) -> DataFrame:
    """Per half-hour window, the stops with the most distinct vehicles, maintained as pings arrive.

    The state store keeps the vehicle set of each (window, stop); sets are
    bounded by the fleet.  Each micro-batch recomputes the ties per window
    from the complete sets and replaces the result table.
    """
    spark = source.sparkSession
    epoch0 = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    sets = (
        source.where(F.col("ts").isNotNull() & (F.col("at_stop") == 1))
        .select(
            F.timestamp_add("SECOND", F.floor(epoch_seconds("ts") / window_s) * window_s, epoch0).alias(
                "window_start"),
            "stop_id", "vehicle_id",
        )
        .groupBy("window_start", "stop_id")
        .agg(F.collect_set("vehicle_id").alias("_v"))
    )
    result = VersionedTable(spark, f"{state}/result")

    def batch(df, batch_id):
        counted = df.select(
            "window_start", "stop_id", F.size("_v").cast("bigint").alias("num_vehicles"),
            F.sort_array("_v").alias("vehicle_ids"),
        )
        result.replace(top_with_ties(counted, "num_vehicles", by=["window_start"]), batch_id)

    _run(sets, batch, f"{state}/checkpoint", "complete", trigger)
    out = result.read()
    return out.select("window_start", "stop_id", "num_vehicles", "vehicle_ids") if out is not None else None


# Time slices recomputed for order-dependent results --------------------------------

SLICE = ["vehicle_id", "day", "slice"]


def _latest(rows: DataFrame, order) -> DataFrame:
    """Each slice's last row; ``rows`` may hold the last rows of several batches."""
    return rows.groupBy(*SLICE).agg(F.max_by(F.struct(*order), order_key(order)).alias("last"))


def _maintain_slices(source: DataFrame, state: str, order, derive, slice_s=3600, trigger=None) -> DataFrame:
    """Maintain ``derive(rows)`` per vehicle, day and time slice while rows arrive in any order.

    ``derive`` gets rows with the columns of ``order`` and ``_prev``, the same of
    the vehicle's row before it that day.  A slice depends on nothing earlier but
    the last row of the slice before it, so a batch stores its rows and their
    last ones, and derives only the slices it touched and those that follow
    them.  A slice's result is that of the last batch that derived it; a batch
    counts once it is complete.
    """
    spark = source.sparkSession
    begin = published(spark, state)

    def batch(df, batch_id):
        if batch_id <= begin:
            return  # complete, but the stream stopped before noting it
        rows = df.select("vehicle_id", *order, day_of("ts").alias("day"),
                         F.floor(epoch_seconds("ts") / F.lit(slice_s)).alias("slice"))
        # Sorted by slice, so that reading a few slices of a day skips the others.
        rows.hint("rebalance", "day").sortWithinPartitions("day", "slice").write.mode("overwrite").partitionBy("day").parquet(
            f"{state}/rows/batch={batch_id}")
        mine = spark.read.schema(rows.schema).parquet(f"{state}/rows/batch={batch_id}")
        _overwrite(_latest(mine, order), f"{state}/last/batch={batch_id}", ["day"])
        lasts = spark.read.parquet(f"{state}/last").where((F.col("batch") <= batch_id) & _days_filter(mine))
        known = _latest(lasts.select(*SLICE, "last.*", "batch"), order).join(
            lasts.where(F.col("batch") == batch_id).select(*SLICE, F.lit(True).alias("touched")), SLICE, "left")
        by_time = Window.partitionBy("vehicle_id", "day").orderBy("slice")
        stale = known.select(*SLICE, F.lag("last").over(by_time).alias("inherited"),
                             F.coalesce("touched", F.lag("touched").over(by_time)).alias("stale")).where("stale")
        _overwrite(stale.drop("stale"), f"{state}/derived/batch={batch_id}")
        derived = spark.read.parquet(f"{state}/derived/batch={batch_id}")
        first, last = derived.agg(F.min("slice"), F.max("slice")).first()
        if first is not None:
            stored = spark.read.parquet(f"{state}/rows").where(
                (F.col("batch") <= batch_id) & F.col("slice").between(first, last) & _days_filter(derived)).drop("batch")
            within = Window.partitionBy(*SLICE).orderBy(*window_order(order))
            paired = stored.join(derived, SLICE).withColumn(
                "_prev", F.coalesce(F.lag(F.struct(*order)).over(within), F.col("inherited"))).drop("inherited")
            _overwrite(derive(paired), f"{state}/out/batch={batch_id}")
        publish(spark, state, batch_id)

    _run(source, batch, f"{state}/checkpoint", "append", trigger)
    complete = F.col("batch") <= published(spark, state)
    out, derived = _read(spark, f"{state}/out"), _read(spark, f"{state}/derived")
    if out is None or derived is None:
        return None
    last = derived.where(complete).groupBy(*SLICE).agg(F.max("batch").alias("batch"))
    return out.join(last, [*SLICE, "batch"], "left_semi").drop("batch")


def stream_stop_arrivals(source: DataFrame, state: str, delay_limit=60, trigger=None) -> DataFrame:
    """Fleet stop arrivals maintained as pings arrive; a late ping derives its hour and the vehicle's next one again."""
    src = source.where(F.col("ts").isNotNull() & (F.col("at_stop") != 0))
    out = _maintain_slices(
        src, state, ARRIVAL_ORDER,
        lambda rows: run_starts(rows, ["line_id", "stop_id"]).withColumnRenamed("ts", "arrival_ts").withColumn(
            "on_time", on_time_flag("delay_s", delay_limit, inclusive=False)), trigger=trigger)
    return out if out is None else out.select(*FLEET_COLUMNS)


def stream_vehicle_daily_distance(source: DataFrame, state: str, max_speed_mps=28.0, trigger=None) -> DataFrame:
    """Each vehicle's daily kilometres maintained as pings arrive, summed up by hour; a late ping measures its hour and the next one again."""
    out = _maintain_slices(
        positioned(source), state, TRACK_ORDER,
        lambda rows: with_measures(rows, max_speed_mps).groupBy(*SLICE).agg(F.sum("accepted_km").alias("km")), trigger=trigger)
    return out if out is None else out.groupBy("vehicle_id", "day").agg(F.sum("km").alias("km"))


# Append-only results ---------------------------------------------------------------

def stream_dedupe_pings(source: DataFrame, state: str, trigger=None) -> DataFrame:
    """Append each distinct report once, as its first-arriving copy, to the clean pings table.

    A micro-batch folds its own copies (earliest ``received_at``), then drops
    reports already written by earlier batches with a NULL-safe anti-join;
    the clean table is partitioned by day and filtered to the batch's days,
    so the anti-join reads only those folders.
    """
    spark = source.sparkSession
    clean = f"{state}/clean"

    def batch(df, batch_id):
        reports = df.groupBy(*FEED_COLUMNS).agg(F.min("received_at").alias("received_at")).withColumn(
            "day", day_of("ts"))
        earlier = _read(spark, clean)
        if earlier is not None:
            earlier = earlier.where((F.col("batch") < batch_id) & _days_filter(reports)).drop("batch", "received_at")
            cond = reduce(lambda a, b: a & b, [reports[c].eqNullSafe(earlier[c]) for c in FEED_COLUMNS + ["day"]])
            reports = reports.join(earlier, cond, "left_anti")
        _overwrite(reports, f"{clean}/batch={batch_id}", ["day"])

    _run(source, batch, f"{state}/checkpoint", "append", trigger)
    out = _read(spark, clean)
    return out.select(*FEED_COLUMNS, "received_at") if out is not None else None


def stream_ingest_ping_lines(source: DataFrame, state: str, trigger=None) -> DataFrame:
    """Parse arriving raw lines: typed rows to the pings table, bad lines to the quarantine.

    Returns the typed pings table (``file_name, line_no`` and the ten feed columns).
    """
    spark = source.sparkSession
    pings, quarantine = f"{state}/pings", f"{state}/quarantine"

    def batch(df, batch_id):
        parsed = parse_lines(df)
        _overwrite(parsed.where(F.col("is_valid")).select("file_name", "line_no", *FEED_COLUMNS),
                   f"{pings}/batch={batch_id}")
        _overwrite(
            parsed.where(~F.col("is_valid")).select(
                "file_name", "line_no", F.col("value").alias("raw"), "n_fields", rejection_reason().alias("reason")
            ),
            f"{quarantine}/batch={batch_id}",
        )

    _run(source, batch, f"{state}/checkpoint", "append", trigger)
    out = _read(spark, pings)
    return out.select("file_name", "line_no", *FEED_COLUMNS) if out is not None else None
