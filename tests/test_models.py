"""Learned models against their simple baselines on rows they never saw."""

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from pingworks.plans import models
from pingworks.plans.arrivals import arrivals
from pingworks.plans.journeys import passages
from pingworks.plans.nextstop import next_stop_time_model
from pingworks.sources.readers import read_pings, table_path

CUT = "2013-01-22 00:00:00"


def test_congestion_model_beats_weekday_hour_baseline(spark, sf001, scratch):
    pings = read_pings(spark, table_path(sf001, "bus_pings"))
    cut = F.lit(CUT).cast("timestamp_ntz")
    scored = models.congestion_model(pings, os.path.join(scratch, "m"))
    assert scored.count() == pings.where(F.col("ts") >= cut).count()
    assert scored.where(F.col("p_congested").isNull() | (F.col("p_congested") < 0)
                        | (F.col("p_congested") > 1)).count() == 0
    train = pings.where((F.col("ts") < cut) & F.col("congestion").isNotNull())
    base = train.groupBy(F.weekday("ts").alias("wd"), F.hour("ts").alias("h")).agg(
        F.avg((F.col("congestion") == 1).cast("double")).alias("b"))
    keys = ["vehicle_id", "ts", "line_id", "lat", "lon"]
    labelled = pings.where((F.col("ts") >= cut) & F.col("congestion").isNotNull()).select(*keys, "congestion")
    rows = (scored.dropDuplicates(keys).join(labelled.dropDuplicates(keys), keys)
            .withColumn("wd", F.weekday("ts")).withColumn("h", F.hour("ts"))
            .join(base, ["wd", "h"], "left").fillna(0.0, ["b"])
            .withColumn("label", (F.col("congestion") == 1).cast("double")))
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_congested", labelCol="label").evaluate(rows)
    base_auc = BinaryClassificationEvaluator(rawPredictionCol="b", labelCol="label").evaluate(rows)
    assert auc >= base_auc - 0.01
    assert os.path.isdir(os.path.join(scratch, "m", "pipeline"))


def test_delay_model_beats_line_hour_mean(spark, sf001, scratch):
    pings = read_pings(spark, table_path(sf001, "bus_pings"))
    cut = F.lit(CUT).cast("timestamp_ntz")
    pred = models.arrival_delay_model(pings, os.path.join(scratch, "d"))
    arr = arrivals(pings).where(F.col("delay_s").isNotNull())
    train, test = arr.where(F.col("arrival_ts") < cut), arr.where(F.col("arrival_ts") >= cut)
    overall = train.agg(F.avg("delay_s")).first()[0]
    cell = train.groupBy("line_id", F.hour("arrival_ts").alias("h")).agg(F.avg("delay_s").alias("b"))
    base = test.withColumn("h", F.hour("arrival_ts")).join(cell, ["line_id", "h"], "left").fillna(overall, ["b"])
    base_mae = base.agg(F.avg(F.abs(F.col("b") - F.col("delay_s")))).first()[0]
    joined = pred.join(test, ["vehicle_id", "line_id", "stop_id", "arrival_ts"])
    assert pred.count() == test.count() == joined.count()
    assert pred.where(F.col("predicted_delay_s").isNull()).count() == 0
    mae = joined.agg(F.avg(F.abs(F.col("predicted_delay_s") - F.col("delay_s")))).first()[0]
    assert mae <= base_mae


def test_next_stop_times_beat_the_mean_of_line_and_stops(spark, sf001, scratch):
    pings = read_pings(spark, table_path(sf001, "bus_pings"))
    cut = F.lit(CUT).cast("timestamp_ntz")
    predicted = next_stop_time_model(pings, os.path.join(scratch, "n"))
    hops = passages(pings)
    train, test = hops.where(F.col("start_ts") < cut), hops.where(F.col("start_ts") >= cut)
    section = ["line_id", "from_stop_id", "to_stop_id"]
    overall = train.agg(F.avg("travel_s")).first()[0]
    base = train.groupBy(*section).agg(F.avg("travel_s").alias("b"))
    joined = test.join(base, section, "left").fillna(overall, ["b"]).join(predicted, ["vehicle_id", "start_ts", *section])
    rows, error, base_error, low = joined.agg(
        F.count(F.lit(1)), F.avg(F.abs(F.col("predicted_s") - F.col("travel_s"))),
        F.avg(F.abs(F.col("b") - F.col("travel_s"))), F.min("predicted_s")).first()
    assert rows == test.count() == predicted.where(F.col("predicted_s").isNotNull()).count()
    assert low >= 0 and error <= base_error


def test_later_reports_change_no_earlier_prediction(spark, sf001, scratch):
    pings = read_pings(spark, table_path(sf001, "bus_pings"))
    moment = F.lit("2013-01-28 12:00:00").cast("timestamp_ntz")
    # Made-up feed: from that moment on all buses report jams and other stops.
    later = F.col("ts") > moment
    changed = pings.withColumns({"congestion": F.when(later, 1).otherwise(F.col("congestion")),
                                 "stop_id": F.when(later, F.col("stop_id") + 1).otherwise(F.col("stop_id"))})
    key = ["vehicle_id", "line_id", "from_stop_id", "to_stop_id", "start_ts"]

    def ended(reports, name):
        known = passages(reports).where(F.col("end_ts") <= moment).select(*key)
        rows = next_stop_time_model(reports, os.path.join(scratch, name)).join(known, key, "left_semi").collect()
        return {tuple(r)[:5]: r.predicted_s for r in rows}

    before, after = ended(pings, "a"), ended(changed, "b")
    assert len(before) > 500 and before.keys() == after.keys()
    assert all(abs(before[k] - after[k]) <= 1e-6 * before[k] for k in before)
