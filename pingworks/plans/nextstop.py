"""How long a bus takes to its next stop: learned from past hops, predicted as of the moment it sets off.

A *hop* is a vehicle's move from one stop arrival to the next on the same line.
What is usual between two stops comes from past hops there; where there were
few, from hops over a similar distance.  Traffic at the moment of departure then
moves the prediction: whether the bus last reported a jam, and how long the
latest hop between the same stops took that had ended by then.  Nothing that is
reported after the departure takes part.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingworks.functions.geo import great_circle_m
from pingworks.functions.timecols import seconds_between
from pingworks.operators.filters import ts_literal
from pingworks.operators.sequences import fill_forward
from pingworks.plans.journeys import passages
from pingworks.sources.sinks import materialize

SECTION = ["from_stop_id", "to_stop_id"]
FEATURES = ["jammed", "latest", "log_usual", "thin", *[f"hour_{h}" for h in range(24)]]


def hops_as_of_departure(pings: DataFrame, folder: str) -> DataFrame:
    """Every hop with what was known when it began; intermediate tables go under ``folder``.

    ``jammed`` is the vehicle's last congestion flag up to the departure, and
    ``latest_s`` the duration of the section's latest hop that ended by then,
    ``latest_age_s`` seconds before.  Both are forward fills over questions
    and reports in time order, so no hop is paired with others.
    """
    hops = materialize(passages(pings), f"{folder}/hops")
    asked = hops.withColumns({"ts": F.col("start_ts"), "_ask": F.lit(1)})
    flags = pings.where(F.col("ts").isNotNull() & F.col("congestion").isNotNull()).select(
        "vehicle_id", "ts", F.lit(0).alias("_ask"), F.col("congestion").alias("_flag"))
    told = fill_forward(asked.unionByName(flags, allowMissingColumns=True), ["vehicle_id"],
                        ["ts", "_ask", "_flag"], "_flag", "_last_flag")
    with_flag = materialize(
        told.where("_ask = 1").select(*hops.columns, F.coalesce(F.col("_last_flag") == 1, F.lit(False)).alias("jammed")),
        f"{folder}/hops_with_flag")
    asked = with_flag.withColumns({"ts": F.col("start_ts"), "_ask": F.lit(1)})
    ended = hops.select(*SECTION, F.col("end_ts").alias("ts"), F.lit(0).alias("_ask"),
                        F.struct("end_ts", "travel_s").alias("_hop"))
    told = fill_forward(asked.unionByName(ended, allowMissingColumns=True), SECTION,
                        ["ts", "_ask", "_hop"], "_hop", "_latest")
    return told.where("_ask = 1").select(
        *with_flag.columns, F.col("_latest.travel_s").alias("latest_s"),
        seconds_between("_latest.end_ts", "start_ts").alias("latest_age_s"))


def stop_positions(pings: DataFrame) -> DataFrame:
    """Where buses usually stand when they report being at a stop: ``stop_id, lat, lon``."""
    rows = pings.where((F.col("at_stop") == 1) & (F.col("stop_id") != -1) & F.col("lat").isNotNull()
                       & F.col("lon").isNotNull() & ~((F.col("lat") == 0) & (F.col("lon") == 0)))
    return rows.groupBy("stop_id").agg(
        F.percentile_approx("lat", 0.5).alias("lat"), F.percentile_approx("lon", 0.5).alias("lon"))


def _with_band(hops: DataFrame, positions: DataFrame) -> DataFrame:
    """Add ``band``: two distance bands for each doubling of the distance, -1 where it is unknown."""
    a = positions.select(F.col("stop_id").alias("from_stop_id"), F.col("lat").alias("_a_lat"), F.col("lon").alias("_a_lon"))
    b = positions.select(F.col("stop_id").alias("to_stop_id"), F.col("lat").alias("_b_lat"), F.col("lon").alias("_b_lon"))
    metres = great_circle_m("_a_lat", "_a_lon", "_b_lat", "_b_lon")
    band = F.floor(2 * F.log2(F.when(metres < 50, 50.0).otherwise(metres)))
    return hops.join(a, "from_stop_id", "left").join(b, "to_stop_id", "left").withColumn(
        "band", F.coalesce(band, F.lit(-1))).drop("_a_lat", "_a_lon", "_b_lat", "_b_lon")


def _learn_usual(hops: DataFrame, folder: str):
    """The median duration and number of hops of each section, and the median of each band; written to ``folder``."""
    median = F.percentile_approx("travel_s", 0.5).cast("double")
    sections = hops.groupBy(*SECTION).agg(F.count(F.lit(1)).alias("_n"), median.alias("_median"))
    bands = hops.groupBy("band").agg(median.alias("_band_s"))
    return materialize(sections, f"{folder}/sections"), materialize(bands, f"{folder}/bands")


def _features(hops: DataFrame, usual, overall_s, prior_hops, latest_within_s) -> DataFrame:
    """Add ``usual_s`` and the regression's inputs; a section counts with its band as ``prior_hops`` more hops."""
    sections, bands = usual
    n = F.coalesce("_n", F.lit(0))
    band_s = F.coalesce("_band_s", F.lit(overall_s))
    known = hops.join(sections, SECTION, "left").join(bands, "band", "left").withColumn("usual_s", F.greatest(
        F.lit(1.0), (n * F.coalesce("_median", F.lit(0.0)) + F.lit(prior_hops) * band_s) / (n + F.lit(prior_hops))))
    fresh = F.col("latest_age_s") <= latest_within_s
    return known.withColumns({
        "jammed": F.col("jammed").cast("double"),
        "latest": F.when(fresh, F.log(F.greatest(F.lit(1), "latest_s") / F.col("usual_s"))).otherwise(0.0),
        "log_usual": F.log("usual_s"),
        "thin": 1 / (1 + n),
        **{f"hour_{h}": (F.hour("start_ts") == h).cast("double") for h in range(24)},
    })


def next_stop_time_model(pings: DataFrame, model_path: str, cutoff_day="2013-01-22", holdout_days=7,
                         prior_hops=2.0, latest_within_s=3600, default_s=60.0) -> DataFrame:
    """Learn from hops that begin before ``cutoff_day`` and predict every later one as of its departure.

    A regression on the logarithm of duration over usual duration is fitted the
    way it is used: on the last ``holdout_days`` of training, with usual times
    from the days before.  Usual times for the predictions come from the whole
    training period.  Tables and regression are saved under ``model_path``.
    Without any earlier hop every prediction is ``default_s``.
    Returns ``vehicle_id, line_id, from_stop_id, to_stop_id, start_ts, predicted_s``.
    """
    cutoff = ts_literal(f"{cutoff_day} 00:00:00")
    split = F.timestamp_add("DAY", F.lit(-holdout_days), cutoff)
    positions = materialize(stop_positions(pings.where(F.col("ts") < cutoff)), f"{model_path}/positions")
    hops = materialize(_with_band(hops_as_of_departure(pings, model_path), positions), f"{model_path}/hops_known")
    train, scored = hops.where(F.col("start_ts") < cutoff), hops.where(F.col("start_ts") >= cutoff)
    early, late = train.where(F.col("start_ts") < split), train.where(F.col("start_ts") >= split)
    overall = train.agg(F.percentile_approx("travel_s", 0.5).cast("double")).first()[0]
    overall = default_s if overall is None else overall
    setting = (overall, prior_hops, latest_within_s)
    lesson = _features(late, _learn_usual(early, f"{model_path}/early"), *setting).withColumn(
        "label", F.log(F.greatest(F.lit(1), "travel_s") / F.col("usual_s")))
    rows = _features(scored, _learn_usual(train, f"{model_path}/usual"), *setting)
    out = ["vehicle_id", "line_id", *SECTION, "start_ts"]
    if late.isEmpty():
        return rows.select(*out, F.col("usual_s").alias("predicted_s"))
    # Long hops weigh more, as their errors in seconds do; huber loss keeps odd ones from pulling the fit.
    regression = LinearRegression(loss="huber", epsilon=1.1, regParam=0.01, weightCol="usual_s")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    fitted = PipelineModel(stages=[assembler, regression.fit(assembler.transform(lesson))])
    fitted.write().overwrite().save(f"{model_path}/regression")
    predicted = PipelineModel.load(f"{model_path}/regression").transform(rows)
    return predicted.select(*out, (F.col("usual_s") * F.exp("prediction")).alias("predicted_s"))
