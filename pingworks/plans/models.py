"""Learned models: congestion probability of a report and delay at a stop arrival.

Both learn from reports before a cut-off day and score the reports from
that day on, so nothing scored is seen while training.  Everything runs as
Spark jobs: encodings are grouped aggregations joined back on small keys
(AQE broadcasts them when their measured size allows), and the classifier
is Spark ML's logistic regression.
"""

import json

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingworks.functions.timecols import iso_weekday
from pingworks.operators.filters import ts_literal
from pingworks.plans.arrivals import arrivals
from pingworks.sources.sinks import materialize

CUTOFF_DAY = "2013-01-22"

# Congestion encodings: each is the smoothed training share of congested
# reports in one cell of the given keys.
CONGESTION_CELLS = {
    "r_week_hour": ["weekday", "hour"],
    "r_line_hour": ["line_id", "hour"],
    "r_line_week_hour": ["line_id", "weekday", "hour"],
    "r_grid": ["cell_lat", "cell_lon"],
    "r_grid_hour": ["cell_lat", "cell_lon", "hour"],
    "r_stop": ["stop_id"],
    "r_delay": ["delay_bucket"],
}


def _congestion_features(pings: DataFrame) -> DataFrame:
    return pings.select(
        "*",
        iso_weekday("ts").alias("weekday"),
        F.hour("ts").alias("hour"),
        F.floor(F.col("lat") / 0.005).alias("cell_lat"),
        F.floor(F.col("lon") / 0.005).alias("cell_lon"),
        F.floor(F.col("delay_s") / 120).alias("delay_bucket"),
    )


def _logit(p):
    return F.log(p / (F.lit(1.0) - p))


def _attach_rates(rows: DataFrame, tables: dict, prior: float) -> DataFrame:
    """Join each encoding onto the rows (NULL-safe on its keys); unseen cells get the prior."""
    out = rows
    for name, (keys, table) in tables.items():
        ren = table.withColumnsRenamed({k: f"_k_{k}" for k in keys})
        out = out.join(ren, [out[k].eqNullSafe(ren[f"_k_{k}"]) for k in keys], "left").drop(
            *[f"_k_{k}" for k in keys]
        )
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(prior)))
        out = out.withColumn(f"z_{name}", _logit(F.col(name)))
    return out


ENCODING_KEYS = sorted({k for keys in CONGESTION_CELLS.values() for k in keys})


def _grouping_id(keys) -> int:
    """``grouping_id()`` of the grouping set ``keys``: one bit per column of ``ENCODING_KEYS``, set when absent."""
    n = len(ENCODING_KEYS)
    return sum(1 << (n - 1 - i) for i, k in enumerate(ENCODING_KEYS) if k not in keys)


def _encodings(rows: DataFrame, prior, smoothing) -> DataFrame:
    """All cell shares in one aggregation: ``(congested + m * prior) / (reports + m)`` per grouping set.

    Grouping sets make a single pass over the rows (each row expanded once
    per encoding, folded map-side) instead of one scan per encoding.
    """
    sets = [list(keys) for keys in CONGESTION_CELLS.values()]
    grouped = rows.groupingSets(sets, *ENCODING_KEYS).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("label").alias("_k"), F.grouping_id().alias("_gid"))
    return grouped.select(
        *ENCODING_KEYS, "_gid",
        ((F.col("_k") + F.lit(smoothing * prior)) / (F.col("_n") + F.lit(smoothing))).alias("_rate"),
    )


def _encoding_tables(table: DataFrame) -> dict:
    """Split the combined encodings back into one ``(keys, table)`` per cell kind."""
    return {
        name: (keys, table.where(F.col("_gid") == _grouping_id(keys)).select(*keys, F.col("_rate").alias(name)))
        for name, keys in CONGESTION_CELLS.items()
    }


def congestion_model(pings: DataFrame, model_path: str, cutoff_day=CUTOFF_DAY, smoothing=20.0,
                     holdout_days=7) -> DataFrame:
    """Learn P(congested) before ``cutoff_day`` and score every report from it on.

    Features are smoothed congestion shares of the report's cells (weekday x
    hour, line x hour, line x weekday x hour, grid cell, grid cell x hour,
    closest stop, delay band), on the logit scale, combined by logistic
    regression.  The weights are fitted the way the model is used: shares
    from the earlier training weeks feature the last ``holdout_days`` of
    training, so only cells that keep predicting forward in time earn
    weight.  Scoring then uses shares from the whole training period.  The
    encodings and the fitted pipeline are saved under ``model_path``.
    Returns ``vehicle_id, ts, line_id, lat, lon, p_congested``.
    """
    cutoff = ts_literal(f"{cutoff_day} 00:00:00")
    split = F.timestamp_add("DAY", F.lit(-holdout_days), cutoff)
    # Every encoding, the fit and the scoring read these rows: derive them once and keep them as a table.
    feats = materialize(_congestion_features(pings.where(F.col("ts").isNotNull())), f"{model_path}/rows")
    train = feats.where((F.col("ts") < cutoff) & F.col("congestion").isNotNull()).withColumn(
        "label", (F.col("congestion") == 1).cast("double")
    )
    early, late = train.where(F.col("ts") < split), train.where(F.col("ts") >= split)
    scored = feats.where(F.col("ts") >= cutoff)
    prior = train.agg(F.avg("label")).first()[0]
    prior = min(max(prior if prior is not None else 0.5, 1e-4), 1 - 1e-4)
    full_tables = _encoding_tables(materialize(_encodings(train, prior, smoothing), f"{model_path}/encodings"))
    early_tables = _encoding_tables(
        materialize(_encodings(early, prior, smoothing), f"{model_path}/early_encodings"))
    inputs = [f"z_{n}" for n in CONGESTION_CELLS]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=1e-3)
    fit_rows = assembler.transform(_attach_rates(late, early_tables, prior))
    model = PipelineModel(stages=[assembler, lr.fit(fit_rows)])
    model.write().overwrite().save(f"{model_path}/pipeline")
    with_rates = _attach_rates(scored, full_tables, prior)
    out = PipelineModel.load(f"{model_path}/pipeline").transform(with_rates)
    return out.select(
        "vehicle_id", "ts", "line_id", "lat", "lon",
        vector_to_array("probability")[1].alias("p_congested"),
    )


# Delay model ---------------------------------------------------------------------

# Candidate back-off chains: the most specific cell with enough training
# arrivals answers, else the next, else the overall statistic.  All start from
# line, stop and time.
DELAY_CHAINS = {
    "hour": [["line_id", "stop_id", "hour"], ["hour"]],
    "quarter_hour": [["line_id", "stop_id", "hour"], ["quarter"], ["hour"]],
    "line_hour": [["line_id", "stop_id", "hour"], ["line_id", "hour"], ["hour"]],
    "stop": [["line_id", "stop_id", "hour"], ["line_id", "stop_id"], ["hour"]],
}


def _delay_rows(pings: DataFrame) -> DataFrame:
    arr = arrivals(pings)
    return arr.select(
        "vehicle_id", "line_id", "stop_id", "arrival_ts", "delay_s",
        F.hour("arrival_ts").alias("hour"),
        (F.hour("arrival_ts") * 4 + F.floor(F.minute("arrival_ts") / 15)).alias("quarter"),
    )


def _fit_chain(train: DataFrame, chain):
    """Per level of the chain: arrivals, mean and approximate median delay of each cell."""
    tables = []
    for i, keys in enumerate(chain):
        tables.append((keys, train.groupBy(*keys).agg(
            F.count(F.lit(1)).alias(f"_n{i}"),
            F.avg("delay_s").alias(f"_mean{i}"),
            F.percentile_approx("delay_s", 0.5, 1000).cast("double").alias(f"_median{i}"),
        )))
    row = train.agg(F.avg("delay_s"), F.percentile_approx("delay_s", 0.5, 1000).cast("double")).first()
    overall = {"mean": float(row[0] or 0.0), "median": float(row[1] or 0.0)}
    return tables, overall


def _join_chain(rows: DataFrame, tables) -> DataFrame:
    out = rows
    for keys, table in tables:
        ren = table.withColumnsRenamed({k: f"_k_{k}" for k in keys})
        out = out.join(ren, [out[k].eqNullSafe(ren[f"_k_{k}"]) for k in keys], "left").drop(
            *[f"_k_{k}" for k in keys]
        )
    return out


def _prediction(levels, stat, min_rows, overall):
    """The statistic of the most specific level whose cell has at least ``min_rows`` arrivals."""
    picks = [F.when(F.col(f"_n{i}") >= min_rows, F.col(f"_{stat}{i}")) for i in range(levels)]
    return F.coalesce(*picks, F.lit(overall[stat]))


def arrival_delay_model(pings: DataFrame, model_path: str, cutoff_day=CUTOFF_DAY, holdout_days=7,
                        min_rows_choices=(5, 30)) -> DataFrame:
    """Learn the delay at stop arrivals before ``cutoff_day`` and predict it for arrivals from it on.

    The model is a back-off table: the mean or median delay of the most
    specific cell of a chain (for example line x hour, then hour) that had
    enough training arrivals, else the overall value.  The chain, the
    statistic and "enough" are chosen by mean absolute error on the last
    ``holdout_days`` of training, fitted on the days before (each chain is
    fitted once and all its variants are scored in one pass); the winner is
    refitted on the whole training period and saved under ``model_path``.
    Returns ``vehicle_id, line_id, stop_id, arrival_ts, predicted_delay_s``.
    """
    spark = pings.sparkSession
    cutoff = ts_literal(f"{cutoff_day} 00:00:00")
    # The arrivals feed every candidate fit and evaluation: derive them once and keep them as a table.
    rows = materialize(_delay_rows(pings).where(F.col("delay_s").isNotNull()), f"{model_path}/arrivals")
    train = rows.where((F.col("arrival_ts") < cutoff) & F.col("delay_s").isNotNull())
    scored = rows.where((F.col("arrival_ts") >= cutoff) & F.col("delay_s").isNotNull())
    split = F.timestamp_add("DAY", F.lit(-holdout_days), cutoff)
    early, late = train.where(F.col("arrival_ts") < split), train.where(F.col("arrival_ts") >= split)
    variants = [(stat, m) for stat in ("mean", "median") for m in min_rows_choices]
    best, best_err = None, None
    for chain_name, chain in DELAY_CHAINS.items():
        tables, overall = _fit_chain(early, chain)
        joined = _join_chain(late, tables)
        errors = joined.agg(*[
            F.avg(F.abs(_prediction(len(chain), stat, m, overall) - F.col("delay_s"))).alias(f"{stat}_{m}")
            for stat, m in variants
        ]).first()
        for stat, m in variants:
            err = errors[f"{stat}_{m}"]
            if err is not None and (best_err is None or err < best_err):
                best, best_err = (chain_name, stat, m), err
    chain_name, stat, m = best or ("hour", "mean", min_rows_choices[0])
    chain = DELAY_CHAINS[chain_name]
    tables, overall = _fit_chain(train, chain)
    saved = []
    for i, (keys, table) in enumerate(tables):
        path = f"{model_path}/level_{i}"
        table.where(F.col(f"_n{i}") >= m).select(*keys, f"_n{i}", f"_{stat}{i}").write.mode("overwrite").parquet(path)
        saved.append((keys, spark.read.parquet(path)))
    config = {"chain": chain_name, "levels": chain, "statistic": stat, "min_rows": m,
              "overall": overall[stat], "holdout_mae": best_err}
    spark.createDataFrame([(json.dumps(config),)], "config string").write.mode("overwrite").json(
        f"{model_path}/config"
    )
    predicted = _join_chain(scored, saved).withColumn(
        "predicted_delay_s", _prediction(len(chain), stat, m, overall).cast("double"))
    return predicted.select("vehicle_id", "line_id", "stop_id", "arrival_ts", "predicted_delay_s")
