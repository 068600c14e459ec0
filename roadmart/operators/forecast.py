"""Hourly traffic volume forecast from calendar and weather fields.

A gradient-boosted tree regressor (Spark ML, trained across the cluster)
learns volume from hour of day, ISO weekday, weekend and holiday flags,
month, Celsius, rain, snow, cloud cover, the weather class and the training
mean of the reading's hour and weekend flag.  The split is
by event time: the latest ``holdout`` share of readings is held out, so the
score says how well the model predicts readings it has not seen, later in
time.  The baseline it must beat is the mean volume of the reading's hour
and weekend flag over the training rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMERIC_FEATURES = ("hour_of_day", "iso_day_of_week", "weekend", "holiday_flag", "month",
                    "celsius", "rain", "endless_rain", "snow", "clouds")


def features(fact: DataFrame) -> DataFrame:
    """Model inputs per reading (fact columns to numeric features)."""
    return fact.select(
        "observation_id", "observed_at", "hour_of_day", "iso_day_of_week",
        F.col("is_weekend").cast("double").alias("weekend"),
        F.col("holiday").isNotNull().cast("double").alias("holiday_flag"),
        F.month("observed_at").cast("double").alias("month"),
        F.col("temp_celsius").cast("double").alias("celsius"),
        # Infinite rain is a reading of its own kind; finite values stay as they are.
        F.when(F.col("rain_1h") == float("inf"), 0.0).otherwise(F.col("rain_1h")).alias("rain"),
        (F.col("rain_1h") == float("inf")).cast("double").alias("endless_rain"),
        F.col("snow_1h").alias("snow"),
        F.col("clouds_all").cast("double").alias("clouds"),
        F.coalesce(F.col("weather_main"), F.lit("unknown")).alias("weather_main"),
        F.col("traffic_volume").cast("double").alias("label"),
    )


def time_split(rows: DataFrame, holdout: float = 0.2):
    """Train on the earlier readings, hold out the latest ``holdout`` share.
    The cut is an approximate quantile of event time (one bounded sketch)."""
    epoch = F.unix_timestamp(F.col("observed_at").cast("timestamp"))
    cut = rows.select(epoch.alias("e")).agg(F.percentile_approx("e", 1.0 - holdout, 10000)).first()[0]
    return rows.where(epoch < F.lit(cut)), rows.where(epoch >= F.lit(cut))


def pipeline(max_iter: int = 40, max_depth: int = 3, min_rows_per_leaf: int = 100,
             seed: int = 7) -> Pipeline:
    """Index and one-hot the weather class, assemble, and fit shallow,
    subsampled trees (readings from one hour vary a lot between sites, which
    the stored fields do not name, so deep trees overfit)."""
    return Pipeline(stages=[
        StringIndexer(inputCol="weather_main", outputCol="weather_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["weather_idx"], outputCols=["weather_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMERIC_FEATURES, "hour_mean", "weather_vec"],
                        outputCol="features", handleInvalid="keep"),
        GBTRegressor(featuresCol="features", labelCol="label", predictionCol="prediction",
                     maxIter=max_iter, maxDepth=max_depth, minInstancesPerNode=min_rows_per_leaf,
                     stepSize=0.1, subsamplingRate=0.8, seed=seed),
    ])


@dataclass
class Forecast:
    model: PipelineModel
    holdout: DataFrame


def train(fact: DataFrame, holdout: float = 0.2) -> Forecast:
    """Fit on the earlier readings; return the model and its held-out
    predictions with the hour-and-weekend mean baseline beside them."""
    rows = features(fact)
    train_rows, test_rows = time_split(rows, holdout)
    # Mean volume per hour and weekend flag over the training rows: the
    # baseline, and a target-encoded feature the trees refine.
    baseline = train_rows.groupBy("hour_of_day", "weekend").agg(F.avg("label").alias("hour_mean"))
    train_rows = train_rows.join(baseline, ["hour_of_day", "weekend"], "left").persist()
    test_rows = test_rows.join(baseline, ["hour_of_day", "weekend"], "left")
    model = pipeline().fit(train_rows)
    scored = model.transform(test_rows).withColumnRenamed("hour_mean", "baseline")
    out = scored.select(
        "observation_id", "observed_at", "hour_of_day",
        F.col("label").cast("int").alias("traffic_volume"),
        F.round("prediction").cast("int").alias("predicted_volume"),
        F.round("baseline").cast("int").alias("baseline_volume"))
    return Forecast(model, out)


def score(holdout: DataFrame) -> DataFrame:
    """Root mean squared error of the model and of the baseline, and R²
    (from sums of squares, in one aggregate)."""
    y = F.col("traffic_volume").cast("double")
    err = F.col("predicted_volume") - y
    base = F.col("baseline_volume") - y
    sums = holdout.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(err * err).alias("sse"), F.sum(base * base).alias("base_sse"),
        F.sum(y).alias("sy"), F.sum(y * y).alias("syy"))
    return sums.select(
        "rows",
        F.sqrt(F.col("sse") / F.col("rows")).alias("rmse"),
        F.sqrt(F.col("base_sse") / F.col("rows")).alias("baseline_rmse"),
        (1 - F.col("sse") / (F.col("syy") - F.col("sy") * F.col("sy") / F.col("rows"))).alias("r2"))
