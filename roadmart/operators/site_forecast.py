"""Expected traffic volume per sensor site and hour, learned from earlier readings alone.

An hour's expected volume at a site is the mean of the site's earlier readings at that hour of
day, weekdays and weekends apart.  Few such readings say little, so the mean is drawn towards
what the site's level makes likely: the mean of all sites at that hour, times how much busier the
site has been than the others.  Everything follows from sums per site, hour and month, so the
readings are read once, however many dates are forecast.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadmart.functions import is_weekend_day, iso_day_of_week, ntz_literal
from roadmart.schemas import MEASURE_RANGES

#: The level of a site counts as much as so many readings at the hour itself.
PRIOR_READINGS = 8
#: Every site starts from the volume of so many vehicles at the usual level.
PRIOR_VEHICLES = 500

_LOWEST, _HIGHEST = MEASURE_RANGES["traffic_volume"]


def _before(sums: DataFrame, wanted: DataFrame, *keys: str) -> DataFrame:
    """For the wanted keys and dates (column ``day``): totals n, volume and usual over all earlier days."""
    columns = ("n", "volume", "usual")
    facts = sums.groupBy(*keys, "day").agg(*[F.sum(c).alias(c) for c in columns])
    both = facts.unionByName(wanted.select(*keys, "day", F.lit(True).alias("asked")).distinct(), allowMissingColumns=True)
    earlier = (Window.partitionBy(*keys).orderBy(F.datediff("day", F.lit("1970-01-01").cast("date")))
               .rangeBetween(Window.unboundedPreceding, -1))
    return both.select(*keys, "day", "asked", *[F.sum(c).over(earlier).alias(c) for c in columns]).where("asked").drop("asked")


def expected_volumes(sited: DataFrame, wanted: DataFrame) -> DataFrame:
    """Baseline and predicted volume for each wanted site_id, hour_of_day, is_weekend and day.

    Only months that begin before ``day`` teach.  The baseline is the mean of all sites at that
    hour, or over all hours where there is none yet.
    """
    hour = ("hour_of_day", "is_weekend")
    sums = sited.groupBy("site_id", *hour, F.trunc(F.to_date("observed_at"), "month").alias("day")).agg(
        F.count("*").alias("n"), F.sum("traffic_volume").cast("double").alias("volume"))
    everywhere = sums.groupBy(*hour, "day").agg((F.sum("volume") / F.sum("n")).alias("mean"))
    sums = sums.join(everywhere, [*hour, "day"]).withColumn("usual", F.col("n") * F.col("mean")).drop("mean")
    wanted = wanted.select("site_id", *hour, "day").distinct()
    mean = F.try_divide("volume", "n")
    overall = _before(sums.withColumn("all", F.lit(0)), wanted.withColumn("all", F.lit(0)), "all").select("day", mean.alias("overall"))
    by_hour = _before(sums, wanted, *hour).select(*hour, "day", mean.alias("at_hour"))
    level = _before(sums, wanted, "site_id").select(
        "site_id", "day", ((F.coalesce("volume", F.lit(0)) + PRIOR_VEHICLES)
                           / (F.coalesce("usual", F.lit(0)) + PRIOR_VEHICLES)).alias("level"))
    baseline = F.coalesce("at_hour", "overall", F.lit(0.0))
    drawn = ((F.coalesce("volume", F.lit(0)) + PRIOR_READINGS * F.col("level") * baseline)
             / (F.coalesce("n", F.lit(0)) + PRIOR_READINGS))
    return (_before(sums, wanted, "site_id", *hour).join(by_hour, [*hour, "day"]).join(overall, "day")
            .join(level, ["site_id", "day"])
            .select("site_id", *hour, "day", baseline.alias("baseline_volume"),
                    F.greatest(F.lit(_LOWEST), F.least(F.lit(_HIGHEST), drawn)).alias("predicted_volume")))


def forecast(sited: DataFrame, start: datetime, hours: int = 7 * 24) -> DataFrame:
    """The volume expected at every site that was ever read, for each of ``hours`` from ``start`` (a full hour)."""
    times = F.transform(F.sequence(F.lit(0), F.lit(hours - 1)), lambda h: F.timestamp_add("HOUR", h, ntz_literal(start)))
    wanted = (sited.select("site_id").distinct().select("site_id", F.explode(times).alias("forecast_at"))
              .withColumns({"hour_of_day": F.hour("forecast_at"), "is_weekend": is_weekend_day(iso_day_of_week(F.col("forecast_at"))),
                            "day": F.to_date(F.lit(start.date()))}))
    known = expected_volumes(sited.where(F.col("observed_at") < ntz_literal(start)), wanted)
    return (wanted.join(known, ["site_id", "hour_of_day", "is_weekend", "day"])
            .select("site_id", "forecast_at", "predicted_volume"))


def backtest(sited: DataFrame) -> DataFrame:
    """Every reading but those of the first month, with what was to be expected before its month began."""
    month = F.trunc(F.to_date("observed_at"), "month")
    first = sited.agg(F.min(month)).first()[0]
    readings = sited.withColumn("day", month).where(F.col("day") > F.lit(first))
    known = expected_volumes(sited, readings)
    return (readings.join(known, ["site_id", "hour_of_day", "is_weekend", "day"])
            .select("observation_id", "site_id", F.col("day").alias("month_start"), "traffic_volume",
                    "baseline_volume", "predicted_volume"))


def monthly_errors(tested: DataFrame) -> DataFrame:
    """Mean absolute error of forecast and baseline for each month of a backtest."""
    return tested.groupBy("month_start").agg(
        F.count("*").alias("observation_count"), *[
            F.avg(F.abs(F.col(f"{c}_volume") - F.col("traffic_volume"))).alias(f"{c}_error") for c in ("predicted", "baseline")])
