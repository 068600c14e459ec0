"""Forecasts per site, loads that record sites, and batches taken back."""

from datetime import timedelta

from pyspark.sql import functions as F

import sqlcheck
from roadmart.operators import site_forecast, validate
from roadmart.plans import catalog
from roadmart.sources.tables import read_table


def _rows(table):
    return sorted(map(str, table.collect()))


def test_forecast_beats_the_hourly_mean_of_all_sites(spark, medium):
    found = catalog.site_volume_forecast(spark, medium)
    stored = catalog._sited(spark, medium)
    assert found.count() == found.select("site_id", "forecast_at").distinct().count() == 168 * stored.select("site_id").distinct().count()
    mean = stored.groupBy("hour_of_day", "is_weekend").agg(F.avg("traffic_volume").alias("usual"))
    landed = validate.tag_batch(catalog.load_source(spark, medium), catalog.FORECAST_START, None)
    week = validate.clean_from_tagged(landed, "site_id").select("site_id", "observed_at", "traffic_volume", *[
        c.alias(n) for n, c in (("forecast_at", F.date_trunc("hour", "observed_at").cast("timestamp_ntz")),
                                ("hour_of_day", F.hour("observed_at")), ("is_weekend", F.weekday("observed_at") >= 5))])
    errors = (week.join(found, ["site_id", "forecast_at"]).join(mean, ["hour_of_day", "is_weekend"])
              .agg(F.count("*").alias("n"), F.avg(F.abs(F.col("traffic_volume") - F.col("predicted_volume"))).alias("error"),
                   F.avg(F.abs(F.col("traffic_volume") - F.col("usual"))).alias("usual_error")).first())
    assert errors.n > 0 and errors.error <= 0.7 * errors.usual_error


def test_backtest_learns_from_earlier_months_only(spark, medium):
    stored = catalog._sited(spark, medium)
    tested = site_forecast.backtest(stored).cache()
    errors = tested.agg(*[F.avg(F.abs(F.col(c) - F.col("traffic_volume"))) for c in ("predicted_volume", "baseline_volume")]).first()
    assert errors[0] <= 0.7 * errors[1]
    cut = tested.agg(F.max("month_start")).first()[0] - timedelta(days=80)
    changed = stored.withColumn("traffic_volume", F.when(F.to_date("observed_at") >= F.trunc(F.lit(cut), "month"), 7)
                                .otherwise(F.col("traffic_volume")))
    until = F.col("month_start") <= F.trunc(F.lit(cut), "month")
    columns = ["observation_id", F.round("baseline_volume", 6), F.round("predicted_volume", 6)]
    assert _rows(tested.where(until).select(*columns)) == _rows(site_forecast.backtest(changed).where(until).select(*columns))


def test_backtest_baseline(spark, small):
    stored = catalog._sited(spark, small)
    rows = [r.asDict() for r in stored.select("observation_id", "observed_at", "hour_of_day", "is_weekend", "traffic_volume").collect()]
    first = min(r["observed_at"] for r in rows).strftime("%Y-%m")
    found = {r.observation_id: r for r in site_forecast.backtest(stored).collect()}
    assert set(found) == {r["observation_id"] for r in rows if r["observed_at"].strftime("%Y-%m") > first}
    for r in rows[::25]:
        if r["observation_id"] in found:
            earlier = [e for e in rows if e["observed_at"].strftime("%Y-%m") < r["observed_at"].strftime("%Y-%m")]
            alike = [e for e in earlier if (e["hour_of_day"], e["is_weekend"]) == (r["hour_of_day"], r["is_weekend"])] or earlier
            mean = sum(e["traffic_volume"] for e in alike) / len(alike)
            assert abs(found[r["observation_id"]].baseline_volume - mean) < 1e-6
