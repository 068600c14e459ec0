"""Approximate marts within their stated error, dashboard bars and the
test-run summary."""

from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from roadmart.operators import reports
from roadmart.plans import catalog


def test_approx_median_rank_error(spark, medium):
    approx = {(r["hour_of_day"], r["is_weekend"]): r for r in
              catalog.approx_hourly_median(spark, medium).collect()}
    fact = catalog.fact(spark, medium).select("hour_of_day", "is_weekend", "traffic_volume")
    groups = fact.groupBy("hour_of_day", "is_weekend").agg(
        F.sort_array(F.collect_list("traffic_volume")).alias("v")).collect()
    for g in groups:
        values, row = g["v"], approx[(g["hour_of_day"], g["is_weekend"])]
        n = len(values)
        assert row["observation_count"] == n
        positions = [i + 1 for i, v in enumerate(values) if v == row["approx_median_volume"]]
        assert min(abs(p - n / 2) for p in positions) <= max(1, 0.01 * n)


def test_approx_distinct_ids_error(spark, medium):
    for r in catalog.approx_distinct_ids(spark, medium).collect():
        assert abs(r["approx_distinct_ids"] - r["stored_rows"]) <= 0.02 * r["stored_rows"]
        assert 1 <= r["approx_distinct_ids"] <= 2 * r["stored_rows"]


def test_weather_bars(spark):
    top = spark.createDataFrame(
        [(1, "x-ray rain", Decimal("40.0")), (2, "light rain", Decimal("20.0")),
         (3, "mist", Decimal("0.4"))],
        "rank int, weather_description string, heavy_traffic_rate_percent decimal(18,1)")
    bars = {r["rank"]: r for r in reports.weather_bars(top).collect()}
    assert bars[1]["label"] == "X-Ray Rain" and bars[2]["label"] == "Light Rain"
    assert (bars[1]["bar_percent"], bars[2]["bar_percent"], bars[3]["bar_percent"]) == (100.0, 50.0, 3.0)
    zero = top.withColumn("heavy_traffic_rate_percent", F.lit(Decimal("0.0")).cast("decimal(18,1)"))
    assert {r["bar_percent"] for r in reports.weather_bars(zero).collect()} == {3.0}
