"""Physical plans keep their scale properties: pruning and pre-aggregation."""

import re

from pyspark.sql import functions as F

from roadmart.plans import catalog
from roadmart.sources.landing import latest_landings


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_merge_reads_only_touched_months(spark, small):
    wh = catalog.fresh_warehouse(spark, small)
    files = wh.raw_months(["2018-06"]).inputFiles()
    assert files and all("event_month=2018-06" in name for name in files)


def test_hourly_mart_reads_two_columns(spark, small):
    plan = _plan(catalog.hourly_patterns(spark, small))
    assert "ReadSchema: struct<observed_at:timestamp_ntz,traffic_volume:int>" in plan


def test_weather_mart_aggregates_before_joining(spark, small):
    plan = _plan(catalog.weather_impact(spark, small))
    join_at = min(plan.find(j) for j in ("BroadcastHashJoin", "SortMergeJoin", "ShuffledHashJoin")
                  if j in plan)
    below = plan[join_at:]
    assert "HashAggregate(keys=[weather_key" in below
    assert "functions=[count(1), sum(traffic_volume" in below



def test_landed_rows_are_not_shuffled_to_drop_copies(spark, tmp_path):
    # Made-up landings: each line of file a three times, and an earlier landing of b.
    rows = spark.range(0, 120_000, 1, 2).select(
        F.lit("a").alias("file_name"), F.timestamp_seconds(F.lit(5)).alias("landed_at"),
        (F.col("id") % 40_000).alias("line_number"), F.lit("x").alias("holiday"))
    again = spark.range(20).select(F.lit("b").alias("file_name"), F.timestamp_seconds(F.col("id") % 2).alias("landed_at"),
                                   F.col("id").alias("line_number"), F.lit("y").alias("holiday"))
    rows.union(again).write.parquet(f"{tmp_path}/landed")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As for a table whose copies take more than the limit.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        found = latest_landings(spark.read.parquet(f"{tmp_path}/landed"))
        assert re.findall(r"(\w+Join) ", _plan(found))[:2] == ["BroadcastHashJoin"] * 2
        counts = {r.file_name: (r.n, r.lines) for r in found.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("n"), F.count_distinct("line_number").alias("lines")).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert counts == {"a": (40_000, 40_000), "b": (10, 10)}


def test_landed_rows_do_not_take_bitmaps_apart(spark, small):
    plan = _plan(latest_landings(spark.read.parquet(f"{small}/road_readings.parquet")))
    lookups = [line for line in plan.splitlines() if "Filter" in line and "getbit(_copies" in line]
    assert lookups and not any("hex(" in line for line in lookups)
