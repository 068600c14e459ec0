"""Report queries: headline totals, curves, top-k rows, ordered marts, ledgers.

Top-k reports sort with a limit (Spark plans a bounded take-ordered per
partition) and number the at most k surviving rows afterwards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadmart.functions import ratio_half_away, title_case
from roadmart.schemas import RUNS_COLUMNS


def totals(fact: DataFrame) -> DataFrame:
    """One row: readings, first and last date, mean volume (whole number) and
    heavy share (1 decimal), both rounded half away from zero."""
    agg = fact.agg(
        F.count(F.lit(1)).alias("observations"),
        F.min("observation_date").alias("min_date"),
        F.max("observation_date").alias("max_date"),
        F.sum("traffic_volume").alias("volume_sum"),
        F.count_if(F.col("traffic_state") == "heavy").alias("heavy_n"),
    )
    return agg.select(
        "observations", "min_date", "max_date",
        ratio_half_away("volume_sum", "observations", 0).alias("avg_traffic_volume"),
        ratio_half_away("heavy_n", "observations", 1, scale=100).alias("heavy_traffic_rate"),
    )


def hourly_curve(fact: DataFrame) -> DataFrame:
    """Mean volume per hour of day over all readings, as a whole number."""
    agg = fact.groupBy("hour_of_day").agg(F.count(F.lit(1)).alias("n"),
                                          F.sum("traffic_volume").alias("volume_sum"))
    return agg.select("hour_of_day",
                      ratio_half_away("volume_sum", "n", 0).alias("avg_traffic_volume")
                      ).orderBy("hour_of_day")


def _ranked(df: DataFrame, order, k: int) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_weather(weather_mart: DataFrame, min_count: int = 100, k: int = 8) -> DataFrame:
    """The k most observed weather rows with at least ``min_count`` readings;
    ties by class then description."""
    order = [F.col("observation_count").desc(), F.col("weather_main").asc(),
             F.col("weather_description").asc()]
    ranked = _ranked(weather_mart.where(F.col("observation_count") >= min_count), order, k)
    return ranked.select("rank", "weather_main", "weather_description", "observation_count",
                         "avg_traffic_volume", "heavy_traffic_rate_percent").orderBy("rank")


def weather_bars(top: DataFrame, floor: float = 3.0) -> DataFrame:
    """Each top row's heavy share as a percentage of the largest among them,
    never below ``floor``; ``floor`` everywhere when the largest is 0."""
    largest = F.max(F.col("heavy_traffic_rate_percent")).over(Window.partitionBy(F.lit(0)))
    share = F.col("heavy_traffic_rate_percent").cast("double") / largest.cast("double") * 100.0
    bar = F.when(largest == 0, F.lit(floor)).otherwise(F.greatest(F.lit(floor), share))
    return top.select(
        "rank", "weather_description",
        title_case(F.col("weather_description")).alias("label"),
        "heavy_traffic_rate_percent",
        bar.cast("double").alias("bar_percent"),
    ).orderBy("rank")


def recent_runs(runs: DataFrame, k: int = 5) -> DataFrame:
    """The k latest loader runs by finish time, ties by batch id."""
    order = [F.col("finished_at").desc(), F.col("batch_id").asc()]
    return _ranked(runs, order, k).select("rank", *RUNS_COLUMNS).orderBy("rank")


def quality_history(checks: DataFrame) -> DataFrame:
    """Every stored gate result, by batch then check name."""
    return checks.select("batch_id", "check_name", "check_value", "threshold", "passed"
                         ).orderBy("batch_id", "check_name")


def hourly_report(hourly: DataFrame) -> DataFrame:
    return hourly.orderBy("hour_of_day", "is_weekend")


def weather_report(weather_mart: DataFrame) -> DataFrame:
    return weather_mart.orderBy(F.col("observation_count").desc(), "weather_main",
                                "weather_description")


def congestion_report(congestion: DataFrame) -> DataFrame:
    return congestion.orderBy("iso_day_of_week", "hour_of_day")


def table_profile(raw: DataFrame) -> DataFrame:
    """Stored raw rows and their event-time range (null when empty)."""
    return raw.agg(F.count(F.lit(1)).alias("warehouse_raw_rows"),
                   F.min("observed_at").alias("warehouse_min_at"),
                   F.max("observed_at").alias("warehouse_max_at"))


def load_metrics(summary: DataFrame, profile: DataFrame) -> DataFrame:
    """Five gauges of a load as (metric, state, value) rows."""
    def gauge(metric, state, column):
        return F.struct(F.lit(metric).alias("metric"), F.lit(state).cast("string").alias("state"),
                        F.col(column).cast("double").alias("value"))
    from_summary = summary.select(F.inline(F.array(
        gauge("traffic_ingestion_rows", "source", "source_rows"),
        gauge("traffic_ingestion_rows", "accepted", "accepted_rows"),
        gauge("traffic_ingestion_rows", "rejected", "rejected_rows"),
        gauge("traffic_ingestion_rejection_rate", None, "rejection_rate"),
    )))
    from_profile = profile.select(F.inline(F.array(
        gauge("traffic_warehouse_raw_rows", None, "warehouse_raw_rows"))))
    return from_summary.unionByName(from_profile)


def batch_reconciliation(runs: DataFrame, raw: DataFrame) -> DataFrame:
    """Each ledgered or stored batch: the ledger's accepted count against the
    raw rows still carrying its id."""
    stored = raw.groupBy("batch_id").agg(F.count(F.lit(1)).alias("stored_rows"))
    ledger = runs.select("batch_id", "pipeline_name", "finished_at", "accepted_rows",
                         F.lit(True).alias("in_ledger"))
    joined = ledger.join(stored, "batch_id", "full_outer")
    stored_rows = F.coalesce(F.col("stored_rows"), F.lit(0)).cast("long")
    return joined.select(
        "batch_id", "pipeline_name", "finished_at", "accepted_rows",
        stored_rows.alias("stored_rows"),
        (F.col("accepted_rows") - stored_rows).alias("overwritten_rows"),
        F.coalesce(F.col("in_ledger"), F.lit(False)).alias("in_ledger"),
    )


def union_all(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
