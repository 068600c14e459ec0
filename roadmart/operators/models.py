"""The star schema: staging, fact, date and weather dimensions, three marts.

Marts aggregate integer sums and counts map-side and round them exactly at
the end; the medians use Spark's exact ``percentile``, whose state is a count
per distinct volume (volumes are whole numbers in 0..10000, so the state stays
small at any scale).  Joins to dimensions happen after pre-aggregating the
fact by the join key, so no fact-sized join is ever needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.functions import (
    iso_day_of_week, is_weekend_day, ratio_half_away, weather_key,
)
from roadmart.schemas import FACT_COLUMNS, HEAVY_VOLUME, MODERATE_VOLUME


def traffic_state(volume) -> F.Column:
    """'heavy' at 4000 or more, 'moderate' at 2000 or more, else 'light'."""
    return (F.when(volume >= HEAVY_VOLUME, F.lit("heavy"))
            .when(volume >= MODERATE_VOLUME, F.lit("moderate"))
            .otherwise(F.lit("light")))


def celsius(kelvin) -> F.Column:
    """Kelvin, taken as its decimal text, minus 273.15, rounded half away
    from zero to 2 decimals, as decimal(5,2).  Decimal subtraction keeps
    280.0 K at exactly 6.85.  (The JVM's text of a double can carry a
    sixteenth or seventeenth digit that the shortest text drops; that can
    never move a value across a rounding boundary at 2 decimals.)"""
    exact = kelvin.cast("decimal(38,20)") - F.lit("273.15").cast("decimal(5,2)")
    return F.round(exact, 2).cast("decimal(5,2)")


def staging(raw: DataFrame) -> DataFrame:
    """Staged readings: calendar parts, Celsius, folded labels, weather key and
    traffic state, one row per raw row.  A pure projection, so it pipelines
    into whatever reads it."""
    ts = F.col("observed_at")
    iso_day = iso_day_of_week(ts)
    main = F.lower("weather_main")
    desc = F.lower("weather_description")
    return raw.select(
        "observation_id",
        "observed_at",
        F.to_date(ts).alias("observation_date"),
        F.hour(ts).alias("hour_of_day"),
        iso_day.alias("iso_day_of_week"),
        is_weekend_day(iso_day).alias("is_weekend"),
        F.nullif(F.col("holiday"), F.lit("")).alias("holiday"),
        celsius(F.col("temp_kelvin")).alias("temp_celsius"),
        "rain_1h",
        "snow_1h",
        "clouds_all",
        main.alias("weather_main"),
        desc.alias("weather_description"),
        weather_key(F.col("weather_main"), F.col("weather_description")).alias("weather_key"),
        "traffic_volume",
        traffic_state(F.col("traffic_volume")).alias("traffic_state"),
        "source_row_number",
        "batch_id",
        "ingested_at",
    )


def fact_rows(staged: DataFrame) -> DataFrame:
    """The fact's 16 columns; labels and source row number are dropped.
    Nothing is deduplicated: marts weigh readings, not hours."""
    return staged.select(*FACT_COLUMNS)


def dim_date(staged: DataFrame) -> DataFrame:
    """One row per observed date with its calendar parts; gaps are not filled."""
    dates = staged.select(F.col("observation_date").alias("date_key")).distinct()
    d = F.col("date_key")
    iso_day = iso_day_of_week(d)
    return dates.select(
        "date_key",
        F.dayofmonth(d).alias("day_of_month"),
        F.month(d).alias("month_number"),
        F.quarter(d).alias("quarter_number"),
        F.year(d).alias("year_number"),
        iso_day.alias("iso_day_of_week"),
        is_weekend_day(iso_day).alias("is_weekend"),
    )


def dim_weather(staged: DataFrame) -> DataFrame:
    """Distinct folded label pairs with their key.  A key shared by two pairs
    gives two rows, which the uniqueness test reports."""
    return staged.select("weather_key", "weather_main", "weather_description").distinct()


def _volume_partials(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("traffic_volume").alias("volume_sum"),
        F.count_if(F.col("traffic_state") == "heavy").alias("heavy_n"),
    )


def hourly_patterns(fact: DataFrame, *keys: str) -> DataFrame:
    """By hour and weekend flag, within each value of ``keys`` if any: count, exact mean and interpolated median
    volume, and heavy-traffic share, rounded half away from zero to 1 decimal."""
    agg = fact.groupBy(*keys, "hour_of_day", "is_weekend").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("traffic_volume").alias("volume_sum"),
        F.count_if(F.col("traffic_state") == "heavy").alias("heavy_n"),
        F.percentile(F.col("traffic_volume"), 0.5).alias("median_volume"),
    )
    return agg.select(
        *keys, "hour_of_day", "is_weekend",
        F.col("n").alias("observation_count"),
        ratio_half_away("volume_sum", "n", 1).alias("avg_traffic_volume"),
        # A median of whole numbers ends in .0 or .5, so the cast is exact.
        F.round(F.col("median_volume").cast("decimal(18,1)"), 1).cast("decimal(18,1)").alias("median_traffic_volume"),
        ratio_half_away("heavy_n", "n", 1, scale=100).alias("heavy_traffic_rate_percent"),
    )


def weather_impact(fact: DataFrame, weather: DataFrame) -> DataFrame:
    """By weather class and description: count, mean volume, mean Celsius and
    heavy share.  The fact is first reduced to one row per weather key, then
    joined to the dimension, so a key shared by two label pairs counts its
    readings under both, exactly as a row-level inner join would."""
    per_key = fact.groupBy("weather_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("traffic_volume").alias("volume_sum"),
        F.sum(F.col("temp_celsius") * 100).cast("decimal(38,0)").alias("centi_celsius_sum"),
        F.count(F.col("temp_celsius")).alias("celsius_n"),
        F.count_if(F.col("traffic_state") == "heavy").alias("heavy_n"),
    )
    joined = per_key.join(weather, "weather_key", "inner")
    agg = joined.groupBy("weather_main", "weather_description").agg(
        F.sum("n").alias("n"),
        F.sum("volume_sum").alias("volume_sum"),
        F.sum("centi_celsius_sum").alias("centi_celsius_sum"),
        F.sum("celsius_n").alias("celsius_n"),
        F.sum("heavy_n").alias("heavy_n"),
    )
    return agg.select(
        "weather_main", "weather_description",
        F.col("n").alias("observation_count"),
        ratio_half_away("volume_sum", "n", 1).alias("avg_traffic_volume"),
        ratio_half_away("centi_celsius_sum", "celsius_n * 100", 1).alias("avg_temp_celsius"),
        ratio_half_away("heavy_n", "n", 1, scale=100).alias("heavy_traffic_rate_percent"),
    )


def congestion_profile(fact: DataFrame) -> DataFrame:
    """By ISO weekday and hour: count, mean volume, heavy share, peak volume."""
    agg = fact.groupBy("iso_day_of_week", "hour_of_day").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("traffic_volume").alias("volume_sum"),
        F.count_if(F.col("traffic_state") == "heavy").alias("heavy_n"),
        F.max("traffic_volume").alias("peak_traffic_volume"),
    )
    return agg.select(
        "iso_day_of_week", "hour_of_day",
        is_weekend_day(F.col("iso_day_of_week")).alias("is_weekend"),
        F.col("n").alias("observation_count"),
        ratio_half_away("volume_sum", "n", 1).alias("avg_traffic_volume"),
        ratio_half_away("heavy_n", "n", 1, scale=100).alias("heavy_traffic_rate_percent"),
        "peak_traffic_volume",
    )


def monthly_volume(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Monthly traffic through the date dimension: readings, days observed,
    mean volume, heavy share and weekend share.  The fact is reduced to one
    row per date before the join."""
    per_date = _volume_partials(fact, "observation_date")
    joined = per_date.join(dates, per_date["observation_date"] == dates["date_key"], "inner")
    agg = joined.groupBy("year_number", "month_number").agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("days_observed"),
        F.sum("volume_sum").alias("volume_sum"),
        F.sum("heavy_n").alias("heavy_n"),
        F.sum(F.when(F.col("is_weekend"), F.col("n")).otherwise(F.lit(0))).alias("weekend_n"),
    )
    return agg.select(
        "year_number", "month_number",
        F.col("n").alias("observation_count"),
        F.col("days_observed").cast("long").alias("days_observed"),
        ratio_half_away("volume_sum", "n", 1).alias("avg_traffic_volume"),
        ratio_half_away("heavy_n", "n", 1, scale=100).alias("heavy_traffic_rate_percent"),
        ratio_half_away("weekend_n", "n", 1, scale=100).alias("weekend_share_percent"),
    )


def holiday_volume(fact: DataFrame) -> DataFrame:
    """Per holiday name (null = ordinary days, as its own row): readings, days
    observed, mean volume and heavy share.  Two-level aggregation: by holiday
    and date first (map-side combined), then by holiday."""
    per_day = _volume_partials(fact, "holiday", "observation_date")
    agg = per_day.groupBy("holiday").agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("days_observed"),
        F.sum("volume_sum").alias("volume_sum"),
        F.sum("heavy_n").alias("heavy_n"),
    )
    return agg.select(
        "holiday",
        F.col("n").alias("observation_count"),
        F.col("days_observed").cast("long").alias("days_observed"),
        ratio_half_away("volume_sum", "n", 1).alias("avg_traffic_volume"),
        ratio_half_away("heavy_n", "n", 1, scale=100).alias("heavy_traffic_rate_percent"),
    )


def approx_hourly_median(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median volume per hour and weekend flag for very large facts.

    ``percentile_approx`` keeps a bounded quantile sketch per group; its rank
    error is at most ``1/accuracy`` of the group size (0.01% by default, well
    inside a 1% budget), and the value returned is always one of the group's
    volumes.
    """
    agg = fact.groupBy("hour_of_day", "is_weekend").agg(
        F.count(F.lit(1)).alias("observation_count"),
        F.percentile_approx("traffic_volume", 0.5, accuracy).alias("approx_median_volume"),
    )
    return agg.select("hour_of_day", "is_weekend", "observation_count",
                      F.col("approx_median_volume").cast("int").alias("approx_median_volume"))


def weather_key_collisions(staged: DataFrame) -> DataFrame:
    """Weather keys held by two or more distinct folded label pairs, with the
    pairs as sorted 'main / description' labels and the staged row count."""
    pairs = staged.groupBy("weather_key", "weather_main", "weather_description").agg(
        F.count(F.lit(1)).alias("n"))
    agg = pairs.groupBy("weather_key").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sort_array(F.collect_list(F.concat_ws(" / ", "weather_main", "weather_description"))).alias("labels"),
        F.sum("n").alias("observation_count"),
    )
    return agg.where(F.col("pairs") >= 2).select(
        "weather_key", F.col("pairs").cast("long").alias("pairs"), "labels",
        F.col("observation_count").cast("long").alias("observation_count"))
