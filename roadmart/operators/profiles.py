"""Profiles of the landed data and stored tables: where rows go wrong,
repeat, arrive late or land twice.  All are grouped aggregates with map-side
combining; none collects rows to the driver."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadmart.functions import ntz_literal, ratio_half_away
from roadmart.schemas import INVALID_MEASURE, INVALID_TIME, MISSING_WEATHER, SOURCE_COLUMNS


def _reason_counts():
    reason = F.col("rejection_reason")
    return [
        F.count(F.lit(1)).alias("source_rows"),
        F.count_if(reason.isNotNull()).alias("rejected_rows"),
        F.count_if(reason == MISSING_WEATHER).alias("missing_weather"),
        F.count_if(reason == INVALID_TIME).alias("bad_time"),
        F.count_if(reason == INVALID_MEASURE).alias("bad_measure"),
    ]


def site_rejection_rates(validated: DataFrame) -> DataFrame:
    """Per site: source rows, rejected rows by reason and the rejection rate
    (half away from zero, 6 decimals)."""
    agg = validated.groupBy("site_id").agg(*_reason_counts())
    return agg.select("site_id", "source_rows", "rejected_rows", "missing_weather", "bad_time",
                      "bad_measure",
                      ratio_half_away("rejected_rows", "source_rows", 6, precision=10)
                      .alias("rejection_rate"))


def rejections_by_file(validated: DataFrame) -> DataFrame:
    """Per landed file with at least one rejected row: counts by reason and rate."""
    agg = validated.groupBy("file_name").agg(
        F.max("site_id").alias("site_id"), F.max("landed_at").alias("landed_at"),
        *_reason_counts())
    return agg.where(F.col("rejected_rows") > 0).select(
        "file_name", "site_id", "landed_at", "source_rows", "rejected_rows", "missing_weather",
        "bad_time", "bad_measure",
        ratio_half_away("rejected_rows", "source_rows", 6, precision=10).alias("rejection_rate"))


def repeated_readings(source: DataFrame) -> DataFrame:
    """Groups of two or more lines of one file with identical source texts
    (nulls equal, no trimming): first line, copies and all line numbers."""
    agg = source.groupBy("file_name", *SOURCE_COLUMNS).agg(
        F.min("line_number").alias("first_line"),
        F.count(F.lit(1)).alias("copies"),
        F.sort_array(F.collect_list("line_number")).alias("lines"),
    )
    return agg.where(F.col("copies") >= 2).select("file_name", "first_line", "copies", "lines")


def _row_digest(columns) -> tuple[F.Column, F.Column]:
    """Two independent 64-bit digests of a row, null-aware (a null flag mask is
    hashed too, so ('a', null) and (null, 'a') differ)."""
    mask = F.concat(*[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in columns])
    first = F.xxhash64(*[F.col(c) for c in columns], mask)
    second = F.conv(F.substring(F.sha2(F.concat_ws("\u0001", mask, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]), 256), 1, 15), 16, 10)
    return first.cast("decimal(38,0)"), second.cast("decimal(38,0)")


def duplicate_deliveries(readings: DataFrame) -> DataFrame:
    """Files that landed more than once or list rows twice.

    Each landing's distinct rows are reduced to a count and two order-free
    digest sums; equal values across landings mean equal content.  Only
    aggregates move, never whole landings.
    """
    keyed = ["line_number", *SOURCE_COLUMNS]
    per_row = readings.groupBy("file_name", "landed_at", "site_id", *keyed).agg(
        F.count(F.lit(1)).alias("copies"))
    d1, d2 = _row_digest(keyed)
    per_landing = per_row.groupBy("file_name", "landed_at").agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum("copies").alias("all_rows"),
        F.sum(d1).alias("digest_a"),
        F.sum(d2).alias("digest_b"),
        F.max("site_id").alias("site_id"),
    )
    latest_first = Window.partitionBy("file_name").orderBy(F.col("landed_at").desc())
    per_landing = per_landing.withColumn("is_latest", F.row_number().over(latest_first) == 1)
    per_file = per_landing.groupBy("file_name").agg(
        F.max("site_id").alias("site_id"),
        F.count(F.lit(1)).alias("landings"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.max(F.when(F.col("is_latest"), F.col("distinct_rows"))).alias("latest_rows"),
        (F.sum("all_rows") - F.sum("distinct_rows")).alias("listed_twice"),
        ((F.min("distinct_rows") == F.max("distinct_rows"))
         & (F.min("digest_a") == F.max("digest_a"))
         & (F.min("digest_b") == F.max("digest_b"))).alias("same_content"),
    )
    return per_file.where((F.col("landings") >= 2) | (F.col("listed_twice") > 0)).select(
        "file_name", "site_id", F.col("landings").cast("long"), "first_landed_at",
        "last_landed_at", F.col("latest_rows").cast("long"),
        F.col("listed_twice").cast("long"), "same_content")


def late_rows(parsed: DataFrame, start: datetime | None) -> DataFrame:
    """Per file, rows with a valid time before ``start``: the rows an
    incremental window from that start skips.  No start, no late rows."""
    if start is None:
        return parsed.limit(0).select(
            "file_name", "site_id", "landed_at", F.lit(0).cast("long").alias("late_rows"),
            F.col("observed_at").alias("oldest_observed_at"),
            F.col("observed_at").alias("newest_late_observed_at"))
    ts = F.col("observed_at")
    late = parsed.where(ts.isNotNull() & (ts < ntz_literal(start)))
    return late.groupBy("file_name").agg(
        F.max("site_id").alias("site_id"),
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("late_rows"),
        F.min("observed_at").alias("oldest_observed_at"),
        F.max("observed_at").alias("newest_late_observed_at"),
    )


def label_variants(clean: DataFrame) -> DataFrame:
    """Raw spellings of each folded label pair with their counts and share of
    the folded pair (half away from zero, 1 decimal)."""
    spellings = clean.groupBy("weather_main", "weather_description").agg(
        F.count(F.lit(1)).alias("readings"))
    spellings = spellings.withColumns({
        "folded_main": F.lower("weather_main"),
        "folded_description": F.lower("weather_description"),
    })
    folded = Window.partitionBy("folded_main", "folded_description")
    spellings = spellings.withColumn("folded_readings", F.sum("readings").over(folded))
    return spellings.select(
        "folded_main", "folded_description", "weather_main", "weather_description",
        F.col("readings").cast("long"),
        ratio_half_away("readings", "folded_readings", 1, scale=100, precision=5)
        .alias("share_percent"))


def approx_distinct_ids(raw: DataFrame, relative_sd: float = 0.005) -> DataFrame:
    """Per batch: exact stored rows and a HyperLogLog++ estimate of distinct
    ids.  With a relative standard deviation of 0.5%, a 2% error is four
    deviations; the estimate is clamped to [1, 2 x stored rows]."""
    agg = raw.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.approx_count_distinct("observation_id", relative_sd).alias("estimate"),
    )
    return agg.select("batch_id", "stored_rows",
                      F.least(F.greatest(F.col("estimate"), F.lit(1)),
                              F.col("stored_rows") * 2).cast("long").alias("approx_distinct_ids"))


def landing_latency(parsed: DataFrame, late_after_hours: int = 24,
                    accuracy: int = 10000) -> DataFrame:
    """Per site: how long readings take to land after their event time.

    Lag is the landing instant minus the event time read as UTC, in hours,
    over rows with a valid time.  The median and 95th percentile come from a
    bounded quantile sketch per site (rank error at most 1/``accuracy`` of
    the site's rows); the late share is exact.  It tells how long a lookback
    the incremental window needs.
    """
    event_utc = F.to_timestamp(
        F.concat(F.date_format("observed_at", "yyyy-MM-dd HH:mm:ss"), F.lit("Z")),
        "yyyy-MM-dd HH:mm:ssX")
    lag = (F.unix_micros(F.col("landed_at")) - F.unix_micros(event_utc)) / 3.6e9
    rows = parsed.where(F.col("observed_at").isNotNull()).select("site_id", lag.alias("lag"))
    agg = rows.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("lag", [0.5, 0.95], accuracy).alias("q"),
        F.count_if(F.col("lag") > late_after_hours).alias("late"),
    )
    return agg.select(
        "site_id", "readings",
        F.col("q")[0].alias("median_lag_hours"), F.col("q")[1].alias("p95_lag_hours"),
        ratio_half_away("late", "readings", 1, scale=100, precision=5).alias("late_share_percent"))
