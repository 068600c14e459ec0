"""Stored table schemas and the constants of the source contract."""

from __future__ import annotations

from pyspark.sql import types as T

#: The nine columns every landed source file must carry, in contract order.
SOURCE_COLUMNS = (
    "holiday", "temp", "rain_1h", "snow_1h", "clouds_all",
    "weather_main", "weather_description", "date_time", "traffic_volume",
)

#: The five measures and their inclusive valid ranges (None = unbounded).
MEASURE_RANGES = {
    "temp": (0.0, 330.0),
    "rain_1h": (0.0, None),
    "snow_1h": (0.0, None),
    "clouds_all": (0.0, 100.0),
    "traffic_volume": (0.0, 10000.0),
}
MEASURE_COLUMNS = tuple(MEASURE_RANGES)
LABEL_COLUMNS = ("holiday", "weather_main", "weather_description")

#: Texts that mean "missing" when a whole field equals one of them exactly
#: (case-sensitive, before any trimming): the default missing-value markers of
#: common CSV readers.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

#: Rejection reasons, in priority order: the first that applies wins.
MISSING_WEATHER = "missing_weather_classification"
INVALID_TIME = "invalid_observation_time"
INVALID_MEASURE = "invalid_measurement"
REJECTION_REASONS = (MISSING_WEATHER, INVALID_TIME, INVALID_MEASURE)

#: Traffic states by volume threshold.
HEAVY_VOLUME = 4000
MODERATE_VOLUME = 2000
TRAFFIC_STATES = ("light", "moderate", "heavy")

DEFAULT_PIPELINE = "road_ingest_main"
ARCHIVE_PIPELINE = "road_ingest_archives"
DEFAULT_LOOKBACK_HOURS = 24

#: Gate check names and the rejection-rate threshold.
CHECK_REJECTION_RATE = "rejection_rate_below_1_percent"
CHECK_ACCEPTED_ROWS = "accepted_rows_positive"
CHECK_UNIQUE_IDS = "observation_ids_are_unique"
MAX_REJECTION_RATE = "0.01"
GATE_FAILED_MESSAGE = "One or more source data quality checks failed"
EMPTY_WINDOW_MESSAGE = "No valid rows fall inside the requested processing window"

RAW = T.StructType([
    T.StructField("observation_id", T.StringType()),
    T.StructField("observed_at", T.TimestampNTZType()),
    T.StructField("holiday", T.StringType()),
    T.StructField("temp_kelvin", T.DoubleType()),
    T.StructField("rain_1h", T.DoubleType()),
    T.StructField("snow_1h", T.DoubleType()),
    T.StructField("clouds_all", T.IntegerType()),
    T.StructField("weather_main", T.StringType()),
    T.StructField("weather_description", T.StringType()),
    T.StructField("traffic_volume", T.IntegerType()),
    T.StructField("source_row_number", T.LongType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])
RAW_COLUMNS = tuple(RAW.fieldNames())

RUNS = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("pipeline_name", T.StringType()),
    T.StructField("run_mode", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("source_rows", T.LongType()),
    T.StructField("window_rows", T.LongType()),
    T.StructField("accepted_rows", T.LongType()),
    T.StructField("rejected_rows", T.LongType()),
    T.StructField("rejection_rate", T.DecimalType(10, 6)),
    T.StructField("start_at", T.TimestampNTZType()),
    T.StructField("end_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
])
RUNS_COLUMNS = tuple(RUNS.fieldNames())

CHECKS = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("check_value", T.DecimalType(18, 6)),
    T.StructField("threshold", T.DecimalType(18, 6)),
    T.StructField("passed", T.BooleanType()),
])
CHECKS_COLUMNS = tuple(CHECKS.fieldNames())

MARKS = T.StructType([
    T.StructField("pipeline_name", T.StringType()),
    T.StructField("last_event_at", T.TimestampNTZType()),
    T.StructField("last_batch_id", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])
MARKS_COLUMNS = tuple(MARKS.fieldNames())

SUMMARY = T.StructType([
    T.StructField("source_rows", T.LongType()),
    T.StructField("window_rows", T.LongType()),
    T.StructField("accepted_rows", T.LongType()),
    T.StructField("rejected_rows", T.LongType()),
    T.StructField("rejection_rate", T.DoubleType()),
    T.StructField("distinct_observations", T.LongType()),
    T.StructField("min_observed_at", T.TimestampNTZType()),
    T.StructField("max_observed_at", T.TimestampNTZType()),
])
SUMMARY_COLUMNS = tuple(SUMMARY.fieldNames())

FACT_COLUMNS = (
    "observation_id", "observed_at", "observation_date", "hour_of_day",
    "iso_day_of_week", "is_weekend", "holiday", "weather_key", "temp_celsius",
    "rain_1h", "snow_1h", "clouds_all", "traffic_volume", "traffic_state",
    "batch_id", "ingested_at",
)
