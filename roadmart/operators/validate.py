"""Source contract validation: parsing, windows, rejection reasons, clean rows.

The loader parses every landed field with a fixed rule, cuts the processing
window on event time, gives each bad row one reason by priority, and turns
the rest into typed rows with a content fingerprint as their id.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.functions import (
    fingerprint, ntz_literal, null_if_missing, parse_number, parse_time, plain_decimal_text,
    ratio_half_even_double, strip_space,
)
from roadmart.schemas import (
    CHECK_ACCEPTED_ROWS, CHECK_REJECTION_RATE, CHECK_UNIQUE_IDS, EMPTY_WINDOW_MESSAGE,
    GATE_FAILED_MESSAGE, INVALID_MEASURE, INVALID_TIME, MAX_REJECTION_RATE,
    MEASURE_COLUMNS, MEASURE_RANGES, MISSING_WEATHER, SOURCE_COLUMNS,
)


class MissingColumnsError(ValueError):
    """A source lacks required columns."""


class LoadRefused(RuntimeError):
    """A load stopped before writing anything but its quarantine.

    ``rows`` carries the guard or gate rows that explain the refusal.
    """

    def __init__(self, message: str, rows=None):
        super().__init__(message)
        self.rows = rows or []


def missing_columns(columns, required=SOURCE_COLUMNS) -> list[str]:
    """Required names absent from ``columns``, sorted; exact-match by name."""
    return sorted(set(required) - set(columns))


def missing_columns_message(missing) -> str:
    return "Missing required columns: " + ", ".join(missing)


def require_columns(df: DataFrame, required=SOURCE_COLUMNS) -> DataFrame:
    """Raise naming the missing columns, sorted; extras are tolerated."""
    missing = missing_columns(df.columns, required)
    if missing:
        raise MissingColumnsError(missing_columns_message(missing))
    return df


def clean_label(col: Column) -> Column:
    """Missing tokens to null, outer Unicode white space stripped."""
    return strip_space(null_if_missing(col))


def parsed_time(df: DataFrame) -> DataFrame:
    """Add ``observed_at`` parsed from ``date_time``."""
    return df.withColumn("observed_at", parse_time(F.col("date_time")))


def parse_source(df: DataFrame) -> DataFrame:
    """Parse the nine source texts in place, adding ``observed_at``.

    Measures become doubles (null when missing, NaN or not a number), labels
    are token-nulled and stripped, a missing holiday becomes ``''``, and
    ``date_time`` keeps its text.  Other columns pass through.
    """
    cols = {m: parse_number(F.col(m)) for m in MEASURE_COLUMNS}
    cols["holiday"] = F.coalesce(clean_label(F.col("holiday")), F.lit(""))
    cols["weather_main"] = clean_label(F.col("weather_main"))
    cols["weather_description"] = clean_label(F.col("weather_description"))
    cols["observed_at"] = parse_time(F.col("date_time"))
    return computed_once(df.withColumns(cols))


def computed_once(df: DataFrame) -> DataFrame:
    """Pass rows through a one-element ``inline`` so that later predicates
    read the computed columns instead of re-evaluating their expressions.

    The optimizer otherwise substitutes each parse expression into every
    predicate and branch that uses it; with five measures checked against two
    bounds each, that multiplies the per-row parsing work several times over.
    The generator is codegen'd and adds no shuffle.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def _measure_invalid(name: str) -> Column:
    low, high = MEASURE_RANGES[name]
    value = F.col(name)
    ok = value >= F.lit(low)
    if high is not None:
        ok = ok & (value <= F.lit(high))
    return ~F.coalesce(ok, F.lit(False))


def _blank(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit("")) == ""


def rejection_reason() -> Column:
    """One reason per parsed row by priority, or null when the row is valid.

    Missing weather labels outrank a bad time, which outranks a bad measure.
    Ranges are inclusive and checked before truncation; infinity passes the
    open-ended rain and snow ranges.
    """
    bad_measure = _measure_invalid(MEASURE_COLUMNS[0])
    for name in MEASURE_COLUMNS[1:]:
        bad_measure = bad_measure | _measure_invalid(name)
    return (F.when(_blank("weather_main") | _blank("weather_description"), F.lit(MISSING_WEATHER))
            .when(F.col("observed_at").isNull(), F.lit(INVALID_TIME))
            .when(bad_measure, F.lit(INVALID_MEASURE)))


def with_reasons(source: DataFrame) -> DataFrame:
    """Parse the source and add ``rejection_reason``."""
    return parse_source(source).withColumn("rejection_reason", rejection_reason())


def window_condition(start: datetime | None, end: datetime | None,
                     time_col: str = "observed_at") -> Column | None:
    """Inclusive window on event time; None when both bounds are open.

    Once any bound is set, rows with a null time fall outside.
    """
    if start is None and end is None:
        return None
    ts = F.col(time_col)
    cond = ts.isNotNull()
    if start is not None:
        cond = cond & (ts >= ntz_literal(start))
    if end is not None:
        cond = cond & (ts <= ntz_literal(end))
    return cond


def time_window(df: DataFrame, start: datetime | None = None, end: datetime | None = None,
                time_col: str = "observed_at") -> DataFrame:
    """Keep rows inside optional inclusive bounds; repeats are kept."""
    cond = window_condition(start, end, time_col)
    return df if cond is None else df.where(cond)


def to_clean_rows(validated: DataFrame) -> DataFrame:
    """Typed accepted rows: cloud cover and volume truncated toward zero."""
    return validated.where(F.col("rejection_reason").isNull()).select(
        "file_name",
        F.col("line_number").alias("source_row_number"),
        "observed_at",
        "holiday",
        F.col("temp").alias("temp_kelvin"),
        "rain_1h",
        "snow_1h",
        F.col("clouds_all").cast("int").alias("clouds_all"),
        "weather_main",
        "weather_description",
        F.col("traffic_volume").cast("int").alias("traffic_volume"),
    )


def observation_id(include_file: bool = True, temp: str = "temp_kelvin",
                   clouds: str = "clouds_all", volume: str = "traffic_volume") -> Column:
    """Content fingerprint of a clean row: every value, its line and its file.

    Identical readings on different lines get different ids.  Doubles are
    rendered as their shortest plain decimal text, times as
    ``yyyy-MM-dd HH:mm:ss``, integers (cloud cover and volume, already
    truncated) as digits.
    """
    fields = [
        F.date_format("observed_at", "yyyy-MM-dd HH:mm:ss"),
        F.col("holiday"),
        plain_decimal_text(F.col(temp)),
        plain_decimal_text(F.col("rain_1h")),
        plain_decimal_text(F.col("snow_1h")),
        F.col(clouds).cast("string"),
        F.col("weather_main"),
        F.col("weather_description"),
        F.col(volume).cast("string"),
        F.col("source_row_number").cast("string"),
    ]
    if include_file:
        fields.append(F.col("file_name"))
    return fingerprint(*fields)


def with_observation_id(clean: DataFrame, include_file: bool = True) -> DataFrame:
    return clean.withColumn("observation_id", observation_id(include_file))


def tag_batch(source: DataFrame, start: datetime | None = None,
              end: datetime | None = None, include_file: bool = True) -> DataFrame:
    """The load batch in one frame: every source row parsed, with its reason,
    ``in_window``, and for accepted window rows the truncated integers and id.

    Jobs persist this frame once and derive the summary, quarantine and clean
    rows from it.
    """
    validated = with_reasons(source)
    cond = window_condition(start, end)
    in_window = F.lit(True) if cond is None else F.coalesce(cond, F.lit(False))
    tagged = validated.withColumns({
        "in_window": in_window,
        "source_row_number": F.col("line_number"),
        "clouds_int": F.col("clouds_all").cast("int"),
        "volume_int": F.col("traffic_volume").cast("int"),
    })
    accepted = F.col("in_window") & F.col("rejection_reason").isNull()
    ident = observation_id(include_file, temp="temp", clouds="clouds_int", volume="volume_int")
    return tagged.withColumn("observation_id", F.when(accepted, ident))


def clean_from_tagged(tagged: DataFrame, *carried: str) -> DataFrame:
    """Accepted window rows of a tagged batch with their ids, and its ``carried`` columns."""
    return tagged.where(F.col("in_window") & F.col("rejection_reason").isNull()).select(
        "observation_id", "file_name", "source_row_number", "observed_at", "holiday",
        F.col("temp").alias("temp_kelvin"), "rain_1h", "snow_1h",
        F.col("clouds_int").alias("clouds_all"), "weather_main", "weather_description",
        F.col("volume_int").alias("traffic_volume"), *carried,
    )


def rejected_from_tagged(tagged: DataFrame) -> DataFrame:
    """Rejected window rows of a tagged batch, in the quarantine shape."""
    return tagged.where(F.col("in_window") & F.col("rejection_reason").isNotNull()).select(
        *SOURCE_COLUMNS, "file_name", "site_id", "landed_at",
        F.col("line_number").alias("source_row_number"), "observed_at", "rejection_reason",
    )


def batch_summary(tagged: DataFrame, *keys: str) -> DataFrame:
    """One row, or one for each value of ``keys``: source, window, accepted and rejected counts, the rejection
    rate (ties to even at 6 decimals), exact distinct ids and the accepted
    time range (null when nothing is accepted)."""
    accepted = F.col("in_window") & F.col("rejection_reason").isNull()
    rejected = F.col("in_window") & F.col("rejection_reason").isNotNull()
    ident = F.unhex("observation_id")  # half as long as its digits, for the shuffle that counts the distinct ones
    counts = tagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.count_if(F.col("in_window")).alias("window_rows"),
        F.count_if(accepted).alias("accepted_rows"),
        F.count_if(rejected).alias("rejected_rows"),
        F.count_distinct(F.when(accepted, ident)).alias("distinct_observations"),
        F.min(F.when(accepted, F.col("observed_at"))).alias("min_observed_at"),
        F.max(F.when(accepted, F.col("observed_at"))).alias("max_observed_at"),
    )
    rate = ratio_half_even_double(F.col("rejected_rows"), F.greatest(F.col("window_rows"), F.lit(1)), 6)
    return counts.select(
        *keys, "source_rows", "window_rows", "accepted_rows", "rejected_rows",
        rate.alias("rejection_rate"), "distinct_observations",
        "min_observed_at", "max_observed_at",
    )


def nonempty_guard(summary: DataFrame) -> DataFrame:
    """One row: window and accepted counts, whether both exceed zero, and the
    refusal message when not."""
    passed = (F.col("window_rows") > 0) & (F.col("accepted_rows") > 0)
    return summary.select(
        "window_rows", "accepted_rows", passed.alias("passed"),
        F.when(~passed, F.lit(EMPTY_WINDOW_MESSAGE)).alias("message"),
    )


def quality_gate(summary: DataFrame, batch_id: str | Column) -> DataFrame:
    """The three gate checks of each batch summarised as rows of value, threshold, verdict.

    The rejection rate is compared after rounding, so exactly 1% fails.
    """
    dec = "decimal(18,6)"
    rows = F.array(
        F.struct(F.lit(CHECK_REJECTION_RATE).alias("check_name"),
                 F.col("rejection_rate").cast(dec).alias("check_value"),
                 F.lit(MAX_REJECTION_RATE).cast(dec).alias("threshold"),
                 (F.col("rejection_rate") < F.lit(float(MAX_REJECTION_RATE))).alias("passed")),
        F.struct(F.lit(CHECK_ACCEPTED_ROWS).alias("check_name"),
                 F.col("accepted_rows").cast(dec).alias("check_value"),
                 F.lit(1).cast(dec).alias("threshold"),
                 (F.col("accepted_rows") > 0).alias("passed")),
        F.struct(F.lit(CHECK_UNIQUE_IDS).alias("check_name"),
                 F.col("distinct_observations").cast(dec).alias("check_value"),
                 F.col("accepted_rows").cast(dec).alias("threshold"),
                 (F.col("distinct_observations") == F.col("accepted_rows")).alias("passed")),
    )
    return summary.select(F.lit(batch_id).alias("batch_id"), F.inline(rows))


def gate_failed_message() -> str:
    return GATE_FAILED_MESSAGE
