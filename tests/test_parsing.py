"""Field parsing, validation reasons and fingerprints on hand-made rows."""

import math

import numpy as np
import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadmart.functions import parse_number, parse_time, plain_decimal_text, strip_space
from roadmart.operators import models, validate
from roadmart.schemas import SOURCE_COLUMNS

COLUMNS = ["file_name", "line_number", "site_id", "landed_at", *SOURCE_COLUMNS]


def _rows(spark, overrides):
    """Landed rows built from one good reading with per-row overrides."""
    base = dict(holiday=None, temp="280.0", rain_1h="0.0", snow_1h="0.0", clouds_all="40",
                weather_main="Clouds", weather_description="scattered clouds",
                date_time="2018-01-01 08:00:00", traffic_volume="4200")
    rows = []
    for i, o in enumerate(overrides):
        r = dict(base, **o)
        rows.append(("f.csv", i, 1, None, *[r[c] for c in SOURCE_COLUMNS]))
    schema = ("file_name string, line_number bigint, site_id bigint, landed_at timestamp, "
              + ", ".join(f"{c} string" for c in SOURCE_COLUMNS))
    return spark.createDataFrame(rows, schema)


def _reasons(spark, overrides):
    df = validate.with_reasons(_rows(spark, overrides)).orderBy("line_number")
    return [r["rejection_reason"] for r in df.collect()]


def test_fingerprint_of_a_known_reading(spark):
    """One good reading among two that fail: a volume of words, and no weather."""
    tagged = validate.tag_batch(_rows(spark, [{}, {"traffic_volume": "many"}, {"weather_main": "n/a"}]), include_file=False)
    assert [r["observation_id"] for r in validate.clean_from_tagged(tagged).collect()] == ["635d4be6646a3c142280750c69ecfabc"]
    summary = validate.batch_summary(tagged).first()
    assert (summary["accepted_rows"], summary["rejected_rows"], str(summary["rejection_rate"])) == (1, 2, "0.666667")


def test_staged_values_of_fixture(spark):
    rows = _rows(spark, [{}])
    tagged = validate.tag_batch(rows, include_file=False)
    raw = validate.clean_from_tagged(tagged).withColumns(
        {"batch_id": F.lit("test"), "ingested_at": F.current_timestamp()})
    s = models.staging(raw).first()
    assert s["weather_key"] == "a700edcd8e48f2ec76f783038510e4c5"
    assert (s["hour_of_day"], s["iso_day_of_week"], s["is_weekend"]) == (8, 1, False)
    assert str(s["temp_celsius"]) == "6.85"
    assert s["traffic_state"] == "heavy" and s["holiday"] is None


@pytest.mark.parametrize("text,valid", [
    ("2018-03-11 02:00:00", True), ("2018", False), ("2018-02-30 00:00:00", False),
    ("2018-07-01T05:00:00", False), ("01/07/2018 05:00", False), ("2018-07-01 24:00:00", False),
    ("2018-13-01 00:00:00", False), (" 2018-07-01 05:00:00", False), ("NA", False), (None, False),
])
def test_time_shapes(spark, text, valid):
    df = spark.createDataFrame([(text,)], "s string")
    assert (df.select(parse_time(F.col("s"))).first()[0] is not None) == valid


@pytest.mark.parametrize("text,value", [
    ("1e2", 100.0), ("4123.0", 4123.0), ("7.3e3", 7300.0), ("40.9", 40.9), (" 12 ", 12.0),
    ("\t-3.5 ", -3.5), (".5", 0.5), ("5.", 5.0), ("inf", math.inf), ("-Infinity", -math.inf),
    ("1d", None), ("abc", None), ("ninety", None), ("0x10", None), ("NaN", None), ("nan", None),
    ("-nan", None), ("NAN", None), ("", None), ("None", None), (None, None), ("1_000", None),
])
def test_numbers(spark, text, value):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_number(F.col("s"))).first()[0] == value


def test_labels_strip_unicode_space(spark):
    df = spark.createDataFrame([("\t Clouds　 ",), ("a  b",), (" ",)], "s string")
    assert [r[0] for r in df.select(strip_space(F.col("s"))).collect()] == ["Clouds", "a  b", ""]


def test_reason_priority_and_ranges(spark):
    got = _reasons(spark, [
        {"weather_main": "NA", "holiday": "None"},
        {"date_time": "2018"},
        {"date_time": "bad", "weather_main": "  ", "rain_1h": "-1"},
        {"temp": "0", "clouds_all": "100", "traffic_volume": "10000"},
        {"temp": "330", "clouds_all": "0", "traffic_volume": "0"},
        {"temp": "330.01"}, {"clouds_all": "100.5"}, {"rain_1h": "abc"}, {"rain_1h": "NaN"},
        {"rain_1h": "1d"}, {"clouds_all": "40.9"}, {"rain_1h": "inf"}, {"traffic_volume": "10001"},
        {"weather_description": None},
    ])
    assert got == [
        "missing_weather_classification", "invalid_observation_time",
        "missing_weather_classification", None, None, "invalid_measurement",
        "invalid_measurement", "invalid_measurement", "invalid_measurement",
        "invalid_measurement", None, None, "invalid_measurement",
        "missing_weather_classification",
    ]


def test_truncation_and_repeats(spark):
    rows = _rows(spark, [{"clouds_all": "40.9", "traffic_volume": "7.3e3"}, {}, {}])
    clean = validate.clean_from_tagged(validate.tag_batch(rows)).orderBy("source_row_number").collect()
    assert (clean[0]["clouds_all"], clean[0]["traffic_volume"]) == (40, 7300)
    assert clean[1]["observation_id"] != clean[2]["observation_id"]


def test_case_variants_share_weather_key(spark):
    rows = _rows(spark, [{"weather_main": "\tCLOUDS "}, {}])
    clean = validate.clean_from_tagged(validate.tag_batch(rows)).withColumns(
        {"batch_id": F.lit("b"), "ingested_at": F.current_timestamp()})
    keys = {r["weather_key"] for r in models.staging(clean).collect()}
    assert len(keys) == 1


def test_traffic_state_thresholds(spark):
    df = spark.createDataFrame([(v,) for v in (1999, 2000, 3999, 4000)], "v int")
    assert [r[0] for r in df.select(models.traffic_state(F.col("v"))).collect()] == [
        "light", "moderate", "moderate", "heavy"]


def _fact(spark, volumes, heavy=None):
    rows = [(f"id{i}", 8, False, v, "heavy" if (heavy is None and v >= 4000) or (heavy and i < heavy)
             else "light") for i, v in enumerate(volumes)]
    return spark.createDataFrame(rows, "observation_id string, hour_of_day int, is_weekend boolean, "
                                       "traffic_volume int, traffic_state string")


def test_exact_median_and_rates(spark):
    m = models.hourly_patterns(_fact(spark, [1, 2, 3, 10])).first()
    assert str(m["median_traffic_volume"]) == "2.5" and str(m["avg_traffic_volume"]) == "4.0"
    m = models.hourly_patterns(_fact(spark, [100] * 80, heavy=23)).first()
    assert str(m["heavy_traffic_rate_percent"]) == "28.8"
    m = models.hourly_patterns(_fact(spark, [0, 1, 1, 1])).first()
    assert str(m["avg_traffic_volume"]) == "0.8"


def test_rejection_rate_ties_to_even(spark):
    rows = _rows(spark, [{}] * 127 + [{"rain_1h": "-1"}])
    s = validate.batch_summary(validate.tag_batch(rows)).first()
    assert s["rejection_rate"] == 0.007812


def test_distinct_ids_are_counted_by_their_bytes(spark, capsys):
    """Two equal ids and another one; Spark's plan sends no ids as text."""
    tagged = validate.tag_batch(_rows(spark, [{}, {}, {}]))
    tagged = tagged.withColumn("observation_id", F.when(F.col("line_number") > 0, F.lit("0a" * 16)).otherwise(F.lit("0b" * 16)))
    summary = validate.batch_summary(tagged)
    assert (summary.first()["accepted_rows"], summary.first()["distinct_observations"]) == (3, 2)
    summary.explain()
    assert "unhex(" in capsys.readouterr().out


def test_missing_columns_message():
    assert validate.missing_columns(["temp", "x"])[:2] == ["clouds_all", "date_time"]
    msg = validate.missing_columns_message(["holiday", "temp"])
    assert msg == "Missing required columns: holiday, temp"


EDGE_DOUBLES = [4.007299964998871e16, 1.0004809807449676e18, 2e-3, 1e23, 0.1 + 0.2, 1e7, 9999999.999999998,
                123456789012345.6, 1.7976931348623157e308, 0.0005, 280.0, 6.85]


def test_plain_decimal_edge_values(spark):
    df = spark.createDataFrame([(v,) for v in EDGE_DOUBLES], "x double")
    got = [r[0] for r in df.select(plain_decimal_text(F.col("x"))).collect()]
    assert got == [np.format_float_positional(v, unique=True, trim="0") for v in EDGE_DOUBLES]


@settings(max_examples=12, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(st.lists(st.one_of(
    st.floats(min_value=0, max_value=1e6, allow_nan=False, allow_infinity=False,
              allow_subnormal=False),
    st.integers(min_value=0, max_value=33000).map(lambda i: i / 100),
    st.floats(min_value=1e-12, max_value=1e-2),
    st.floats(min_value=1e6, max_value=1e20)), min_size=50, max_size=200))
def test_plain_decimal_matches_python_shortest(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(plain_decimal_text(F.col("x"))).collect()]
    want = [np.format_float_positional(v, unique=True, trim="0") for v in values]
    assert got == want


def test_plain_decimal_bulk(spark):
    rng = np.random.default_rng(11)
    values = np.concatenate([rng.uniform(0, 1e6, 50000), 10 ** rng.uniform(-12, -2, 50000),
                             10 ** rng.uniform(6, 20, 50000), np.round(rng.uniform(0, 330, 50000), 2)])
    import pandas as pd
    df = spark.createDataFrame(pd.DataFrame({"x": values}))
    got = df.select("x", plain_decimal_text(F.col("x")).alias("t")).toPandas()
    want = [np.format_float_positional(v, unique=True, trim="0") for v in got["x"]]
    bad = [(x, t, w) for x, t, w in zip(got["x"], got["t"], want) if t != w]
    assert not bad, bad[:5]
