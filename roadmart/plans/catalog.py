"""Named queries over a folder of tables, each a function of
``(spark, tables_dir)`` returning a DataFrame.

The folder holds one ``<name>.parquet`` per table: ``road_readings`` (landed
source rows), ``raw_observations``, ``load_runs``, ``check_results``,
``load_marks``, ``model_test_results`` and ``archive_files``.  Queries that
take run parameters use the repeatable replay configuration below, so the
same folder always gives the same answer.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.functions import ntz_literal
from roadmart.operators import checks, merge, models, profiles, reports, site_forecast, sites, validate
from roadmart.schemas import DEFAULT_LOOKBACK_HOURS, DEFAULT_PIPELINE, SOURCE_COLUMNS
from roadmart.sources.landing import latest_landings
from roadmart.sources.tables import read_table, stream_table

log = logging.getLogger(__name__)

#: Replay configuration: a fixed batch id and load clock make job results
#: repeatable.
REPLAY_BATCH_ID = "b0000000000000000000000000000001"
REPLAY_QUARANTINE_BATCH_ID = "q0000000000000000000000000000001"
REPLAY_STARTED_AT = datetime(2019, 1, 15, 0, 0, tzinfo=timezone.utc)
REPLAY_FINISHED_AT = datetime(2019, 1, 15, 0, 10, tzinfo=timezone.utc)
REPLAY_INGESTED_AT = REPLAY_STARTED_AT
#: Example windows used by the window and gate reports.
SEPTEMBER_2018 = (datetime(2018, 9, 1), datetime(2018, 9, 30, 23))
MARCH_2016 = (datetime(2016, 3, 1), datetime(2016, 3, 31, 23))
FAR_FUTURE_START = datetime(2030, 1, 1)
#: The first hour of the week that the site forecast covers.
FORECAST_START = datetime(2018, 7, 1)


# ----------------------------------------------------------------- inputs

def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "road_readings")


def load_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's latest landing, identical rows once."""
    return latest_landings(readings(spark, tables_dir))


def raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_observations")


def staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.staging(raw(spark, tables_dir))


def fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.fact_rows(staged(spark, tables_dir))


def model_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    s = staged(spark, tables_dir)
    return {"staging": s, "fact": models.fact_rows(s),
            "dim_weather": models.dim_weather(s), "dim_date": models.dim_date(s)}


def mark_value(spark: SparkSession, tables_dir: str, pipeline: str = DEFAULT_PIPELINE):
    """The pipeline's last loaded event time as a driver-side scalar (or None)."""
    marks = read_table(spark, tables_dir, "load_marks")
    row = merge.current_mark(marks, pipeline).first()
    return row["last_event_at"] if row else None


def incremental_start(mark, lookback_hours: int = DEFAULT_LOOKBACK_HOURS):
    return None if mark is None else mark - timedelta(hours=lookback_hours)


# ------------------------------------------------------------- parsing

def parse_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = readings(spark, tables_dir)
    return validate.parsed_time(r).select("file_name", "line_number", "landed_at", "date_time",
                                          "observed_at")


def parse_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = validate.parse_source(readings(spark, tables_dir))
    return r.select("file_name", "line_number", "landed_at", "temp", "rain_1h", "snow_1h",
                    "clouds_all", "traffic_volume")


def clean_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = validate.parse_source(readings(spark, tables_dir))
    return r.select("file_name", "line_number", "landed_at", "holiday", "weather_main",
                    "weather_description")


def time_window(spark: SparkSession, tables_dir: str, start=SEPTEMBER_2018[0],
                end=SEPTEMBER_2018[1]) -> DataFrame:
    r = validate.parsed_time(readings(spark, tables_dir))
    return validate.time_window(r, start, end).select(
        "file_name", "line_number", "landed_at", *SOURCE_COLUMNS, "observed_at")


def rejection_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = validate.with_reasons(load_source(spark, tables_dir))
    return v.select("file_name", "line_number", "site_id", "rejection_reason")


def clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    tagged = validate.tag_batch(load_source(spark, tables_dir))
    return validate.clean_from_tagged(tagged).drop("observation_id")


def row_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    tagged = validate.tag_batch(load_source(spark, tables_dir))
    return validate.clean_from_tagged(tagged).select("file_name", "source_row_number",
                                                    "observation_id")


# ------------------------------------------------------ batch and gate

def batch_summary(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return validate.batch_summary(validate.tag_batch(load_source(spark, tables_dir), start, end))


def nonempty_guard(spark: SparkSession, tables_dir: str, start=FAR_FUTURE_START,
                   end=None) -> DataFrame:
    return validate.nonempty_guard(batch_summary(spark, tables_dir, start, end))


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.quality_gate(batch_summary(spark, tables_dir), REPLAY_BATCH_ID)


def incremental_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    start = incremental_start(mark_value(spark, tables_dir))
    tagged = validate.tag_batch(load_source(spark, tables_dir), start, None)
    return tagged.where("in_window").select("file_name", "line_number", "observed_at",
                                            "rejection_reason")


def effective_window(spark: SparkSession, tables_dir: str, start=None, end=None,
                     full_refresh: bool = False, pipeline: str = DEFAULT_PIPELINE,
                     lookback_hours: int = DEFAULT_LOOKBACK_HOURS):
    """The bounds a load uses: an explicit start wins; otherwise the mark
    minus the lookback, except that a full refresh ignores the mark."""
    if start is None and not full_refresh:
        start = incremental_start(mark_value(spark, tables_dir, pipeline), lookback_hours)
    return start, end


def backfill_window(spark: SparkSession, tables_dir: str, start=MARCH_2016[0],
                    end=MARCH_2016[1]) -> DataFrame:
    eff_start, eff_end = effective_window(spark, tables_dir, start, end)
    tagged = validate.tag_batch(load_source(spark, tables_dir), eff_start, eff_end)
    none_ntz = F.lit(None).cast("timestamp_ntz")
    return tagged.where("in_window").select(
        "file_name", "line_number", "observed_at",
        (ntz_literal(eff_start) if eff_start else none_ntz).alias("effective_start"),
        (ntz_literal(eff_end) if eff_end else none_ntz).alias("effective_end"))


def current_mark(spark: SparkSession, tables_dir: str, pipeline: str = DEFAULT_PIPELINE) -> DataFrame:
    return merge.current_mark(read_table(spark, tables_dir, "load_marks"), pipeline)


def run_record(spark: SparkSession, tables_dir: str, full_refresh: bool = False) -> DataFrame:
    from roadmart.plans.ingest import ledger_row
    start, end = effective_window(spark, tables_dir, full_refresh=full_refresh)
    summary = batch_summary(spark, tables_dir, start, end)
    return ledger_row(summary, REPLAY_BATCH_ID, DEFAULT_PIPELINE, full_refresh,
                      REPLAY_STARTED_AT, REPLAY_FINISHED_AT, start, end)


def load_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.load_metrics(batch_summary(spark, tables_dir),
                                reports.table_profile(raw(spark, tables_dir)))


# -------------------------------------------------------- landing profiles

def repeated_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.repeated_readings(load_source(spark, tables_dir))


def site_rejection_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.site_rejection_rates(validate.with_reasons(load_source(spark, tables_dir)))


def rejections_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.rejections_by_file(validate.with_reasons(load_source(spark, tables_dir)))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.duplicate_deliveries(readings(spark, tables_dir))


def late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    start = incremental_start(mark_value(spark, tables_dir))
    return profiles.late_rows(validate.parsed_time(load_source(spark, tables_dir)), start)


def label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.label_variants(clean_rows(spark, tables_dir))


# ------------------------------------------------------------------ models

def staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged(spark, tables_dir)


def fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact(spark, tables_dir)


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.dim_date(staged(spark, tables_dir))


def dim_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.dim_weather(staged(spark, tables_dir))


def hourly_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.hourly_patterns(fact(spark, tables_dir))


def weather_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = staged(spark, tables_dir)
    return models.weather_impact(models.fact_rows(s), models.dim_weather(s))


def congestion_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.congestion_profile(fact(spark, tables_dir))


def monthly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = staged(spark, tables_dir)
    return models.monthly_volume(models.fact_rows(s), models.dim_date(s))


def holiday_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.holiday_volume(fact(spark, tables_dir))


def weather_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.weather_key_collisions(staged(spark, tables_dir))


def approx_hourly_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.approx_hourly_median(fact(spark, tables_dir))


def approx_distinct_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.approx_distinct_ids(raw(spark, tables_dir))


def fact_delta(spark: SparkSession, tables_dir: str, existing_before=datetime(2018, 1, 1, tzinfo=timezone.utc)) -> DataFrame:
    from roadmart.plans.build import new_since
    all_fact = fact(spark, tables_dir)
    from roadmart.functions import utc_literal
    existing = all_fact.where(F.col("ingested_at") < utc_literal(existing_before))
    return new_since(all_fact, existing)


# ---------------------------------------------------------------- checks

def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_not_null(model_tables(spark, tables_dir))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_unique(model_tables(spark, tables_dir))


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_accepted_values(model_tables(spark, tables_dir))


def check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_relationships(model_tables(spark, tables_dir))


def data_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.data_tests(model_tables(spark, tables_dir))


def mart_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = model_tables(spark, tables_dir)
    f, w = t["fact"], t["dim_weather"]
    return checks.mart_consistency(f, w, models.hourly_patterns(f), models.weather_impact(f, w),
                                   models.congestion_profile(f))


def check_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_summary(read_table(spark, tables_dir, "model_test_results"))


# ----------------------------------------------------------------- reports

def totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.totals(fact(spark, tables_dir))


def hourly_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_curve(fact(spark, tables_dir))


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.table_profile(raw(spark, tables_dir))


def top_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_weather(weather_impact(spark, tables_dir))


def weather_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weather_bars(top_weather(spark, tables_dir))


def recent_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.recent_runs(read_table(spark, tables_dir, "load_runs"))


def quality_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.quality_history(read_table(spark, tables_dir, "check_results"))


def hourly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_report(hourly_patterns(spark, tables_dir))


def weather_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weather_report(weather_impact(spark, tables_dir))


def congestion_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.congestion_report(congestion_profile(spark, tables_dir))


def batch_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.batch_reconciliation(read_table(spark, tables_dir, "load_runs"),
                                        raw(spark, tables_dir))


# ------------------------------------------------------------------- sites

def _observation_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "observation_sites")


def site_hourly_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly mart of each site; readings without a recorded site have a null one."""
    sited = sites.with_site(fact(spark, tables_dir), _observation_sites(spark, tables_dir), "left")
    return models.hourly_patterns(sited, "site_id")


def site_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sites.site_coverage(sites.with_site(raw(spark, tables_dir), _observation_sites(spark, tables_dir)))


def congestion_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sites.congestion_episodes(sites.with_site(raw(spark, tables_dir), _observation_sites(spark, tables_dir)))


def _sited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged readings with a recorded site."""
    return sites.with_site(staged(spark, tables_dir), _observation_sites(spark, tables_dir))


def weather_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sites.weather_effect(_sited(spark, tables_dir))


def volume_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sites.volume_growth(_sited(spark, tables_dir))


def unusual_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sites.unusual_readings(_sited(spark, tables_dir))


def site_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly volumes to expect at every site in the week after the last load."""
    return site_forecast.forecast(_sited(spark, tables_dir), FORECAST_START)


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Past months as they would have been forecast; each month's errors are written beside them."""
    from roadmart.session import new_work_dir
    out = new_work_dir(spark, "backtest")
    site_forecast.backtest(_sited(spark, tables_dir)).write.parquet(f"{out}/readings")
    tested = spark.read.parquet(f"{out}/readings")
    site_forecast.monthly_errors(tested).write.parquet(f"{out}/monthly_errors")
    return tested


# -------------------------------------------------------------------- jobs

def fresh_warehouse(spark: SparkSession, tables_dir: str):
    """A new warehouse below the shared folder, seeded with the stored raw
    table, ledger, check results and marks of ``tables_dir``."""
    from roadmart.session import new_work_dir
    from roadmart.sources.warehouse import Warehouse
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    wh.seed(raw(spark, tables_dir), read_table(spark, tables_dir, "load_runs"),
            read_table(spark, tables_dir, "check_results"),
            read_table(spark, tables_dir, "load_marks"))
    return wh


def load_or_keep(wh, source: DataFrame, params, stop_after: str | None = None):
    """Run a load; a refused or failed load leaves the tables as they were
    (its quarantine aside), which is what the caller then reads."""
    from roadmart.plans.ingest import run_load
    try:
        return run_load(wh, source, params, stop_after)
    except validate.LoadRefused:
        return None


def replay_params(**overrides):
    from roadmart.plans.ingest import LoadParams
    base = dict(batch_id=REPLAY_BATCH_ID, ingested_at=REPLAY_INGESTED_AT,
                started_at=REPLAY_STARTED_AT, finished_at=REPLAY_FINISHED_AT)
    base.update(overrides)
    return LoadParams(**base)


def ingest_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = fresh_warehouse(spark, tables_dir)
    load_or_keep(wh, load_source(spark, tables_dir), replay_params(full_refresh=True))
    return wh.raw()


def ingest_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = fresh_warehouse(spark, tables_dir)
    load_or_keep(wh, load_source(spark, tables_dir), replay_params())
    return wh.raw()


def ingest_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = fresh_warehouse(spark, tables_dir)
    load_or_keep(wh, load_source(spark, tables_dir),
                 replay_params(start=MARCH_2016[0], end=MARCH_2016[1]))
    return wh.raw()


def ingest_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An incremental load stopped right after its raw-table write, then run
    again to completion."""
    wh = fresh_warehouse(spark, tables_dir)
    source = load_source(spark, tables_dir)
    load_or_keep(wh, source, replay_params(), stop_after="raw")
    load_or_keep(wh, source, replay_params())
    return wh.raw()


def ingest_with_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The site table after an incremental load that records sites."""
    from roadmart.plans.site_jobs import load_with_sites
    wh = fresh_warehouse(spark, tables_dir)
    wh.record_sites(_observation_sites(spark, tables_dir))
    try:
        load_with_sites(wh, load_source(spark, tables_dir), replay_params())
    except validate.LoadRefused as refused:
        log.warning("%s The site table stays as it was.", refused)
    return wh.sites()


def withdraw_batch(spark: SparkSession, tables_dir: str, pipeline: str = DEFAULT_PIPELINE) -> DataFrame:
    """The fact after the pipeline's last batch was taken back."""
    from roadmart.plans import build, site_jobs
    wh = fresh_warehouse(spark, tables_dir)
    wh.record_sites(_observation_sites(spark, tables_dir))
    build.write_fact(wh, fact(spark, tables_dir))
    last = wh.marks().where(F.col("pipeline_name") == pipeline).select("last_batch_id").first()
    return site_jobs.withdraw_batch(wh, last and last["last_batch_id"]).fact


def upsert_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The incremental window's accepted rows merged into the raw table."""
    from roadmart.plans.ingest import raw_rows
    wh = fresh_warehouse(spark, tables_dir)
    start = incremental_start(mark_value(spark, tables_dir))
    tagged = validate.tag_batch(load_source(spark, tables_dir), start, None)
    rows = raw_rows(validate.clean_from_tagged(tagged), replay_params())
    months = [r[0] for r in rows.select(F.date_format("observed_at", "yyyy-MM")).distinct().collect()]
    wh.merge_raw(lambda target: merge.upsert(target, rows), months)
    return wh.raw()


def quarantine_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows of the whole load source written under their batch's
    folder and read back."""
    from roadmart.session import new_work_dir
    from roadmart.sources.warehouse import Warehouse
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    tagged = validate.tag_batch(load_source(spark, tables_dir))
    wh.write_quarantine(validate.rejected_from_tagged(tagged), REPLAY_QUARANTINE_BATCH_ID)
    return wh.quarantine(REPLAY_QUARANTINE_BATCH_ID)


def advance_mark(spark: SparkSession, tables_dir: str, pipeline: str = DEFAULT_PIPELINE,
                 since=datetime(2018, 1, 1)) -> DataFrame:
    """The marks after a load whose window starts at ``since``."""
    from roadmart.session import new_work_dir
    from roadmart.sources.warehouse import Warehouse
    tagged = validate.tag_batch(load_source(spark, tables_dir), since, None)
    newest = validate.clean_from_tagged(tagged).agg(F.max("observed_at")).first()[0]
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    marks = read_table(spark, tables_dir, "load_marks")
    wh.put_marks(marks)
    wh.put_marks(merge.advance_mark(wh.marks(), pipeline, newest, REPLAY_BATCH_ID,
                                    REPLAY_INGESTED_AT).where(F.col("pipeline_name") == pipeline))
    return wh.marks()


def load_observability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result record of an incremental load; its five gauges are written
    beside the warehouse as a side output."""
    from roadmart.plans.ingest import result_record, run_load
    wh = fresh_warehouse(spark, tables_dir)
    result = run_load(wh, load_source(spark, tables_dir), replay_params())
    record = result_record(result)
    schema = ("status string, pipeline_name string, batch_id string, run_mode string, "
              "requested_start_at timestamp_ntz, effective_start_at timestamp_ntz, "
              "end_at timestamp_ntz, watermark_before_run timestamp_ntz, started_at timestamp, "
              "finished_at timestamp, source_rows bigint, window_rows bigint, "
              "accepted_rows bigint, rejected_rows bigint, rejection_rate double, "
              "distinct_observations bigint, min_observed_at timestamp_ntz, "
              "max_observed_at timestamp_ntz, warehouse_raw_rows bigint, "
              "warehouse_min_at timestamp_ntz, warehouse_max_at timestamp_ntz")
    out = spark.createDataFrame([record], schema)
    out.write.mode("overwrite").parquet(wh.path("load_results", f"batch_id={REPLAY_BATCH_ID}"))
    reports.load_metrics(out, out).write.mode("overwrite").parquet(
        wh.path("load_metrics", f"batch_id={REPLAY_BATCH_ID}"))
    return spark.read.parquet(wh.path("load_results", f"batch_id={REPLAY_BATCH_ID}"))


def model_full_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every model rebuilt from the stored raw table; returns the new fact."""
    from roadmart.plans.build import refresh_models
    wh = fresh_warehouse(spark, tables_dir)
    return refresh_models(wh, full_rebuild=True).fact


def dashboard_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's run summary; its tables are written as side outputs."""
    from roadmart.plans.dashboard import dashboard_extract as extract
    from roadmart.session import new_work_dir
    from roadmart.sources.warehouse import Warehouse
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    s = staged(spark, tables_dir)
    f = models.fact_rows(s)
    return extract(wh, f, models.weather_impact(f, models.dim_weather(s)))


# ---------------------------------------------------------------- archives

def _archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "archive_files")


def file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    from roadmart.sources import archives
    return archives.file_manifest(_archives(spark, tables_dir))


def changed_files(spark: SparkSession, tables_dir: str, force: bool = False) -> DataFrame:
    from roadmart.sources import archives
    return archives.changed_files(_archives(spark, tables_dir), force)


def archive_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines of every archive; archives that can't be read are written beside
    them, and logged with their number."""
    from roadmart.session import new_work_dir
    from roadmart.sources import archives
    out = new_work_dir(spark, "archive-scan")
    archives.unpack(_archives(spark, tables_dir)).write.parquet(f"{out}/unpacked")
    unpacked = spark.read.parquet(f"{out}/unpacked")
    archives.unpack_errors(unpacked).write.parquet(f"{out}/errors")
    failed = spark.read.parquet(f"{out}/errors").count()
    if failed:
        log.warning("%d archives hold no readable .csv.gz member; see %s/errors", failed, out)
    return archives.archive_rows(unpacked)


def require_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    from roadmart.sources import archives
    return archives.missing_columns(archives.unpack(_archives(spark, tables_dir)))


def row_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    from roadmart.sources import archives
    rows = archives.archive_rows(archives.unpack(_archives(spark, tables_dir)))
    return rows.select("path", "modification_time",
                       F.col("line_number").alias("source_row_number"), "date_time")


def archive_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows of the changed archive versions; the manifest and the versions
    that give no rows are written beside them as side outputs."""
    from roadmart.session import new_work_dir
    from roadmart.sources import archives
    out = new_work_dir(spark, "intake")
    rows, manifest, problems = archives.archive_intake(_archives(spark, tables_dir))
    manifest.write.mode("overwrite").parquet(f"{out}/manifest")
    problems.write.mode("overwrite").parquet(f"{out}/problems")
    rows.write.mode("overwrite").parquet(f"{out}/rows")
    return spark.read.parquet(f"{out}/rows")


def ingest_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table after loading every changed archive version."""
    from roadmart.plans.archive_load import load_archives
    wh = fresh_warehouse(spark, tables_dir)
    load_archives(wh, _archives(spark, tables_dir), REPLAY_STARTED_AT)
    return wh.raw()


# --------------------------------------------------------------- streaming

def _stream_warehouse(spark: SparkSession, tables_dir: str, seed_raw: bool):
    from roadmart.session import new_work_dir
    from roadmart.sources.warehouse import Warehouse
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    if seed_raw:
        wh.replace_raw(raw(spark, tables_dir))
    return wh


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    from roadmart.streaming import ingest_stream
    wh = _stream_warehouse(spark, tables_dir, seed_raw=True)
    ingest_stream.run_stream(stream_table(spark, tables_dir, "road_readings"),
                             lambda b, e: ingest_stream.ingest_batch(wh, b, e),
                             wh.path("_checkpoints", "stream_ingest"))
    return wh.raw()


def stream_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    from roadmart.streaming import ingest_stream
    wh = _stream_warehouse(spark, tables_dir, seed_raw=False)
    ingest_stream.run_stream(
        stream_table(spark, tables_dir, "road_readings"),
        lambda b, e: ingest_stream.quarantine_batch(wh, ingest_stream._validated(b)),
        wh.path("_checkpoints", "stream_quarantine"))
    return ingest_stream.stream_quarantine_rows(wh)


def stream_event_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    from roadmart.streaming import ingest_stream
    wh = _stream_warehouse(spark, tables_dir, seed_raw=False)
    ingest_stream.run_stream(stream_table(spark, tables_dir, "road_readings"),
                             lambda b, e: ingest_stream.mark_batch(wh, b),
                             wh.path("_checkpoints", "stream_event_mark"))
    return ingest_stream.event_mark(wh)


def stream_hourly_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    from roadmart.streaming.hourly_stream import maintain_hourly_mart
    wh = _stream_warehouse(spark, tables_dir, seed_raw=False)
    maintain_hourly_mart(wh, stream_table(spark, tables_dir, "raw_observations"), wh.path("_checkpoints", "stream_hourly"))
    return wh.model("hourly_patterns_stream")


def daily_catchup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table after catching up every landing day since the mark."""
    from roadmart.plans.catchup import catch_up
    wh = fresh_warehouse(spark, tables_dir)
    catch_up(wh, readings(spark, tables_dir))
    return wh.raw()


def volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions of a volume model trained on the earlier
    readings of the stored raw table, with the hour-mean baseline."""
    from roadmart.operators import forecast
    s = staged(spark, tables_dir)
    fact_with_labels = models.fact_rows(s).join(
        s.select("observation_id", "weather_main"), "observation_id")
    return forecast.train(fact_with_labels).holdout


def landing_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, the lag from event time to landing over the load source."""
    return profiles.landing_latency(validate.parsed_time(load_source(spark, tables_dir)))
