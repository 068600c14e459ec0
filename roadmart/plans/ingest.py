"""The ingest job: validate, quarantine, gate, merge, ledger, checks, mark.

One load reads the landed source, cuts its processing window, validates
every row, writes the rejected rows to the batch's quarantine folder, gates
the batch, and only then writes: the raw table (replaced on a full refresh,
merged by id otherwise), the ledger row (first write wins), the three check
rows (replaced per batch) and, last, the high-water mark.  Each write is
safe to repeat, so a stopped load is finished by running it again.

Only one-row summaries reach the driver: the mark, the batch summary, the
gate verdicts and the list of event months the batch touches.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.functions import ntz_literal, utc_literal
from roadmart.operators import merge, reports, validate
from roadmart.schemas import (
    DEFAULT_LOOKBACK_HOURS, DEFAULT_PIPELINE, EMPTY_WINDOW_MESSAGE, GATE_FAILED_MESSAGE,
    RAW_COLUMNS, RUNS_COLUMNS,
)
from roadmart.sources.warehouse import Warehouse


def ledger_row(summary: DataFrame, batch_id: str | Column, pipeline: str, full_refresh: bool,
               started_at: datetime, finished_at: datetime,
               start: datetime | None, end: datetime | None) -> DataFrame:
    """The run ledger row of each load summarised: mode, clocks, counts, rate and the
    effective window bounds (null when open)."""
    none_ntz = F.lit(None).cast("timestamp_ntz")
    row = summary.select(
        F.lit(batch_id).alias("batch_id"),
        F.lit(pipeline).alias("pipeline_name"),
        F.lit("full_refresh" if full_refresh else "incremental").alias("run_mode"),
        utc_literal(started_at).alias("started_at"),
        utc_literal(finished_at).alias("finished_at"),
        "source_rows", "window_rows", "accepted_rows", "rejected_rows",
        F.col("rejection_rate").cast("decimal(10,6)").alias("rejection_rate"),
        (ntz_literal(start) if start is not None else none_ntz).alias("start_at"),
        (ntz_literal(end) if end is not None else none_ntz).alias("end_at"),
        F.lit("success").alias("status"),
    )
    return row.select(*RUNS_COLUMNS)


@dataclass(frozen=True)
class LoadParams:
    """Parameters of one load.  Clocks and the batch id are passed in, so a
    rerun of the same load writes the same rows."""

    batch_id: str
    ingested_at: datetime
    started_at: datetime
    finished_at: datetime
    pipeline: str = DEFAULT_PIPELINE
    start: datetime | None = None
    end: datetime | None = None
    full_refresh: bool = False
    lookback_hours: int = DEFAULT_LOOKBACK_HOURS
    include_file_in_id: bool = True
    record_sites: bool = False


@dataclass
class LoadResult:
    """What a load reports: parameters, the mark before the run, the
    effective window, the batch summary and the stored table's profile."""

    params: LoadParams
    watermark_before: datetime | None
    effective_start: datetime | None
    effective_end: datetime | None
    summary: dict
    profile: dict
    checks: list


#: The steps of a load, in the order they write.  Sites are only written where the parameters say so.
STEPS = ("quarantine", "raw", "sites", "checks", "ledger", "mark")


def stored_mark(wh: Warehouse, pipeline: str):
    row = merge.current_mark(wh.marks(), pipeline).first()
    return row["last_event_at"] if row else None


def effective_bounds(params: LoadParams, mark):
    """An explicit start wins; else the mark minus the lookback, except that
    a full refresh ignores the mark.  The end is taken as given."""
    start = params.start
    if start is None and not params.full_refresh and mark is not None:
        start = mark - timedelta(hours=params.lookback_hours)
    return start, params.end


def raw_rows(clean: DataFrame, params: LoadParams) -> DataFrame:
    """Accepted rows in the raw table's shape, stamped with the batch."""
    return clean.select(
        "observation_id", "observed_at", "holiday", "temp_kelvin", "rain_1h", "snow_1h",
        "clouds_all", "weather_main", "weather_description", "traffic_volume",
        "source_row_number", F.lit(params.batch_id).alias("batch_id"),
        utc_literal(params.ingested_at).alias("ingested_at"),
    ).select(*RAW_COLUMNS)


def run_load(wh: Warehouse, source: DataFrame, params: LoadParams,
             stop_after: str | None = None) -> LoadResult:
    """Run one load of ``source`` (the loader's view of the landing) into
    the warehouse ``wh``.

    Raises :class:`validate.LoadRefused` when the window holds no accepted
    rows (nothing is written) or a gate check fails (only the quarantine is
    written), and :class:`validate.MissingColumnsError` when the source lacks
    required columns.  ``stop_after`` ends the run after the named write step, as
    an interrupted run would; rerunning without it finishes the load.
    """
    spark = wh.spark
    validate.require_columns(source)
    mark = stored_mark(wh, params.pipeline)
    start, end = effective_bounds(params, mark)
    recorded = (wh.runs().where(F.col("batch_id") == params.batch_id)
                .select("start_at", "end_at", "run_mode").first())
    mode = "full_refresh" if params.full_refresh else "incremental"
    if recorded is not None and recorded["run_mode"] == mode and params.start is None and params.end is None:
        # A rerun of a recorded batch without bounds of its own processes the
        # window it recorded, so replaying a finished load rewrites the same rows.
        start, end = recorded["start_at"], recorded["end_at"]
    tagged = validate.tag_batch(source, start, end, params.include_file_in_id)
    tagged = tagged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        summary_df = validate.batch_summary(tagged)
        summary = summary_df.first().asDict()
        if summary["window_rows"] == 0 or summary["accepted_rows"] == 0:
            raise validate.LoadRefused(EMPTY_WINDOW_MESSAGE, [summary])

        wh.write_quarantine(validate.rejected_from_tagged(tagged), params.batch_id)
        if stop_after == "quarantine":
            return _partial(params, mark, start, end, summary)

        gate_df = validate.quality_gate(spark.createDataFrame([summary], summary_df.schema),
                                        params.batch_id)
        gate = [r.asDict() for r in gate_df.collect()]
        if not all(r["passed"] for r in gate):
            raise validate.LoadRefused(GATE_FAILED_MESSAGE, gate)

        rows = raw_rows(validate.clean_from_tagged(tagged), params)
        if params.full_refresh:
            wh.replace_raw(rows)
        else:
            months = [r[0] for r in rows.select(F.date_format("observed_at", "yyyy-MM"))
                      .distinct().collect()]
            wh.merge_raw(lambda target: merge.upsert(target, rows), months)
        if stop_after == "raw":
            return _partial(params, mark, start, end, summary)

        if params.record_sites:
            wh.record_sites(validate.clean_from_tagged(tagged, "site_id").select("observation_id", "site_id"))
        if stop_after == "sites":
            return _partial(params, mark, start, end, summary)

        wh.upsert_checks(gate_df)
        if stop_after == "checks":
            return _partial(params, mark, start, end, summary)

        ledger = ledger_row(spark.createDataFrame([summary], summary_df.schema), params.batch_id,
                            params.pipeline, params.full_refresh, params.started_at,
                            params.finished_at, start, end)
        wh.insert_run(ledger, params.batch_id)
        if stop_after == "ledger":
            return _partial(params, mark, start, end, summary)

        wh.put_marks(merge.advance_mark(wh.marks(), params.pipeline, summary["max_observed_at"],
                                        params.batch_id, params.ingested_at)
                     .where(F.col("pipeline_name") == params.pipeline))
        profile = reports.table_profile(wh.raw()).first().asDict()
        return LoadResult(params, mark, start, end, summary, profile, gate)
    finally:
        tagged.unpersist()


def _partial(params, mark, start, end, summary) -> LoadResult:
    return LoadResult(params, mark, start, end, summary, {}, [])


def result_record(result: LoadResult) -> dict:
    """The load's published result: run parameters, batch summary, profile."""
    p = result.params
    record = {
        "status": "success",
        "pipeline_name": p.pipeline,
        "batch_id": p.batch_id,
        "run_mode": "full_refresh" if p.full_refresh else "incremental",
        "requested_start_at": p.start,
        "effective_start_at": result.effective_start,
        "end_at": result.effective_end,
        "watermark_before_run": result.watermark_before,
        "started_at": p.started_at,
        "finished_at": p.finished_at,
    }
    record.update(result.summary)
    record.update(result.profile)
    return record
