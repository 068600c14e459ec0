"""Landed archives loaded into the warehouse, each changed version as a load of its own.

All versions are unpacked, validated and judged together, grouped by version, and merged
in one pass; the outcome is that of loading them one after the other.  Writes follow the
order of a single load and are keyed in the same way, with a batch id made from path and
modification time, so a stopped run is finished by running it again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadmart.functions import utc_literal
from roadmart.operators import merge, validate
from roadmart.plans.ingest import ledger_row
from roadmart.schemas import ARCHIVE_PIPELINE, EMPTY_WINDOW_MESSAGE, GATE_FAILED_MESSAGE, RAW_COLUMNS
from roadmart.sources.archives import archive_intake
from roadmart.sources.warehouse import Warehouse

VERSION = ("path", "modification_time")


def _numbered(wh: Warehouse, manifest: DataFrame, clock: datetime) -> DataFrame:
    """Per archive version its batch id and load time: in order, and later than all stored rows."""
    newest = wh.raw().agg(F.max("ingested_at")).first()[0]
    order = F.row_number().over(Window.orderBy("modification_time", "path"))  # one small row per archive
    text = F.concat_ws("|", "path", F.date_format("modification_time", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    start = F.greatest(utc_literal(clock), F.lit(newest).cast("timestamp"))
    return manifest.withColumn("batch_id", F.md5(text)).withColumn(
        "ingested_at", F.timestamp_micros(F.unix_micros(start) + order))


def load_archives(wh: Warehouse, archives: DataFrame, clock: datetime, pipeline: str = ARCHIVE_PIPELINE) -> DataFrame:
    """Load each changed version of ``archives`` (path, modification_time, length, content).

    Returns one row per changed version: path, modification_time, bytes, sha256, batch_id,
    ingested_at and message, which is null for a load that succeeded and otherwise says why
    it wrote nothing to the raw table.  The same rows are kept as the model
    ``archive_loads``.  Where several versions hold the same reading, the latest stays.
    """
    rows, manifest, problems = archive_intake(archives)
    loads = _numbered(wh, manifest, clock).checkpoint()
    source = rows.drop("sha256").join(loads.select(*VERSION, "batch_id", "ingested_at"), [*VERSION]).select(
        "*", F.col("path").alias("file_name"), F.col("source_row_number").alias("line_number"),
        F.lit(None).cast("long").alias("site_id"), F.col("modification_time").alias("landed_at"))
    tagged = validate.tag_batch(source.drop("source_row_number", *VERSION)).checkpoint()

    summaries = validate.batch_summary(tagged, "batch_id").checkpoint()
    gates = validate.quality_gate(summaries, F.col("batch_id")).checkpoint()
    filled = summaries.where("accepted_rows > 0").select("batch_id")
    failed = gates.where(~F.col("passed")).select("batch_id").distinct()
    loaded = filled.join(failed, "batch_id", "left_anti")

    rejected = tagged.where(F.col("rejection_reason").isNotNull()).join(filled, "batch_id", "left_semi")
    wh.write_quarantine(rejected, None)

    latest = Window.partitionBy("observation_id").orderBy(F.desc("ingested_at"))
    accepted = (tagged.where(F.col("rejection_reason").isNull()).join(loaded, "batch_id", "left_semi")
                .withColumn("_pick", F.row_number().over(latest)).where("_pick = 1"))
    updates = validate.clean_from_tagged(accepted, "batch_id", "ingested_at").select(*RAW_COLUMNS).checkpoint()
    months = [r[0] for r in updates.select(F.date_format("observed_at", "yyyy-MM")).distinct().collect()]
    if months:
        wh.merge_raw(lambda target: merge.upsert(target, updates), months)
        wh.upsert_checks(gates.join(loaded, "batch_id", "left_semi"))
        wh.insert_runs(ledger_row(summaries.join(loaded, "batch_id", "left_semi"), F.col("batch_id"), pipeline, False,
                                  clock, clock, None, None))

    verdicts = (loads.join(problems, [*VERSION], "left").join(filled.withColumn("filled", F.lit(True)), "batch_id", "left")
                .join(failed.withColumn("failed", F.lit(True)), "batch_id", "left"))
    message = F.coalesce("message", F.when(F.col("filled").isNull(), EMPTY_WINDOW_MESSAGE)
                         .when(F.col("failed"), GATE_FAILED_MESSAGE))
    report = wh.replace_model(verdicts.select(*loads.columns, message.alias("message")), "archive_loads")
    last = (summaries.join(report.where("message IS NULL"), "batch_id")
            .agg(F.max("max_observed_at").alias("newest"), F.max_by("batch_id", "ingested_at").alias("batch_id"),
                 F.max("ingested_at").alias("at")).first())
    if last["batch_id"] is not None:
        wh.put_marks(merge.advance_mark(wh.marks(), pipeline, last["newest"], last["batch_id"], last["at"])
                     .where(F.col("pipeline_name") == pipeline))
    return report
