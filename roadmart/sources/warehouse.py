"""Warehouse storage on Parquet: the raw table, control tables, quarantine,
the fact, dimensions and marts, under one root folder.

Layout and why:

* The raw table and the fact are kept by event month.  Rows are gathered by month before they
  are written, and a large month is split between tasks, so the number of files follows the
  size of the data.  An observation's id covers its event time, so a row never changes month,
  and a merge reads and rewrites only the months its updates touch.
* A merge writes new month folders beside the old ones.  A version file, written last,
  says which folder holds each month (see :mod:`roadmart.sources.versions`), so a job that
  stops half-way changes nothing.  Comparing two versions tells which months changed.
* The fact, the dimensions and the marts share one series of versions: readers see those of
  one build together.
* ``load_runs``, ``check_results`` and ``load_marks`` are tables that loads add to (see
  :mod:`roadmart.sources.entries`): writing one batch or one pipeline replaces exactly its own
  rows, so every control write is safe to repeat, and no batch needs a folder of its own.
* The site of each reading is a table that loads add to: each writes only what is new, with the
  load's number, and the latest entry of a reading counts.
* ``quarantine`` is partitioned by ``batch_id``; reloading a batch replaces
  its own folder and leaves the others alone.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadmart.schemas import CHECKS, MARKS, RAW, RUNS
from roadmart.sources.entries import Entries
from roadmart.sources.versions import Versions

MONTH = "event_month"

QUARANTINE = T.StructType([
    T.StructField("holiday", T.StringType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("rain_1h", T.DoubleType()),
    T.StructField("snow_1h", T.DoubleType()),
    T.StructField("clouds_all", T.DoubleType()),
    T.StructField("weather_main", T.StringType()),
    T.StructField("weather_description", T.StringType()),
    T.StructField("date_time", T.StringType()),
    T.StructField("traffic_volume", T.DoubleType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("source_row_number", T.LongType()),
    T.StructField("observed_at", T.TimestampNTZType()),
    T.StructField("rejection_reason", T.StringType()),
    T.StructField("batch_id", T.StringType()),
])


def _local(path: str) -> str | None:
    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return parsed.path if parsed.scheme else path
    return None


class Warehouse:
    """Tables of one warehouse below ``root`` (a folder all executors reach)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw_versions = Versions(spark, self.path("raw", "versions"))
        self.model_versions = Versions(spark, self.path("models", "versions"))
        self.site_versions = Versions(spark, self.path("sites", "versions"))
        self._runs = Entries(spark, self.path("load_runs"), RUNS, "batch_id")
        self._checks = Entries(spark, self.path("check_results"), CHECKS, "batch_id")
        self._marks = Entries(spark, self.path("load_marks"), MARKS, "pipeline_name")

    # ------------------------------------------------------------ paths

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _exists(self, path: str) -> bool:
        local = _local(path)
        if local is not None:
            return os.path.exists(local)
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    # ------------------------------------------------------------ reads

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        path = self.path(name)
        if not self._exists(path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def read_months(self, folders: dict[str, str], schema: T.StructType,
                    months: Iterable[str] | None = None) -> DataFrame:
        """Rows of a table whose months lie in these folders, or of the given ``months`` only."""
        wanted = folders if months is None else [m for m in months if m in folders]
        paths = [self.path(folders[m], f"{MONTH}={m}") for m in sorted(wanted)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def raw(self) -> DataFrame:
        return self.raw_months(None)

    def raw_months(self, months: Iterable[str] | None) -> DataFrame:
        """Raw rows of the given event months only."""
        return self.read_months(self.raw_versions.latest()[1], RAW, months)

    def sites(self) -> DataFrame:
        """The sensor site recorded for each reading."""
        paths = [self.path(folder) for folder in self.site_versions.latest()[1].get("folders", [])]
        if not paths:
            return self.spark.createDataFrame([], "observation_id string, site_id bigint")
        entries = self.spark.read.parquet(*paths)
        return entries.groupBy("observation_id").agg(F.max_by("site_id", "entry").alias("site_id"))

    def runs(self) -> DataFrame:
        return self._runs.read()

    def checks(self) -> DataFrame:
        return self._checks.read()

    def marks(self) -> DataFrame:
        return self._marks.read()

    def quarantine(self, batch_id: str | None = None) -> DataFrame:
        df = self._read("quarantine", QUARANTINE)
        df = df.select(*QUARANTINE.fieldNames())
        return df if batch_id is None else df.where(F.col("batch_id") == batch_id)

    def model(self, name: str) -> DataFrame | None:
        """A dimension, mart or report as last published."""
        folder = self.model_versions.latest()[1].get("tables", {}).get(name)
        return self.spark.read.parquet(self.path(folder)) if folder else None

    # ----------------------------------------------------------- writes

    def write_months(self, rows: DataFrame, table: str) -> dict[str, str]:
        """Write rows to a new folder of ``table``; returns the folder of each month written."""
        folder = f"{table}/data/{uuid.uuid4().hex}"
        (rows.withColumn(MONTH, F.date_format("observed_at", "yyyy-MM")).hint("rebalance", MONTH)
         .write.partitionBy(MONTH).parquet(self.path(folder)))
        names = self.raw_versions.names(self.path(folder))
        return {name.partition("=")[2]: folder for name in names if name.startswith(f"{MONTH}=")}

    def replace_raw(self, rows: DataFrame) -> None:
        """Replace the whole raw table (full refresh)."""
        version, _ = self.raw_versions.latest()
        self.raw_versions.publish(version, self.write_months(rows.select(*RAW.fieldNames()), "raw"))

    def merge_raw(self, merged_months: Callable[[DataFrame], DataFrame], months: list[str]) -> None:
        """Publish a merge of the raw table restricted to ``months``.

        ``merged_months(target)`` returns the merged rows of those months
        given their current rows.  It always starts from the months as they
        are now, so a rerun after a stop keeps what other loads wrote in
        between.
        """
        version, folders = self.raw_versions.latest()
        merged = merged_months(self.read_months(folders, RAW, months)).select(*RAW.fieldNames())
        others = {month: folder for month, folder in folders.items() if month not in months}
        self.raw_versions.publish(version, others | self.write_months(merged, "raw"))

    def _publish_sites(self, rows: DataFrame, others: list[str], version: int) -> None:
        folder = f"sites/data/{uuid.uuid4().hex}"
        rows.select("observation_id", "site_id", F.lit(version + 1).alias("entry")).write.parquet(self.path(folder))
        self.site_versions.publish(version, {"folders": [*others, folder]})

    def record_sites(self, rows: DataFrame) -> None:
        """Add or change the sites of these readings (unique observation_id, site_id); others keep theirs."""
        version, state = self.site_versions.latest()
        fresh = rows.join(self.sites(), ["observation_id", "site_id"], "left_anti") if version else rows
        self._publish_sites(fresh, state.get("folders", []), version)

    def forget_sites(self, ids: DataFrame) -> None:
        """Remove the entries of these readings (observation_id), and write the rest as one folder."""
        version, _ = self.site_versions.latest()
        self._publish_sites(self.sites().join(ids, "observation_id", "left_anti"), [], version)

    def changed_months(self, folders: dict[str, str], since: int | None) -> dict[str, str]:
        """Those of the raw table's month ``folders`` written after version ``since``; None stands for all."""
        before = self.raw_versions.read(since) if since else {}
        return {month: folder for month, folder in folders.items() if before.get(month) != folder}

    def write_quarantine(self, rejected: DataFrame, batch_id: str | None) -> None:
        """Replace the quarantine of ``batch_id`` (or of every batch id the
        rows carry, when None)."""
        if batch_id is not None:
            # The batch's own folder is replaced whole, also by no rows at all.
            (rejected.select(*[c for c in QUARANTINE.fieldNames() if c != "batch_id"])
             .write.mode("overwrite").option("partitionOverwriteMode", "static")
             .parquet(self.path("quarantine", f"batch_id={batch_id}")))
            return
        (rejected.select(*QUARANTINE.fieldNames()).hint("rebalance", "batch_id").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.path("quarantine")))

    def insert_run(self, row: DataFrame, batch_id: str) -> bool:
        """Add the batch's ledger row unless the batch is already recorded."""
        if not self.runs().where(F.col("batch_id") == batch_id).isEmpty():
            return False
        self._runs.add(row)
        return True

    def insert_runs(self, rows: DataFrame) -> None:
        """Add ledger rows whose batch is not recorded yet (first write wins)."""
        fresh = rows.join(self.runs().select("batch_id"), "batch_id", "left_anti")
        self._runs.add(fresh)

    def upsert_checks(self, rows: DataFrame) -> None:
        """Replace the check rows of the batches present in ``rows``."""
        self._checks.add(rows)

    def put_marks(self, rows: DataFrame) -> None:
        """Replace the mark rows of the pipelines present in ``rows``."""
        self._marks.add(rows)

    def write_model(self, df: DataFrame, name: str) -> str:
        """Write a model to a new folder, which counts once it is published."""
        folder = f"models/data/{name}-{uuid.uuid4().hex}"
        df.write.parquet(self.path(folder))
        return folder

    def publish_models(self, tables: dict[str, str], **state) -> None:
        """Make these tables' folders, and what else ``state`` holds, current in one step."""
        version, now = self.model_versions.latest()
        self.model_versions.publish(version, now | state | {"tables": now.get("tables", {}) | tables})

    def replace_model(self, df: DataFrame, name: str) -> DataFrame:
        """Rebuild a model table whole and return it read back."""
        folder = self.write_model(df, name)
        self.publish_models({name: folder})
        return self.spark.read.parquet(self.path(folder))

    # ------------------------------------------------------------ seed

    def seed(self, raw: DataFrame, runs: DataFrame, checks: DataFrame, marks: DataFrame) -> None:
        """Initialise the stored tables from existing copies."""
        self.replace_raw(raw.select(*RAW.fieldNames()))
        self._runs.add(runs)
        self._checks.add(checks)
        self._marks.add(marks)
