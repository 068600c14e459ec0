"""Landed archives: manifest, change detection, unpacking and header checks.

``archive_files`` lists archive versions as binary rows (path, modification
time, length, content).  Digests are computed by Spark in the JVM; only the
unpacking of a ZIP's gzip CSV member runs Python, inside ``mapInPandas``, one
archive at a time, and the member is read as a stream, in chunks of lines.
A gzip stream cannot be split, so each member is read by one task; the work
spreads across archives, not within one.
"""

from __future__ import annotations

import csv
import gzip
import io
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadmart.functions import null_if_missing
from roadmart.schemas import SOURCE_COLUMNS
from roadmart.session import shared_dir

#: Rows of the unpacking pass: data lines, one header check per member, and
#: errors for archives without a usable member.
UNPACKED = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("missing", T.ArrayType(T.StringType())),
    T.StructField("message", T.StringType()),
    *[T.StructField(c, T.StringType()) for c in SOURCE_COLUMNS],
])
_CHUNK_ROWS = 50_000


def file_manifest(archives: DataFrame) -> DataFrame:
    """Each archive version with its byte size and SHA-256 digest."""
    return archives.select(
        "path", "modification_time",
        F.octet_length("content").cast("long").alias("bytes"),
        F.sha2(F.col("content"), 256).alias("sha256"),
    )


def changed_files(archives: DataFrame, force: bool = False) -> DataFrame:
    """Versions that need unpacking: a path's first version ('new') and
    versions whose digest differs from the version before ('changed'); with
    ``force`` every other version too ('forced').  Only digests move in the
    window's shuffle, never archive bytes."""
    manifest = file_manifest(archives).select("path", "modification_time", "sha256")
    by_time = Window.partitionBy("path").orderBy("modification_time")
    prev = F.lag("sha256").over(by_time)
    reason = (F.when(prev.isNull(), F.lit("new"))
              .when(prev != F.col("sha256"), F.lit("changed"))
              .otherwise(F.lit("forced") if force else F.lit(None).cast("string")))
    tagged = manifest.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNotNull())


def _first_member(zf: zipfile.ZipFile) -> str | None:
    for info in zf.infolist():
        if not info.is_dir() and info.filename.lower().endswith(".csv.gz"):
            return info.filename
    return None


def _empty(path, mtime) -> dict:
    row = {c: None for c in UNPACKED.fieldNames()}
    row.update(path=path, modification_time=mtime)
    return row


def _unpack_one(path, mtime, content: bytes) -> Iterator[pd.DataFrame]:
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        member = _first_member(zf)
    except zipfile.BadZipFile:
        member, zf = None, None
    if member is None:
        row = _empty(path, mtime)
        row.update(kind="error", message=f"No .csv.gz member in archive {path}")
        yield pd.DataFrame([row])
        return
    try:
        yield from _read_member(zf, path, mtime, member)
    except (OSError, EOFError, UnicodeDecodeError, zlib.error, csv.Error) as exc:
        row = _empty(path, mtime)
        row.update(kind="error", member=member,
                   message=f"Cannot read member {member} of archive {path}: {exc}")
        yield pd.DataFrame([row])


def _read_member(zf: zipfile.ZipFile, path, mtime, member) -> Iterator[pd.DataFrame]:
    """The header check, then the data lines.  Each value belongs to the header name at its
    place; values beyond the header are dropped, absent ones are null, blank lines don't count."""
    csv.field_size_limit(1 << 30)
    with zf.open(member) as raw, gzip.open(raw) as unzipped:
        lines = filter(None, csv.reader(io.TextIOWrapper(unzipped, encoding="utf-8-sig", newline="")))
        header = next(lines, [])
        yield _header_row(path, mtime, member, header)
        places = {c: header.index(c) for c in SOURCE_COLUMNS if c in header}
        offset = 0
        while chunk := list(islice(lines, _CHUNK_ROWS)):
            out = pd.DataFrame({
                "path": path, "modification_time": mtime, "kind": "row", "member": member,
                "line_number": range(offset, offset + len(chunk)),
                "missing": None, "message": None,
            })
            for c in SOURCE_COLUMNS:
                at = places.get(c)
                out[c] = None if at is None else [line[at] if at < len(line) else None for line in chunk]
            offset += len(chunk)
            yield out[UNPACKED.fieldNames()]


def _header_row(path, mtime, member, header) -> pd.DataFrame:
    missing = sorted(set(SOURCE_COLUMNS) - set(header))
    row = _empty(path, mtime)
    row.update(kind="header", member=member, missing=missing,
               message=("Missing required columns: " + ", ".join(missing)) if missing else None)
    return pd.DataFrame([row])


def _unpack_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, mtime, content in zip(batch["path"], batch["modification_time"],
                                        batch["content"]):
            for out in _unpack_one(path, mtime, content):
                yield out[UNPACKED.fieldNames()]


def unpack(archives: DataFrame) -> DataFrame:
    """One pass over the archives: data rows, header checks and errors."""
    listed = archives.select("path", "modification_time", "content")
    return listed.mapInPandas(_unpack_batches, UNPACKED)


def archive_rows(unpacked: DataFrame) -> DataFrame:
    """Data lines of each member, bound by header name; missing-value tokens
    become null, absent columns are null, extra columns are dropped."""
    return unpacked.where(F.col("kind") == "row").select(
        "path", "modification_time", "member", "line_number",
        *[null_if_missing(F.col(c)).alias(c) for c in SOURCE_COLUMNS])


def missing_columns(unpacked: DataFrame) -> DataFrame:
    """Members whose header lacks required columns, with the refusal message."""
    return unpacked.where((F.col("kind") == "header") & (F.size("missing") > 0)).select(
        "path", "modification_time", "missing", "message")


def unpack_errors(unpacked: DataFrame) -> DataFrame:
    """Archives without a gzip CSV member, or with one that can't be read."""
    return unpacked.where(F.col("kind") == "error").select("path", "modification_time", "message")


def archive_intake(archives: DataFrame, force: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Stage the rows of changed archive versions as loader input.

    Returns ``(rows, manifest, problems)``: the staged rows (path, modification time,
    digest, zero-based source row number and the nine source texts), a manifest row per
    kept version, and the versions that give no rows, each with a message: those without
    a readable gzip CSV member and those lacking required columns.  Every archive is
    unpacked once, into ``spark.checkpoint.dir``.
    """
    shared_dir(archives.sparkSession)
    kept = changed_files(archives, force)
    version = ["path", "modification_time"]
    chosen = archives.join(kept.select(*version), version, "left_semi")
    unpacked = unpack(chosen).checkpoint()
    problems = unpack_errors(unpacked).unionByName(missing_columns(unpacked).drop("missing"))
    rows = (archive_rows(unpacked).join(problems, version, "left_anti").join(kept.select(*version, "sha256"), version)
            .select(*version, "sha256", F.col("line_number").alias("source_row_number"), *SOURCE_COLUMNS))
    return rows, file_manifest(chosen), problems
