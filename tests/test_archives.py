"""Archive unpacking and CSV reading against a plain-Python reading of the
same bytes, on archives built in the test."""

import csv
import gzip
import io
import os
import zipfile
from datetime import datetime, timezone

from pyspark.sql import functions as F

import sqlcheck
from roadmart.plans.archive_load import load_archives
from roadmart.schemas import EMPTY_WINDOW_MESSAGE, GATE_FAILED_MESSAGE, MISSING_TOKENS, SOURCE_COLUMNS
from roadmart.session import new_work_dir
from roadmart.sources import archives
from roadmart.sources.warehouse import Warehouse

# Made-up readings for the test, with quoted commas, quotes, a line break
# inside a field, padding and missing-value tokens.
HEADER = ["date_time", "traffic_volume", "holiday", "temp", "rain_1h", "snow_1h", "clouds_all",
          "weather_main", "weather_description", "station_note"]
ROWS = [
    ["2018-01-01 08:00:00", "4200", "None", "280.0", "0.0", "0.0", "40", "Clouds",
     "scattered clouds", "ok"],
    ["2018-01-01 09:00:00", "3900", "", "280.5", "NA", "0.0", "40", "Rain",
     'light, "fine" rain', "note, with comma"],
    ["2018-01-01 10:00:00", "1", "New Years\nDay", " 281.0", "0.25", "n/a", "90", "\tSnow ",
     "snow", ""],
]


def _csv(header, rows) -> bytes:
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\n")
    w.writerow(header)
    w.writerows(rows)
    return buf.getvalue().encode("utf-8")


def _zip(members) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as zf:
        for name, data in members:
            zf.writestr(name, data)
    return out.getvalue()


def _expected(header, rows):
    out = []
    for i, r in enumerate(rows):
        rec = dict(zip(header, r))
        vals = [rec.get(c) for c in SOURCE_COLUMNS]
        out.append((i, *[None if v is None or v in MISSING_TOKENS else v for v in vals]))
    return out


def _listing(spark, items):
    t = datetime(2018, 6, 3, tzinfo=timezone.utc)
    rows = [(path, t.replace(minute=i), len(content), bytearray(content))
            for i, (path, content) in enumerate(items)]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, "
                                       "content binary")


def test_unpack_and_checks(spark):
    good = _csv(HEADER, ROWS)
    lacking = _csv([h for h in HEADER if h not in ("holiday", "temp")],
                   [[v for h, v in zip(HEADER, r) if h not in ("holiday", "temp")] for r in ROWS])
    listing = _listing(spark, [
        ("a.zip", _zip([("README.txt", b"read me"), ("data/READINGS.CSV.GZ", gzip.compress(good)),
                        ("older/readings.csv.gz", gzip.compress(b"x\n1\n"))])),
        ("b.zip", _zip([("readings.csv", good)])),
        ("c.zip", _zip([("readings.csv.gz", gzip.compress(lacking))])),
    ])
    unpacked = archives.unpack(listing).cache()
    rows = archives.archive_rows(unpacked).where(F.col("path") == "a.zip").orderBy("line_number")
    got = [tuple(r[c] for c in ["line_number", *SOURCE_COLUMNS]) for r in rows.collect()]
    assert got == _expected(HEADER, ROWS)
    assert {r["member"] for r in rows.collect()} == {"data/READINGS.CSV.GZ"}
    errors = archives.unpack_errors(unpacked).collect()
    assert [r["path"] for r in errors] == ["b.zip"] and "b.zip" in errors[0]["message"]
    refused = archives.missing_columns(unpacked).collect()
    assert [(r["path"], r["missing"], r["message"]) for r in refused] == [
        ("c.zip", ["holiday", "temp"], "Missing required columns: holiday, temp")]
    lacking_rows = archives.archive_rows(unpacked).where(F.col("path") == "c.zip").collect()
    assert len(lacking_rows) == 3 and all(r["holiday"] is None for r in lacking_rows)


def test_manifest_and_changes(spark):
    one, two = _zip([("readings.csv.gz", gzip.compress(_csv(HEADER, ROWS)))]), _zip([("x.csv.gz", b"")])
    listing = _listing(spark, [("p.zip", one), ("p.zip", one), ("p.zip", two), ("q.zip", two)])
    changed = {(r["path"], r["modification_time"].minute): r["reason"]
               for r in archives.changed_files(listing).collect()}
    assert changed == {("p.zip", 0): "new", ("p.zip", 2): "changed", ("q.zip", 3): "new"}
    forced = archives.changed_files(listing, force=True).where("reason = 'forced'").count()
    assert forced == 1
    manifest = archives.file_manifest(listing).collect()
    assert all(r["bytes"] == len(one) or r["bytes"] == len(two) for r in manifest)
    intake, manifest2, _ = archives.archive_intake(listing)
    assert intake.count() == len(ROWS)
    assert manifest2.count() == 3


def test_row_numbers_restart_per_version(spark):
    data = _csv(HEADER, ROWS * 40)
    listing = _listing(spark, [("a.zip", _zip([("r.csv.gz", gzip.compress(data))])),
                               ("b.zip", _zip([("r.csv.gz", gzip.compress(data))]))])
    rows = archives.archive_rows(archives.unpack(listing))
    per = rows.groupBy("path").agg(F.min("line_number"), F.max("line_number"), F.count("*")).collect()
    assert sorted(tuple(r)[1:] for r in per) == [(0, 119, 120), (0, 119, 120)]


def test_ragged_lines_keep_their_columns(spark):
    header, (full, *_) = list(SOURCE_COLUMNS), ROWS
    line = ",".join(dict(zip(HEADER, full))[c] for c in header)
    text = "\ufeff" + ",".join(header) + f"\n{line},\n{line}\n\n{line},surplus,more\n2018,1\n"
    listing = _listing(spark, [("a.zip", _zip([("r.csv.gz", gzip.compress(text.encode()))]))])
    rows = archives.archive_rows(archives.unpack(listing)).orderBy("line_number").collect()
    wanted = _expected(HEADER, [full])[0][1:]
    assert [tuple(r[c] for c in SOURCE_COLUMNS) for r in rows[:3]] == [wanted] * 3
    assert [r[header[0]] for r in rows] == [wanted[0]] * 3 + ["2018"] and rows[3][header[2]] is None


def test_each_archive_version_is_a_load_of_its_own(spark):
    """Archives made up for the test: good, corrected, dirty, empty, without a member and lacking columns."""
    def made(*temps, header=HEADER):
        rows = [[f"2018-01-{1 + i // 24:02d} {i % 24:02d}:00:00", "900", "", temp, "0.0", "0.0", "40", "Clouds", "few clouds", ""]
                for i, temp in enumerate(temps)]
        return _zip([("r.csv.gz", gzip.compress(_csv(header, rows)))])
    good, corrected = ["280.0"] * 200 + ["-5"], ["281.5"] + ["280.0"] * 199
    listing = _listing(spark, [
        ("a.zip", made(*good)), ("a.zip", made(*good)), ("a.zip", made(*corrected)), ("b.zip", made("1", "x")),
        ("c.zip", made("x")), ("d.zip", _zip([("r.csv", b"temp")])), ("e.zip", made("1", header=["x", *HEADER[1:]])),
        ("f.zip", _zip([("r.csv.gz", b"not gzip")]))])
    wh = Warehouse(spark, new_work_dir(spark, "archive-test"))
    clock = datetime(2019, 1, 15, tzinfo=timezone.utc)
    report = {(r["path"], r["modification_time"].minute): r for r in load_archives(wh, listing, clock).collect()}
    assert {k: (r["message"] or "loaded").split(":")[0].split(" of ")[0] for k, r in report.items()} == {
        ("a.zip", 0): "loaded", ("a.zip", 2): "loaded", ("b.zip", 3): GATE_FAILED_MESSAGE, ("c.zip", 4): EMPTY_WINDOW_MESSAGE,
        ("d.zip", 5): "No .csv.gz member in archive d.zip", ("e.zip", 6): "Missing required columns",
        ("f.zip", 7): "Cannot read member r.csv.gz"}
    first, second = report["a.zip", 0]["batch_id"], report["a.zip", 2]["batch_id"]
    stored = {r["batch_id"]: r["n"] for r in wh.raw().groupBy("batch_id").agg(F.count("*").alias("n")).collect()}
    assert stored == {first: 1, second: 200}  # the reading that the later version corrects stays
    assert {r["batch_id"]: r["rejected_rows"] for r in wh.runs().collect()} == {first: 1, second: 0}
    assert wh.checks().count() == 6
    assert {r[0] for r in wh.quarantine().select("file_name").distinct().collect()} == {"a.zip", "b.zip"}
    assert wh.marks().first()["last_batch_id"] == second
    before = sqlcheck.normalized(sqlcheck.spark_rows(wh.raw().drop("batch_id", "ingested_at")))
    load_archives(wh, listing, clock)
    assert sqlcheck.normalized(sqlcheck.spark_rows(wh.raw().drop("batch_id", "ingested_at"))) == before
    assert wh.runs().count() == 2
