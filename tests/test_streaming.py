"""Streams over landed files: the result must not depend on how files are
grouped into micro-batches, or on a stop and restart in between."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq

import sqlcheck
from roadmart.plans import catalog
from roadmart.schemas import RAW
from roadmart.session import new_work_dir
from roadmart.sources.warehouse import Warehouse
from roadmart.streaming import hourly_stream


def _split_landing(tables_dir, out_dir, parts=4):
    """Write the landing as several files, each delivery whole in one file."""
    table = pq.read_table(os.path.join(tables_dir, "road_readings.parquet"))
    days = pc.cast(pc.floor_temporal(table["landed_at"], unit="day"), "int64")
    names = []
    for k in range(parts):
        day_number = pc.divide(days, 86_400_000_000)
        part = table.filter(pc.equal(pc.subtract(day_number,
                                                 pc.multiply(pc.divide(day_number, parts), parts)), k))
        name = os.path.join(out_dir, f"part-{k}.parquet")
        pq.write_table(part, name)
        names.append(name)
    return names


def test_hourly_mart_stream_equals_batch(spark, small, scratch):
    table = pq.read_table(os.path.join(small, "raw_observations.parquet"))
    bounds = [k * table.num_rows // 3 for k in range(4)]
    for k in range(3):
        pq.write_table(table.slice(bounds[k], bounds[k + 1] - bounds[k]),
                       os.path.join(scratch, f"raw-{k}.parquet"))
    wh = Warehouse(spark, new_work_dir(spark, "stream-test"))
    stream = (spark.readStream.schema(RAW).option("maxFilesPerTrigger", 1)
              .parquet(scratch))
    hourly_stream.maintain_hourly_mart(wh, stream, wh.path("_ckpt"))
    got = wh.model("hourly_patterns_stream")
    want = catalog.hourly_patterns(spark, small)
    assert sqlcheck.normalized(sqlcheck.spark_rows(got)) == sqlcheck.normalized(
        sqlcheck.spark_rows(want.select(*got.columns)))
