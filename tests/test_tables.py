"""Stored tables read as streams, and tables that jobs add to."""

import os

from roadmart.plans import catalog
from roadmart.session import new_work_dir
from roadmart.sources.entries import Entries
from roadmart.sources.tables import stream_table


def test_streams_read_tables_of_one_file_or_many(spark, small, scratch):
    raw = catalog.raw(spark, small)
    raw.repartition(3).write.parquet(os.path.join(scratch, "raw_observations.parquet"))
    whole = catalog.stream_hourly_patterns(spark, small).collect()
    assert whole and sorted(whole) == sorted(catalog.stream_hourly_patterns(spark, scratch).collect())
    assert stream_table(spark, small, "raw_observations").isStreaming


def test_the_last_rows_of_a_key_count_and_keys_share_files(spark):
    schema = spark.createDataFrame([], "batch string, n int").schema
    table = Entries(spark, new_work_dir(spark, "entries"), schema, "batch")
    assert table.read().count() == 0
    table.add(spark.range(500).selectExpr("CAST(id AS STRING) batch", "1 n"))
    assert len(table.read().inputFiles()) < 10
    table.add(spark.createDataFrame([("7", 2), ("7", 3), (None, 4)], schema))
    table.add(spark.createDataFrame([(None, 5)], schema))
    rows = table.read()
    assert rows.count() == 502
    assert sorted(r["n"] for r in rows.where("batch = '7' OR batch IS NULL").collect()) == [2, 3, 5]
