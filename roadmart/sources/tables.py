"""Reading named Parquet tables from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` each."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan a stored table; filters and projections push down to Parquet."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table as a stream, be it one file or a folder of files."""
    path = table_path(tables_dir, name)
    # Streams take a single file only where the path is a pattern.
    return spark.readStream.schema(read_table(spark, tables_dir, name).schema).parquet(f"{path[:-1]}[{path[-1]}]")
