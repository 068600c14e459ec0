"""Tables that jobs add to, such as the ledger: of each key, the rows written last count.

Each write is one folder of its own with the write's number, however many keys it holds, and
counts once a version names it.  A write that is repeated replaces its own rows.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadmart.sources.versions import Versions

ENTRY = "_entry"


class Entries:
    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, *keys: str):
        self.spark, self.folder, self.schema, self.keys = spark, folder, schema, keys
        self.versions = Versions(spark, f"{folder}/versions")

    def add(self, rows: DataFrame) -> None:
        """Write these rows in place of all earlier ones with their keys."""
        version, state = self.versions.latest()
        name = uuid.uuid4().hex
        (rows.select(*self.schema.fieldNames(), F.lit(version + 1).alias(ENTRY)).hint("rebalance")
         .write.parquet(f"{self.folder}/data/{name}"))
        self.versions.publish(version, {"folders": [*state.get("folders", []), name]})

    def read(self) -> DataFrame:
        folders = self.versions.latest()[1].get("folders", [])
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        written = (self.spark.read.schema(T.StructType([*self.schema, T.StructField(ENTRY, T.IntegerType())]))
                   .parquet(*[f"{self.folder}/data/{name}" for name in folders]))
        if len(folders) > 1:
            last = written.groupBy(*[F.col(k).alias(f"_{k}") for k in self.keys]).agg(F.max(ENTRY).alias("_last"))
            same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in self.keys] + [F.col(ENTRY) == F.col("_last")]
            written = written.join(last, reduce(lambda a, b: a & b, same), "left_semi")
        return written.select(*self.schema.fieldNames())
