"""Versions of a table: numbered small files that say which folders make it up.

Parquet folders have no transactions.  Data files are therefore never replaced in place:
each write goes to a folder of its own, and one small JSON file with the next number makes
it count.  A reader takes the highest number.  A job that stops before that file is there
leaves the table as it was; one that finds its number taken lost a race and must run again.
Folders of older versions stay until an administrator removes them (``Versions.unused``).
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class VersionTaken(RuntimeError):
    """Another job published a version since this one read the table."""


class Versions:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _at(self, path: str):
        """The Hadoop file system of ``path``, and the path for it."""
        sc = self.spark.sparkContext
        at = sc._jvm.org.apache.hadoop.fs.Path(path)
        return at.getFileSystem(sc._jsc.hadoopConfiguration()), at

    def names(self, path: str) -> list[str]:
        """Names of the files and folders in ``path``; none where it is missing."""
        fs, at = self._at(path)
        return [f.getPath().getName() for f in fs.listStatus(at)] if fs.exists(at) else []

    def _numbers(self) -> list[int]:
        return sorted(int(n[:-5]) for n in self.names(self.folder) if n.endswith(".json") and n[:-5].isdigit())

    def read(self, number: int) -> dict:
        fs, at = self._at(f"{self.folder}/{number:010d}.json")
        stream = fs.open(at)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def latest(self) -> tuple[int, dict]:
        """The current version's number and content; 0 and nothing before the first."""
        numbers = self._numbers()
        return (numbers[-1], self.read(numbers[-1])) if numbers else (0, {})

    def publish(self, after: int, state: dict) -> int:
        """Make ``state`` the version that follows ``after``."""
        number = after + 1
        fs, target = self._at(f"{self.folder}/{number:010d}.json")
        _, draft = self._at(f"{self.folder}/.{uuid.uuid4().hex}")
        stream = fs.create(draft)
        stream.write(bytearray(json.dumps(state, sort_keys=True), "utf-8"))
        stream.close()
        if fs.exists(target) or not fs.rename(draft, target):
            raise VersionTaken(f"Version {number} of {self.folder} exists already; run the job again")
        return number

    def unused(self, table_folder: str, keep: int = 1) -> list[str]:
        """Data folders below ``table_folder`` that none of the newest ``keep`` versions names.

        A job that is still running may be writing one of them."""
        used = json.dumps([self.read(n) for n in self._numbers()[-keep:]])
        return [name for name in self.names(table_folder) if name not in used]
