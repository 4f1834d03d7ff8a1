"""Stored tables that jobs replace as a whole, safely even while they are being read."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata.session import PLAIN_LISTS, settings


class StoredTable:
    """A Parquet table whose new content appears at once.

    Two folders take turns: ``replace`` writes to the one that isn't current
    and then adds a small commit file that names it. A job may therefore read
    the table while it computes the next content, and a job that stops half-way
    leaves the last content in place. The commit also keeps the caller's notes
    (say, which inputs are in the table), so data and notes never disagree.
    Readers should finish before the table is replaced twice. Only one job at a
    time may replace a table; a second one fails and changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _file_system(self):
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.path}/_commits")
        return folder.getFileSystem(conf), folder, jvm

    def _numbers(self) -> list[int]:
        fs, folder, _ = self._file_system()
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(int(n[:-5]) for n in names if n.endswith(".json"))

    def _commit(self, number: int) -> dict:
        fs, folder, jvm = self._file_system()
        stream = fs.open(jvm.org.apache.hadoop.fs.Path(folder, f"{number:09d}.json"))
        try:
            return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def exists(self) -> bool:
        return bool(self._numbers())

    def notes(self) -> dict:
        """The notes stored with the current content; empty before the first ``replace``."""
        numbers = self._numbers()
        return self._commit(numbers[-1])["notes"] if numbers else {}

    def read(self) -> DataFrame | None:
        """The current content, or None before the first ``replace``."""
        numbers = self._numbers()
        if not numbers:
            return None
        commit = self._commit(numbers[-1])
        return self.spark.read.schema(StructType.fromJson(commit["schema"])).parquet(f"{self.path}/{commit['folder']}")

    def replace(self, rows: DataFrame, notes: dict | None = None) -> DataFrame:
        """Make ``rows``, which may be computed from the table itself, its new content."""
        numbers = self._numbers()
        folder = "b" if numbers and self._commit(numbers[-1])["folder"] == "a" else "a"
        with settings(self.spark, PLAIN_LISTS):
            rows.write.mode("overwrite").parquet(f"{self.path}/{folder}")
        fs, commits, jvm = self._file_system()
        number = numbers[-1] + 1 if numbers else 0
        draft = jvm.org.apache.hadoop.fs.Path(commits, f"{number:09d}.draft")
        out = fs.create(draft, True)
        out.write(bytearray(json.dumps({"folder": folder, "schema": rows.schema.jsonValue(), "notes": notes or {}}).encode()))
        out.close()
        final = jvm.org.apache.hadoop.fs.Path(commits, f"{number:09d}.json")
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"{self.path} was replaced by another job in the meantime")
        return self.read()

    def add_column(self, name: str, value: Column) -> DataFrame:
        """Add (or renew) a column for every row; the notes stay."""
        return self.replace(self.read().withColumn(name, value), self.notes())

    def insert(self, rows: DataFrame) -> DataFrame:
        """Add rows, bound by column name. Columns that only one side has read NULL on the other."""
        held = self.read()
        return self.replace(rows if held is None else held.unionByName(rows, allowMissingColumns=True), self.notes())
