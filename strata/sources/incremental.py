"""Keeping copies of database tables current, one extract or one day's changes at a time."""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.merge import upsert
from strata.sources.database import SourceTable, extract_time_ranges
from strata.sources.stored import StoredTable

EXTRACT_COLUMNS = ["_extracted_at", "_source_system", "_source_table"]


def with_columns_of(rows: DataFrame, other: DataFrame) -> DataFrame:
    """``rows`` with the columns that only ``other`` has added at the end, as NULL."""
    missing = [f for f in other.schema.fields if f.name not in rows.columns]
    return rows.withColumns({f.name: F.lit(None).cast(f.dataType) for f in missing}) if missing else rows


class DatabaseCopy:
    """The extracts of one source table (``bronze``) and its current rows (``current``) below a workspace."""

    def __init__(self, spark: SparkSession, workspace: str, name: str, key: Sequence[str]):
        self.spark, self.name, self.key = spark, name, list(key)
        self.bronze_path = f"{workspace}/bronze/{name}"
        self.staging = f"{workspace}/staging/{name}"
        self.current = StoredTable(spark, f"{workspace}/current/{name}")

    def bronze(self) -> DataFrame:
        """All extracts; rows of earlier ones read NULL in columns that a later one brought."""
        return self.spark.read.option("mergeSchema", "true").parquet(self.bronze_path)

    def load_extract(self, source: SourceTable, extracted_at: datetime, system: str, time_column: str,
                     bounds: tuple[datetime, datetime], ranges: int = 8) -> bool:
        """Load the source as it is at ``extracted_at`` unless that was done before; tells whether it was loaded.

        An extract has a bronze folder of its own, which a repeated attempt
        overwrites, and is only recorded together with the current table. So a
        load that stops anywhere can simply be run again. Keys that the source
        no longer has stay in the current table.
        """
        stamp = f"{extracted_at:%Y-%m-%dT%H:%M:%S.%f}"
        if stamp <= self.current.notes().get("loaded_until", ""):
            return False
        staged = extract_time_ranges(source, self.staging, system, time_column, *bounds, ranges, F.lit(extracted_at))
        staged.write.mode("overwrite").parquet(f"{self.bronze_path}/extract={stamp.replace(':', '')}")
        rows, held = staged.drop(*EXTRACT_COLUMNS), self.current.read()
        if held is not None:
            held = with_columns_of(held, rows)
            rows = with_columns_of(rows, held)
        self.current.replace(upsert(held, rows, self.key), {"loaded_until": stamp})
        return True

    def load_modified(self, source: SourceTable, modified: str) -> int:
        """Load the rows modified at or after the latest modification loaded so far; returns how many there were.

        The first load takes every row. The watermark is stored together with
        the rows. Rows at the watermark are read again, since others may have
        been modified at the same moment; a load that changes nothing rewrites nothing.
        """
        since = self.current.notes().get("watermark")
        held = self.current.read()
        rows = source.read() if since is None else source.read_ranges([f"{modified} >= TIMESTAMP '{since}'"])
        found = rows.agg(F.date_format(F.max(modified), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("latest"), F.count(F.lit(1)).alias("n")).first()
        if held is not None:
            rows = rows.select(*held.columns)
            if rows.exceptAll(held).isEmpty():
                return found["n"]
        self.current.replace(upsert(held, rows, self.key), {"watermark": found["latest"] or since})
        return found["n"]


def compare_copy(copy: DataFrame, source: DataFrame, key: str, compared: Sequence[str]) -> DataFrame:
    """One row per key of either table: the copy's columns and how it stands to the source.

    ``load_status``: 'missing' from the copy, 'deleted' at the source,
    'stale' when a compared column differs (NULL equals NULL), else 'same'.
    """
    columns = [key, *compared]
    c = copy.select(F.struct(*columns).alias("c"))
    s = source.select(F.struct(*columns).alias("s")).distinct()
    differs = reduce(lambda a, b: a | b, (~F.col(f"c.{n}").eqNullSafe(F.col(f"s.{n}")) for n in compared))
    status = (F.when(F.col("c").isNull(), "missing").when(F.col("s").isNull(), "deleted").when(differs, "stale").otherwise("same"))
    return c.join(s, F.col(f"c.{key}") == F.col(f"s.{key}"), "full_outer").select(
        F.coalesce(f"c.{key}", f"s.{key}").alias(key), *[F.col(f"c.{n}").alias(n) for n in compared], status.alias("load_status"))
