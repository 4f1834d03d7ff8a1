"""Database extraction: whole-table and key-range reads into Parquet staging.

A source table is anything that can produce a DataFrame, optionally
restricted by a SQL predicate. ``JdbcTable`` reads through Spark's JDBC
source (each predicate becomes one parallel partition of the read, pushed
to the database); ``FrameTable`` wraps an existing DataFrame, for sources
already landed in the lake. Extraction stamps every row with
``_extracted_at``, ``_source_system`` and ``_source_table`` and overwrites
the table's staging folder; loading appends staged files to bronze.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.files import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS

JDBC_FETCH_SIZE = 10_000


class SourceTable:
    """A table in a source system."""

    name: str
    key: Sequence[str]

    def read(self) -> DataFrame:
        raise NotImplementedError

    def read_ranges(self, predicates: list[str]) -> DataFrame:
        raise NotImplementedError

    def key_bounds(self, column: str) -> tuple:
        raise NotImplementedError


@dataclass
class JdbcTable(SourceTable):
    """A table read through JDBC (connection options: url, user, password, driver)."""

    spark: SparkSession
    name: str
    options: dict[str, str]
    key: Sequence[str] = field(default_factory=list)

    def _reader(self):
        return (self.spark.read.format("jdbc").options(**self.options)
                .option("fetchsize", str(JDBC_FETCH_SIZE)))

    def read(self) -> DataFrame:
        return self._reader().option("dbtable", self.name).load()

    def read_ranges(self, predicates: list[str]) -> DataFrame:
        props = {k: v for k, v in self.options.items() if k != "url"}
        props["fetchsize"] = str(JDBC_FETCH_SIZE)
        return self.spark.read.jdbc(self.options["url"], self.name, predicates=predicates,
                                    properties=props)

    def key_bounds(self, column: str) -> tuple:
        query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {self.name}) bounds"
        row = self._reader().option("dbtable", query).load().collect()[0]
        return row["lo"], row["hi"]


@dataclass
class FrameTable(SourceTable):
    """A source table already available as a DataFrame."""

    name: str
    frame: DataFrame
    key: Sequence[str] = field(default_factory=list)

    def read(self) -> DataFrame:
        return self.frame

    def read_ranges(self, predicates: list[str]) -> DataFrame:
        # Each predicate is its own filtered scan, exactly like one JDBC
        # partition; the union is the parallel read.
        parts = [self.frame.filter(F.expr(p)) for p in predicates]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def key_bounds(self, column: str) -> tuple:
        row = self.frame.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).collect()[0]
        return row["lo"], row["hi"]


def stamp_extract(df: DataFrame, system: str, table: str, extracted_at: Column | None = None) -> DataFrame:
    """Add (or replace) the extraction metadata columns."""
    df = df.drop("_extracted_at", "_source_system", "_source_table")
    return df.select(*df.columns,
                     (extracted_at if extracted_at is not None else F.current_timestamp())
                     .cast("timestamp").alias("_extracted_at"),
                     F.lit(system).alias("_source_system"),
                     F.lit(table).alias("_source_table"))


def range_predicates(column: str, lo: int, hi: int, n: int) -> list[str]:
    """``n`` contiguous, non-overlapping ranges covering [lo, hi]; NULL keys in the first."""
    n = max(1, min(n, hi - lo + 1))
    step = (hi - lo + 1) / n
    bounds = [lo + round(i * step) for i in range(n)] + [hi + 1]
    preds = []
    for i in range(n):
        p = f"{column} >= {bounds[i]} AND {column} < {bounds[i + 1]}"
        if i == 0:
            p = f"({p}) OR {column} IS NULL"
        preds.append(p)
    return preds


def time_range_predicates(column: str, lower: datetime, upper: datetime, n: int) -> list[str]:
    """``n`` ranges of a time column that together hold every row, whatever the bounds.

    The bounds only place the cuts between ranges: rows before ``lower`` and
    rows without a time are in the first range, rows after ``upper`` in the last.
    """
    if n < 2 or lower >= upper:
        return ["1 = 1"]
    cuts = [f"TIMESTAMP '{lower + (upper - lower) * i / n:%Y-%m-%d %H:%M:%S.%f}'" for i in range(1, n)]
    middle = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(cuts, cuts[1:])]
    return [f"{column} < {cuts[0]} OR {column} IS NULL", *middle, f"{column} >= {cuts[-1]}"]


def extract_full(source: SourceTable, staging: str, system: str) -> DataFrame:
    """Read a whole table, stamp it and overwrite its staging Parquet; return the staged rows."""
    stamp_extract(source.read(), system, source.name).write.mode("overwrite").parquet(staging)
    return source.read().sparkSession.read.parquet(staging)


def extract_time_ranges(source: SourceTable, staging: str, system: str, column: str, lower: datetime, upper: datetime,
                        n: int = 8, extracted_at: Column | None = None) -> DataFrame:
    """Read a table in ``n`` parallel ranges of a time column, with cuts between the given bounds; return the staged rows."""
    frame = source.read_ranges(time_range_predicates(column, lower, upper, n))
    stamp_extract(frame, system, source.name, extracted_at).write.mode("overwrite").parquet(staging)
    return frame.sparkSession.read.parquet(staging)


def extract_partitioned(source: SourceTable, staging: str, system: str, column: str | None = None,
                        n: int = 8) -> DataFrame:
    """Read a table in ``n`` parallel key ranges between its MIN and MAX key.

    Falls back to one whole read for a composite key, an empty table, a
    non-integer key or any error while planning the ranges.
    """
    keys = list(source.key)
    column = column or (keys[0] if len(keys) == 1 else None)
    frame: DataFrame | None = None
    if column is not None and len(keys) <= 1:
        try:
            lo, hi = source.key_bounds(column)
            if isinstance(lo, int) and isinstance(hi, int):
                frame = source.read_ranges(range_predicates(column, lo, hi, n))
        except Exception:
            frame = None
    if frame is None:
        frame = source.read()
    spark = frame.sparkSession
    stamp_extract(frame, system, source.name).write.mode("overwrite").parquet(staging)
    return spark.read.parquet(staging)


def append_staged_to_bronze(spark: SparkSession, staging: str, bronze: str) -> int:
    """Append every staged row to bronze with load time and source file; return rows appended."""
    staged = (spark.read.parquet(staging)
              .withColumn("_bronze_load_timestamp", F.current_timestamp())
              .withColumn("_source_file", F.col("_metadata.file_name")))
    staged.write.mode("append").parquet(bronze)
    return spark.read.parquet(staging).count()


def load_tables(spark: SparkSession, sources: Sequence[SourceTable], workspace: str,
                system: str, partitioned: bool = False) -> DataFrame:
    """Extract → stage → bronze for each configured table, isolating failures.

    Returns one status row per table, in configuration order: table_name,
    status ('success'/'failed'), records (rows appended to bronze by this
    run), error (NULL on success).
    """
    rows = []
    for source in sources:
        staging = f"{workspace}/staging/{source.name}"
        bronze = f"{workspace}/bronze/{source.name}"
        try:
            if partitioned:
                extract_partitioned(source, staging, system)
            else:
                extract_full(source, staging, system)
            records = append_staged_to_bronze(spark, staging, bronze)
            rows.append((source.name, "success", records, None))
        except Exception as exc:  # one table's failure must not stop the others
            rows.append((source.name, "failed", 0, f"{type(exc).__name__}: {exc}"))
    return spark.createDataFrame(rows, "table_name string, status string, records bigint, error string")


def export_tables_csv(spark: SparkSession, tables: dict[str, DataFrame | None], out_dir: str) -> DataFrame:
    """Write each table as a headered UTF-8 CSV folder, continuing past failures.

    NULL is written as an empty field; text holding commas, quotes or line
    breaks is quoted. Returns table_name, status, rows_written, error.
    """
    rows = []
    for name, frame in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        try:
            if frame is None:
                raise ValueError(f"table {name} is not available")
            frame.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
            written = spark.read.options(**CSV_READ_OPTIONS).csv(path).count()
            rows.append((name, "success", written, None))
        except Exception as exc:  # keep exporting the remaining tables
            rows.append((name, "failed", 0, f"{type(exc).__name__}: {exc}"))
    return spark.createDataFrame(rows, "table_name string, status string, rows_written bigint, error string")


def drain_staged_to_bronze(spark: SparkSession, staging: str, bronze: str, checkpoint: str) -> DataFrame:
    """Append every staged Parquet file not yet loaded to bronze, then stop.

    A file stream over the staging folder records loaded files in its
    checkpoint, so a rerun with no new file adds nothing. Rows get
    ``_bronze_load_timestamp`` (load time) and ``_source_file`` (staged file
    name). Returns the bronze table.
    """
    from strata.sources.files import parquet_file_stream, run_to_completion

    schema = spark.read.parquet(staging).schema
    stream = (parquet_file_stream(spark, staging, schema)
              .withColumn("_bronze_load_timestamp", F.current_timestamp())
              .withColumn("_source_file", F.col("_metadata.file_name")))
    query = (stream.writeStream.format("parquet").outputMode("append").option("path", bronze)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_completion(query)
    return spark.read.parquet(bronze)
