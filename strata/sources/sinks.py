"""Writing tables: clustered layout, published views and work tables."""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import PLAIN_LISTS, delete_at_exit, delete_folder, settings, work_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows that go to Python functions at once. Each task holds several batches, in
# the JVM and in Python, so texts and sets of 10,000 rows take an executor's memory.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}


def write_clustered(df: DataFrame, target: str, columns: Sequence[str],
                    max_rows_per_file: int = 1_000_000, mode: str = "overwrite") -> None:
    """Write ``df`` laid out by ``columns`` so filtered reads skip files.

    Range-partitioning on the columns gives each task (and so each file) a
    narrow, mostly non-overlapping range of the first column; sorting within
    partitions orders rows by all of them. Parquet then records tight
    per-file and per-row-group min/max statistics that pushed filters use.

    The number of ranges follows from the number of rows. A hash of the whole
    row comes last in the order of the ranges, so a combination of values that
    holds more rows than a file should is spread over several tasks, whose
    files still hold nothing but that combination.
    """
    cols = [F.col(c) for c in columns]
    ranges = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / max_rows_per_file))
    (df.repartitionByRange(ranges, *cols, F.xxhash64(*df.columns)).sortWithinPartitions(*cols)
     .write.mode(mode).option("maxRecordsPerFile", str(max_rows_per_file)).parquet(target))


def file_ranges(spark: SparkSession, target: str, column: str) -> DataFrame:
    """Per written file: min and max of ``column`` and its row count."""
    return (spark.read.parquet(target)
            .groupBy(F.col("_metadata.file_name").alias("file_name"))
            .agg(F.min(column).alias("min_value"), F.max(column).alias("max_value"),
                 F.count(F.lit(1)).alias("rows")))


def publish_view(df: DataFrame, name: str, materialize_to: str | None = None) -> DataFrame:
    """Publish ``df`` under ``name``; publishing again replaces it.

    Virtual views are session temp views, recomputed on every read. With
    ``materialize_to`` the result is stored there (overwrite) and the view
    reads the stored copy, so a rerun refreshes it.
    """
    spark = df.sparkSession
    if materialize_to:
        df.write.mode("overwrite").parquet(materialize_to)
        df = spark.read.parquet(materialize_to)
    df.createOrReplaceTempView(name)
    return spark.table(name)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared work root and read it back.

    Used where one result feeds several later steps (for example an index
    that is both searched and queried): the result is computed once, and the
    lineage is cut so a lost executor recomputes from the stored table. The
    folder is removed when the session ends, or earlier by ``release``.

    The write's own shuffle files go as soon as it ends: nothing reads them
    again, and jobs of many steps would otherwise pile them up on the
    executors' disks.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    with settings(spark, {SHUFFLE_CLEANUP: "true"} | SMALL_BATCHES | PLAIN_LISTS):
        df.write.mode("overwrite").parquet(path)
    delete_at_exit(spark, path)
    table = spark.read.schema(df.schema).parquet(path)
    table.work_folder = path
    return table


def release(*tables: DataFrame) -> None:
    """Remove work tables made by ``materialize`` once nothing reads them any more."""
    for table in tables:
        delete_folder(table.sparkSession, table.work_folder)
