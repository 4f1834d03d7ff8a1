"""Table profiles: rows, data files and bytes per stored table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark's default ``spark.sql.autoBroadcastJoinThreshold``: 10 MB.
BROADCAST_LIMIT_BYTES = 10 * 1024 * 1024


def profile_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """One row (table_name, row_count, file_count, size_bytes, fits_broadcast).

    Files and sizes come from the scan's hidden ``_metadata`` column, so the
    profile is one distributed aggregation (per file, then overall).
    """
    per_file = (spark.read.format(fmt).load(path)
                .select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s"))
                .groupBy("f").agg(F.count(F.lit(1)).alias("n"), F.max("s").alias("s")))
    return per_file.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("file_count"),
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("size_bytes"),
    ).select(F.lit(name).alias("table_name"), "row_count", "file_count", "size_bytes",
             (F.col("size_bytes") <= BROADCAST_LIMIT_BYTES).alias("fits_broadcast"))


def table_profile(spark: SparkSession, tables: dict[str, str], fmt: str = "parquet") -> DataFrame:
    """Profiles of several stored tables, one row each."""
    return reduce(DataFrame.unionByName, (profile_table(spark, n, p, fmt) for n, p in tables.items()))
