"""Reading the landed tables of a data folder.

Each input table is stored as ``<folder>/<name>.parquet``. Zone-less
timestamps are read as ``TIMESTAMP_NTZ`` and are converted to session
timestamps so they behave like the timestamps the pipelines derive; the
session zone is pinned to UTC first, since every time in the data is UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from strata.session import ensure_utc, is_file


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def as_session_timestamps(df: DataFrame) -> DataFrame:
    """Cast every ``TIMESTAMP_NTZ`` column to ``TIMESTAMP`` (session zone)."""
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)]
    if not ntz:
        return df
    return df.withColumns({c: F.col(c).cast("timestamp") for c in ntz})


def read_table(spark: SparkSession, tables_dir: str, name: str, streaming: bool = False) -> DataFrame:
    """Scan one landed table; filters and projections push into the Parquet scan.

    With ``streaming`` the table is read as a stream of appended files,
    feeding the next layer incrementally.
    """
    ensure_utc(spark)
    path = table_path(tables_dir, name)
    if streaming:
        stream = spark.readStream.schema(spark.read.parquet(path).schema)
        if is_file(spark, path):  # a stream reads folders, so a table of one file is picked from its folder
            stream, path = stream.option("pathGlobFilter", f"{name}.parquet"), tables_dir
        return as_session_timestamps(stream.parquet(path))
    return as_session_timestamps(spark.read.parquet(path))
