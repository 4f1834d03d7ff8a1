"""Incremental trips job: landed CSV files → bronze (schema widening) → star schema → gold tables.

Each run loads only new files, widening the bronze schema by name when a file
brings a new column. The fact is then
rebuilt from bronze and written clustered by pickup date, vendor and payment
type; dimensions and the daily and payment gold tables are overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import trips
from strata.session import ensure_utc
from strata.sources.files import EvolvingCsvTable
from strata.sources.sinks import file_ranges, publish_view, write_clustered

BRONZE_COLUMNS = trips.TRIP_COLUMNS.fieldNames() + ["source_file", "ingestion_timestamp"]


def paths(workspace: str) -> dict[str, str]:
    w = workspace.rstrip("/")
    return {
        "bronze": f"{w}/bronze/trips",
        "loads": f"{w}/_checkpoints/trip_loads",
        "fact": f"{w}/silver/fact_trips",
        "fact_ranges": f"{w}/silver/fact_trips_file_ranges",
        "dims": f"{w}/silver/dims",
        "daily": f"{w}/gold/trip_daily_summary",
        "payment": f"{w}/gold/trip_payment_summary",
    }


def _bronze(spark: SparkSession, workspace: str) -> EvolvingCsvTable:
    p = paths(workspace)
    return EvolvingCsvTable(spark, p["bronze"], p["loads"], trips.TRIP_COLUMNS)


def ingest_bronze(spark: SparkSession, landing: str, workspace: str) -> int:
    """Append the new trip files; returns their number."""
    ensure_utc(spark)
    return _bronze(spark, workspace).load(landing)


def bronze_table(spark: SparkSession, workspace: str) -> DataFrame:
    """Bronze rows with every known trip column (NULL where a file lacked it)."""
    raw = _bronze(spark, workspace).read()
    cols = [F.col(c) if c in raw.columns else F.lit(None).cast(trips.TRIP_COLUMNS[c].dataType).alias(c)
            for c in trips.TRIP_COLUMNS.fieldNames()]
    return raw.select(*cols, "source_file", "ingestion_timestamp")


def build_star(spark: SparkSession, workspace: str) -> None:
    """Write dimensions, the clustered fact (with per-file date ranges) and the gold tables."""
    p = paths(workspace)
    dims = trips.lookup_dimensions(spark)
    for name, df in dims.items():
        df.write.mode("overwrite").parquet(f"{p['dims']}/{name}")
    write_clustered(trips.trip_fact(bronze_table(spark, workspace)), p["fact"], trips.CLUSTER_COLUMNS)
    file_ranges(spark, p["fact"], "pickup_date").write.mode("overwrite").parquet(p["fact_ranges"])
    star = trips.Star(spark.read.parquet(p["fact"]))
    first, last = star.fact.agg(F.min("pickup_date"), F.max("pickup_date")).first()
    calendar = trips.date_dimension(spark, min(first or trips.CALENDAR_START, trips.CALENDAR_START), max(last or trips.CALENDAR_END, trips.CALENDAR_END))
    calendar.write.mode("overwrite").parquet(f"{p['dims']}/date")
    publish_view(trips.trips_enriched(star), "trips_enriched")
    trips.trip_daily_summary(star).write.mode("overwrite").parquet(p["daily"])
    trips.trip_payment_summary(star).write.mode("overwrite").parquet(p["payment"])


def run_trips(spark: SparkSession, landing: str, workspace: str) -> dict[str, str]:
    ensure_utc(spark)
    ingest_bronze(spark, landing, workspace)
    build_star(spark, workspace)
    return paths(workspace)
