"""Incremental energy metering job: landed files → bronze → silver → enriched → daily gold.

Landing layout: ``<landing>/readings`` (JSON lines), ``<landing>/plans`` and
``<landing>/customers`` (headered CSV). Every landed file is read once; the
checkpoints under ``<workspace>/_checkpoints`` record committed files, so a
rerun reads only new files. The enriched and daily gold tables are
rebuilt from bronze at the end of every run, so the result does not depend
on how files are split into runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans import energy
from strata.session import ensure_utc, settings
from strata.sources.files import append_stream, csv_file_stream, json_file_stream, run_to_completion

# The large tables are rewritten or added to on every run, so they are stored in
# few bytes: times as 64-bit integers (Spark's default takes 96 bits), and zstd.
COMPACT = {"spark.sql.parquet.compression.codec": "zstd", "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def paths(workspace: str) -> dict[str, str]:
    w = workspace.rstrip("/")
    return {
        "bronze_readings": f"{w}/bronze/meter_readings",
        "bronze_plans": f"{w}/bronze/plans",
        "bronze_customers": f"{w}/bronze/customers",
        "silver_customers": f"{w}/silver/customers",
        "silver_plans": f"{w}/silver/plans",
        "rule_counts": f"{w}/silver/rule_counts",
        "enriched": f"{w}/silver/enriched_readings",
        "gold_daily": f"{w}/gold/daily_customer_usage",
        "gold_plans": f"{w}/gold/daily_plan_usage",
        "checkpoints": f"{w}/_checkpoints",
    }


def ingest_bronze(spark: SparkSession, landing: str, workspace: str) -> None:
    """Append newly landed readings, plans and customers to their bronze tables."""
    ensure_utc(spark)
    p = paths(workspace)
    ck = p["checkpoints"]
    with settings(spark, COMPACT):
        queries = [
            append_stream(energy.bronze_readings(json_file_stream(spark, f"{landing}/readings", energy.READING_SCHEMA)),
                          p["bronze_readings"], f"{ck}/bronze_readings"),
            append_stream(energy.bronze_plans(csv_file_stream(spark, f"{landing}/plans", energy.PLAN_SCHEMA)),
                          p["bronze_plans"], f"{ck}/bronze_plans"),
            append_stream(energy.bronze_customers(csv_file_stream(spark, f"{landing}/customers", energy.CUSTOMER_SCHEMA)),
                          p["bronze_customers"], f"{ck}/bronze_customers"),
        ]
        for q in queries:
            run_to_completion(q)


def refresh_silver(spark: SparkSession, workspace: str) -> None:
    """Rebuild the validated customer and plan snapshots and the per-rule drop counts."""
    p = paths(workspace)
    customers = spark.read.parquet(p["bronze_customers"])
    plans = spark.read.parquet(p["bronze_plans"]).select(*energy.PLAN_SCHEMA.fieldNames())
    energy.silver_customers(customers).write.mode("overwrite").parquet(p["silver_customers"])
    energy.silver_plans(plans).write.mode("overwrite").parquet(p["silver_plans"])
    readings = spark.read.parquet(p["bronze_readings"])
    energy.rule_counts(readings, customers, plans).write.mode("overwrite").parquet(p["rule_counts"])


def refresh_enriched(spark: SparkSession, workspace: str) -> None:
    """Rebuild the enriched readings, so a reading finds its customer or plan even when that lands later."""
    p = paths(workspace)
    enriched = energy.enrich_readings(spark.read.parquet(p["bronze_readings"]), spark.read.parquet(p["silver_customers"]),
                                      spark.read.parquet(p["silver_plans"]))
    with settings(spark, COMPACT):
        enriched.write.mode("overwrite").parquet(p["enriched"])


def refresh_daily_usage(spark: SparkSession, workspace: str) -> None:
    """Rewrite the daily gold tables, per customer and per plan."""
    p = paths(workspace)
    enriched = spark.read.parquet(p["enriched"])
    with settings(spark, COMPACT):
        energy.daily_customer_usage(enriched).write.mode("overwrite").parquet(p["gold_daily"])
        energy.daily_plan_usage(enriched).write.mode("overwrite").parquet(p["gold_plans"])


def run_energy(spark: SparkSession, landing: str, workspace: str) -> dict[str, str]:
    """One incremental run of the whole energy job; returns the table locations."""
    ensure_utc(spark)
    ingest_bronze(spark, landing, workspace)
    refresh_silver(spark, workspace)
    refresh_enriched(spark, workspace)
    refresh_daily_usage(spark, workspace)
    return paths(workspace)


def read(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(location)


def gold_daily(spark: SparkSession, workspace: str) -> DataFrame:
    return read(spark, paths(workspace)["gold_daily"]).select(*energy.DAILY_KEYS, "total_kwh_daily",
                                                              "num_readings_daily", "avg_kwh_per_reading_daily",
                                                              "calculated_cost_daily")
