"""Physical plans: broadcast star joins, pruned and filtered scans, no row-at-a-time Python."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.plans import energy, retail, trips
from strata.session import work_path
from strata.sources.sinks import write_clustered


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_star_joins_are_broadcast(spark, sf_dir):
    plan = _plan(trips.trips_enriched_job(spark, sf_dir))
    assert plan.count("BroadcastHashJoin") == 6 and "SortMergeJoin" not in plan


def test_readings_scan_is_pruned_and_filtered(spark, sf_dir):
    plan = _plan(energy.daily_usage_job(spark, sf_dir))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line and "kwh_reading" in line][0]
    assert "ReadSchema: struct<customer_id:string,kwh_reading:double,timestamp:string>" in scan
    assert "IsNotNull(customer_id)" in scan


def test_no_python_in_relational_plans(spark, sf_dir):
    for df in [energy.daily_usage_job(spark, sf_dir), retail.sales_job(spark, sf_dir),
               trips.hourly_patterns_job(spark, sf_dir)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_clustered_fact_skips_files_on_date_filter(spark, sf_dir):
    target = work_path(spark, "clustered-test")
    write_clustered(trips.fact_job(spark, sf_dir), target, trips.CLUSTER_COLUMNS)
    filtered = spark.read.parquet(target).filter(F.col("pickup_date") == F.lit("2024-02-01").cast("date"))
    plan = _plan(filtered)
    assert "PushedFilters: [IsNotNull(pickup_date), EqualTo(pickup_date," in plan
    files = spark.read.parquet(target).groupBy(F.col("_metadata.file_name")).agg(
        F.min("pickup_date").alias("lo"), F.max("pickup_date").alias("hi")).collect()
    covering = [f for f in files if f.lo is not None and str(f.lo) <= "2024-02-01" <= str(f.hi)]
    assert len(covering) < len(files)


def test_hot_combination_is_spread_over_files(spark):
    """Three quarters of the rows share all cluster columns; other dates keep files of their own."""
    rows = spark.range(4000).selectExpr("CASE WHEN id % 4 = 0 THEN int(id % 40) ELSE 7 END AS d", "1 AS v", "id")
    target = work_path(spark, "clustered-hot")
    write_clustered(rows, target, ["d", "v"], max_rows_per_file=400)
    files = spark.read.parquet(target).groupBy(F.col("_metadata.file_name")).agg(
        F.min("d").alias("lo"), F.max("d").alias("hi"), F.count("*").alias("n")).collect()
    assert sum(f.n for f in files) == 4000 and max(f.n for f in files) <= 400
    assert len([f for f in files if f.lo == f.hi == 7]) >= 5
    assert len([f for f in files if f.lo <= 20 <= f.hi]) <= 2
