"""Energy pipeline: validation, enrichment and daily usage against reference SQL and hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.plans import energy
from strata.plans.sql import reference_sql
from tests.compare import assert_same_rows, duck

BATCH_QUERIES = {
    "silver_customers": energy.silver_customers_job,
    "silver_plans": energy.silver_plans_job,
    "reading_rule_counts": energy.rule_counts_job,
    "enriched_readings": energy.enriched_readings_job,
    "daily_customer_usage": energy.daily_usage_job,
    "daily_plan_usage": energy.daily_plan_usage_job,
    "peak_usage_rows": energy.peak_usage_job,
    "energy_dashboard_series": energy.dashboard_series_job,
    "usage_record_key": energy.record_key_job,
    "reading_quality_by_day": energy.reading_quality_job,
}


@pytest.mark.parametrize("name", sorted(BATCH_QUERIES))
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, name, folder):
    tables = request.getfixturevalue(folder)
    assert_same_rows(BATCH_QUERIES[name](spark, tables), duck(tables, reference_sql(name)))


def test_customer_and_plan_rules(spark):
    customers = spark.createDataFrame(
        [("C1", "a@b.c"), ("C2", "a@b"), ("C3", None), (None, "x@y.z")], "customer_id string, email string")
    for c in energy.CUSTOMER_COLUMNS[2:]:
        if c != "email":
            customers = customers.withColumn(c, F.lit(None).cast("string"))
    customers = customers.withColumn("first_name", F.lit("n"))
    kept = energy.silver_customers(customers).select("customer_id").collect()
    assert [r.customer_id for r in kept] == ["C1"]
    plans = spark.createDataFrame([("P1", "a", 0.12, "1/5/2024", "bad"), ("P2", "b", 0.0, "1/5/2024", None)],
                                  energy.PLAN_SCHEMA)
    rows = energy.silver_plans(plans).collect()
    assert len(rows) == 1 and rows[0].effective_start_date == dt.date(2024, 1, 5)
    assert rows[0].effective_end_date is None


def test_rounding_of_cost_uses_rounded_total(spark):
    enriched = spark.createDataFrame(
        [("C1", "A", "B", "X", "Y", "P", "Plan", 10.0, 1.002, dt.datetime(2024, 1, 5, 1)),
         ("C1", "A", "B", "X", "Y", "P", "Plan", 10.0, 1.002, dt.datetime(2024, 1, 5, 2))],
        "customer_id string, first_name string, last_name string, city string, state string, plan_id string, "
        "plan_name string, rate_per_kwh double, kwh_reading double, reading_timestamp timestamp")
    row = energy.daily_customer_usage(enriched).collect()[0]
    assert row.total_kwh_daily == 2.0 and row.calculated_cost_daily == 20.0 and row.num_readings_daily == 2


def test_join_drops_unknown_customers_keeps_unknown_plans(spark):
    readings = spark.createDataFrame(
        [("C1", 1.0, "2024-01-01T00:00:00"), ("C9", 1.0, "2024-01-01T00:00:00"), ("C2", 2.0, "2024-01-01 01:00:00"),
         ("C1", 0.0, "2024-01-01T00:00:00")],
        "customer_id string, kwh_reading double, timestamp string")
    readings = readings.withColumn("metername", F.lit("m")).withColumn("reading_timestamp",
                                                                        F.to_timestamp("timestamp"))
    customers = spark.createDataFrame([("C1", "P1"), ("C2", "NOPE")], "customer_id string, plan_id string")
    for c in ["first_name", "last_name", "email", "city", "state"]:
        customers = customers.withColumn(c, F.lit("v"))
    plans = spark.createDataFrame([("P1", "Plan", 0.1, None, None)],
                                  "plan_id string, plan_name string, rate_per_kwh double, "
                                  "effective_start_date date, effective_end_date date")
    out = {r.customer_id: r for r in energy.enrich_readings(readings, customers, plans).collect()}
    assert set(out) == {"C1", "C2"}
    assert out["C2"].plan_id is None and out["C1"].plan_id == "P1"


def test_reading_time_parser(spark):
    from strata.functions.parsing import parse_iso_local_timestamp
    df = spark.createDataFrame([(s,) for s in ["2024-01-01T21:12:57.158358", "2024-01-01 21:12:57",
                                               "2024-01-01T08:33:32Z", "1970-01-00T00:00:00", "", None, "N/A",
                                               "2024-01-01T21:12"]], "s string")
    got = [r.t for r in df.select(parse_iso_local_timestamp("s").alias("t")).collect()]
    assert got[0] == dt.datetime(2024, 1, 1, 21, 12, 57, 158358)
    assert got[1] == dt.datetime(2024, 1, 1, 21, 12, 57)
    assert got[2] == dt.datetime(2024, 1, 1, 8, 33, 32)
    assert got[3:] == [None] * 5
