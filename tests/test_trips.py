"""Taxi trip star schema and reports against reference SQL, plus hand-built cases."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.plans import trips
from strata.plans.sql import reference_sql
from tests.compare import assert_same_rows, duck

BATCH_QUERIES = {
    "trip_fact": trips.fact_job,
    "trips_enriched": trips.trips_enriched_job,
    "star_join_summary": trips.star_join_summary_job,
    "top_routes": trips.top_routes_job,
    "daily_vendor_revenue": trips.daily_vendor_revenue_job,
    "payment_analysis": trips.payment_analysis_job,
    "hourly_trip_patterns": trips.hourly_patterns_job,
    "vendor_revenue": trips.vendor_revenue_job,
    "vendor_payment_slice": trips.vendor_payment_slice_job,
    "long_trips_by_ratecode": trips.long_trips_job,
    "weekend_split": trips.weekend_split_job,
    "trip_type_comparison": trips.trip_type_comparison_job,
    "trip_daily_summary": trips.trip_daily_summary_job,
    "trip_payment_summary": trips.trip_payment_summary_job,
    "latest_pickup": trips.latest_pickup_job,
    "running_vendor_revenue": trips.running_revenue_job,
    "revenue_dashboard_metrics": trips.revenue_dashboard_job,
    "monitoring_metrics": trips.monitoring_metrics_job,
    "trip_zone_heatmap": trips.zone_heatmap_job,
    "trip_dimension_coverage": trips.dimension_coverage_job,
    "trip_fact_clustered_write": trips.clustered_fact_job,
}


@pytest.mark.parametrize("name", sorted(BATCH_QUERIES))
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, name, folder):
    tables = request.getfixturevalue(folder)
    assert_same_rows(BATCH_QUERIES[name](spark, tables), duck(tables, reference_sql(name)))


def test_star_statistics_text_reads_back(spark, sf_dir):
    rows = {r.row_type: r for r in trips.star_statistics_job(spark, sf_dir).collect()}
    fact = duck(sf_dir, f"SELECT count(*) n, sum(total_amount) rev, min(pickup_date) lo, max(pickup_date) hi "
                        f"FROM ({reference_sql('trip_fact')})").iloc[0]
    assert int(rows["totals"].total_trips) == fact.n
    got = float(rows["totals"].total_revenue)
    assert (got != got and fact.rev != fact.rev) or abs(got - fact.rev) <= 1e-9 * abs(fact.rev)
    assert rows["date_range"].date_range == f"{fact.lo:%Y-%m-%d} to {fact.hi:%Y-%m-%d}"
    assert rows["date_range"].total_trips is None


def test_trip_time_parsing_and_duration(spark):
    bronze = spark.createDataFrame(
        [(1, "1/5/24 9:30", "1/5/24 9:45"), (2, "01/05/2024 09:45:00 PM", "01/05/2024 09:15:00 PM"),
         (1, "", "junk")],
        "VendorID int, lpep_pickup_datetime string, lpep_dropoff_datetime string")
    for c in trips.TRIP_COLUMNS.fieldNames():
        if c not in bronze.columns:
            bronze = bronze.withColumn(c, __import__("pyspark.sql.functions", fromlist=["lit"]).lit(None)
                                       .cast(trips.TRIP_COLUMNS[c].dataType))
    bronze = bronze.withColumn("source_file", bronze.VendorID.cast("string"))
    rows = trips.trip_fact(bronze).collect()
    assert rows[0].trip_duration_minutes == 15.0 and rows[0].pickup_date == dt.date(2024, 1, 5)
    assert rows[1].pickup_datetime == dt.datetime(2024, 1, 5, 21, 45) and rows[1].trip_duration_minutes == -30.0
    assert rows[2].pickup_datetime is None and rows[2].trip_duration_minutes is None


def test_exact_median_interpolates(spark):
    from strata.operators.stats import exact_medians
    df = spark.createDataFrame([("a", 10.0), ("a", 20.0), ("a", 30.0), ("a", 40.0), ("b", 5.0), ("b", None),
                                ("c", None)], "k string, v double")
    got = {r.k: r.m for r in exact_medians(df, ["k"], {"m": "v"}).collect()}
    assert got == {"a": 25.0, "b": 5.0}


def test_date_dimension_weekdays(spark):
    d = {r.date: r for r in trips.date_dimension(spark).collect()}
    sunday = d[dt.date(2024, 1, 7)]
    assert sunday.day_of_week == 7 and sunday.is_weekend == 1 and sunday.day_name == "Sunday"
    assert d[dt.date(2023, 1, 1)].week_of_year == 52 and len(d) == 1096


def test_approx_median_rank_tolerance(spark, sf_dir):
    approx = trips.approx_hourly_median_job(spark, sf_dir).collect()
    j = trips._hourly(trips.star_job(spark, sf_dir), trips.ALL_FROM, trips.ALL_UNTIL)
    values = {}
    for r in j.select("pickup_hour", "day_name", "total_amount").collect():
        if r.total_amount is not None:
            values.setdefault((r.pickup_hour, r.day_name), []).append(r.total_amount)
    for r in approx:
        vs = values.get((r.pickup_hour, r.day_name), [])
        if not vs:
            assert r.approx_median_fare is None
            continue
        # Spark orders NaN above every number and equal to itself.
        def key(x):
            return (1, 0.0) if x != x else (0, x)
        m = key(r.approx_median_fare)
        below = sum(key(v) <= m for v in vs) / len(vs)
        above = sum(key(v) >= m for v in vs) / len(vs)
        assert below >= 0.49 and above >= 0.49


def test_exact_median_with_one_hot_group_matches_numpy(spark):
    import numpy as np

    from strata.operators.stats import exact_medians
    rng = np.random.default_rng(3)
    hot = [("hot", float(x)) for x in rng.normal(50, 20, 3000).round(3)]
    cold = [(f"g{i % 7}", float(x)) for i, x in enumerate(rng.uniform(0, 9, 70).round(2))]
    df = spark.createDataFrame(hot + cold + [(None, 1.0), (None, 3.0)], "k string, v double").repartition(6)
    got = {r.k: r.m for r in exact_medians(df, ["k"], {"m": "v"}).collect()}
    groups = {}
    for k, v in hot + cold + [(None, 1.0), (None, 3.0)]:
        groups.setdefault(k, []).append(v)
    assert set(got) == set(groups)
    for k, vs in groups.items():
        assert abs(got[k] - float(np.median(vs))) < 1e-9
