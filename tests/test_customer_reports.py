"""Retention, product pairs, tariff comparison and trips under way: reference SQL, and small tables with results written out."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.plans import fleet, shop_customers, tariff_comparison
from strata.plans.sql import reference_sql
from tests.compare import assert_same_rows, duck

JOBS = {
    "customer_retention": shop_customers.customer_retention_job,
    "products_bought_together": shop_customers.bought_together_job,
    "peak_trips_under_way": fleet.peak_trips_job,
    "tariff_comparison": tariff_comparison.tariff_comparison_job,
}


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_equals_reference_sql(spark, request, name, folder):
    tables = request.getfixturevalue(folder)
    assert_same_rows(JOBS[name](spark, tables), duck(tables, reference_sql(name)))


def test_retention_by_week_of_first_order(spark):
    at = dt.datetime.fromisoformat
    orders = spark.createDataFrame([
        ("a", at("2024-01-07T23:59:59")), ("a", at("2024-01-08T00:00:00")), ("a", at("2024-01-09T10:00:00")), ("b", at("2024-01-01T00:00:00")),
        ("A", at("2024-01-10T00:00:00")), ("b", at("2024-01-30T00:00:00")), ("c", None), (None, at("2024-01-01T00:00:00")),
    ], "customer_id string, order_timestamp_parsed timestamp")
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 8)
    assert {tuple(r) for r in shop_customers.customer_retention(orders).collect()} == {
        (first, 0, 2, 2, 100.0), (first, 1, 2, 1, 50.0), (first, 4, 2, 1, 50.0), (second, 0, 1, 1, 100.0)}


@pytest.mark.parametrize("part", [1, 2, 500])
def test_product_pairs_however_baskets_are_split(spark, part):
    rows = [("1", "A"), ("1", "B"), ("1", "B"), ("2", "A"), ("3", "B"), ("4", "C"), ("4", None), (None, "A")]
    orders = spark.createDataFrame(rows + [("5", f"p{i}") for i in range(5)], "customer_id string, product_id string")
    found = {(r.product_a, r.product_b): tuple(r)[2:] for r in shop_customers.products_bought_together(orders, part).collect()}
    assert found == {("A", "B"): (1, 2, 2, 1.25)} | {(f"p{i}", f"p{j}"): (1, 1, 1, 5.0) for i in range(5) for j in range(i + 1, 5)}


def test_trips_under_way(spark):
    def trip(vendor, start, end, tip=0):
        start, end = (t and dt.datetime.fromisoformat(f"2024-05-{t}:00") for t in (start, end))
        return vendor, start, end, start and start.date(), tip
    trips = spark.createDataFrame([
        trip(1, "01T09:00", "01T09:10"), trip(1, "01T09:05", "01T09:20"), trip(1, "01T09:10", "01T09:30"), trip(1, "01T09:10", "01T09:30"),
        trip(2, "01T23:50", "03T00:10"), trip(2, "01T23:55", "02T00:10"), trip(2, "02T00:05", "02T00:06"), trip(2, "03T00:10", "03T00:11"),
        trip(None, "01T09:00", "01T09:01"), trip(None, "01T09:00", "01T09:01", 1), trip(1, "04T09:00", "04T09:00"), trip(1, "04T09:00", None),
    ], "vendor_id int, pickup_datetime timestamp, dropoff_datetime timestamp, pickup_date date, tip_amount int")
    found = {(r.pickup_date.day, r.vendor_id): (r.trip_count, r.peak_trips, r.peak_at.strftime("%H:%M")) for r in fleet.peak_trips_under_way(trips).collect()}
    assert found == {(1, 1): (3, 2, "09:05"), (1, 2): (2, 2, "23:55"), (2, 2): (1, 3, "00:05"), (3, 2): (1, 1, "00:10"), (1, None): (2, 2, "09:00")}
