"""Retail pipeline against reference SQL, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.plans import retail
from strata.streaming import retail as retail_stream

BATCH_QUERIES = {
    "bronze_products_first": retail_stream.products_first_job,
    "bronze_products_latest": retail.products_latest_job,
    "order_quality_summary": retail.quality_summary_job,
    "sales_by_brand_category": retail.sales_job,
    "location_performance": retail.locations_job,
    "product_performance": retail.products_job,
    "customer_insights": retail.insights_job,
    "daily_order_summary": retail.daily_summary_job,
    "top_brands": retail.top_brands_job,
    "category_summary": retail.category_summary_job,
    "business_totals": retail.business_totals_job,
    "order_breakdowns": retail.breakdowns_job,
    "retail_dashboard_series": retail.dashboard_series_job,
    "facet_counts": retail.facet_counts_job,
    "location_ranking": retail.location_ranking_job,
    "product_ranking": retail.product_ranking_job,
    "customer_segments": retail.customer_segments_job,
    "discount_analysis": retail.discount_analysis_job,
    "vip_customers": retail.vip_customers_job,
    "brand_location_matrix": retail.brand_location_matrix_job,
    "latest_orders": retail.latest_orders_job,
    "top_customers": retail.top_customers_job,
    "order_current_status": retail.order_status_job,
}


def test_envelope_keeps_every_record_and_nulls_malformed(spark):
    # Made-up broker records for the test: one good body, one truncated, one empty.
    good = b'{"order_id":"O1","quantity":2,"total_amount":10.5,"order_timestamp":"2024-01-02 03:04:05"}'
    rows = [(good, dt.datetime(2024, 1, 2, 3, 5), "1", 1, "0"),
            (good[:20], dt.datetime(2024, 1, 2, 3, 6), "2", 2, "0"),
            (b"", dt.datetime(2024, 1, 2, 3, 7), "3", 3, "0")]
    messages = spark.createDataFrame(rows, "body binary, enqueuedTime timestamp, offset string, "
                                           "sequenceNumber bigint, partition string")
    from strata.sources.envelope import parse_event_envelope
    out = parse_event_envelope(messages).orderBy("sequence_number").collect()
    assert len(out) == 3
    assert out[0].order_id == "O1" and out[0].quantity == 2
    assert out[0].order_timestamp_parsed == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert out[1].order_id is None and out[2].order_id is None and out[2].quantity is None


def _silver_rows(spark, rows):
    schema = ("customer_id string, customer_name string, location string, total_amount double, "
              "quantity int, order_timestamp timestamp, discount_pct double, product_name string, "
              "brand string, category string")
    return spark.createDataFrame(rows, schema)


def test_customer_segments_thresholds(spark):
    ts = dt.datetime(2024, 1, 1)
    df = _silver_rows(spark, [("A", "a", "x", 5000.0, 1, ts, None, "p", "b", "c"),
                              ("B", "b", "x", 2000.0, 1, ts, 0.1, "p", "b", "c"),
                              ("C", "c", "x", 1999.999, 1, ts, 0.1, None, None, None)])
    seg = {r.customer_id: r.customer_segment for r in retail.customer_insights(df).collect()}
    assert seg == {"A": "High Value", "B": "Medium Value", "C": "Low Value"}
    row = [r for r in retail.customer_insights(df).collect() if r.customer_id == "C"][0]
    assert row.brands_purchased == [] and row.total_spent == 2000.0


def test_quality_score_and_discount_amount(spark):
    orders = spark.createDataFrame(
        [("O1", "P1", 2, 180.0, "2024-01-07 10:00:00", " Delivered ", "0", 1),
         ("O2", "P9", 1, 5.0, None, "pending", "0", 2),
         ("O3", "P1", None, 5.0, None, "pending", "0", 3)],
        "order_id string, product_id string, quantity int, total_amount double, ts string, order_status string, "
        "partition_id string, sequence_number bigint")
    orders = (orders.withColumn("order_timestamp_parsed", F.to_timestamp("ts"))
              .withColumn("event_time", F.current_timestamp()))
    for c in ["customer_id", "customer_name", "location", "payment_method"]:
        orders = orders.withColumn(c, F.lit("v"))
    orders = orders.withColumn("discount_pct", F.lit(0.0))
    products = spark.createDataFrame([("P1", "Thing", "Cat", "Brand", 100.0, 100.0)],
                                     "product_id string, product_name string, category string, brand string, "
                                     "base_price double, unit_price double")
    out = {r.order_id: r for r in retail.silver_order_details(orders, products).collect()}
    assert out["O1"].line_total == 200.0 and out["O1"].discount_amount == -20.0
    assert out["O1"].data_quality_score == 3 and out["O1"].order_status == "delivered"
    assert out["O1"].day_of_week == 1
    assert out["O2"].data_quality_score == 2 and out["O2"].has_product_info is False
    assert out["O3"].data_quality_score is None


def test_competition_rank_ties(spark):
    from strata.operators.ranking import competition_rank
    df = spark.createDataFrame([("a", 9.0), ("b", 9.0), ("c", 5.0), ("d", None)], "k string, v double")
    ranks = {r.k: r.r for r in competition_rank(df, "v", "r").collect()}
    assert ranks == {"a": 1, "b": 1, "c": 3, "d": 4}


def test_approx_reach_within_tolerance(spark, sf_dir):
    approx = {r.location: r for r in retail.approx_reach_job(spark, sf_dir).collect()}
    exact = {r.location: r for r in retail.locations_job(spark, sf_dir).collect()}
    for loc, e in exact.items():
        a = approx[loc]
        for est, ex in [(a.approx_customers, e.unique_customers), (a.approx_products, e.unique_products),
                        (a.approx_brands, e.unique_brands)]:
            assert abs(est - ex) <= max(2, 0.1 * ex) and est <= a.order_count


def test_competition_rank_matches_python_on_many_values(spark):
    import random

    from strata.operators.ranking import competition_rank
    rnd = random.Random(5)
    values = [float(rnd.randint(0, 300)) for _ in range(2000)] + [None] * 5
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v double").repartition(5)
    got = {r.id: r.r for r in competition_rank(df, "v", "r").collect()}
    for i, v in enumerate(values):
        larger = sum(1 for w in values if w is not None and (v is None or w > v))
        assert got[i] == 1 + larger


def test_sales_on_a_given_day(spark):
    """Invented hourly rows; without a day the latest one counts."""
    day = [dt.date(2024, 1, d) for d in (1, 2)]
    hourly = spark.createDataFrame([(day[0], "c", "b", 2, 1.5, None), (day[0], "c", "b", 1, 0.25, None), (day[1], "c", None, 5, 9.0, None), (None, "c", "b", 7, 1.0, None)],
                                   "order_date date, category string, brand string, order_count long, total_revenue double, last_updated timestamp")
    def sales(as_of=None):
        return [tuple(r)[:4] for r in retail.sales_on_date(hourly, as_of).collect()]

    assert sales("2024-01-01") == [("c", "b", 3, 1.75)] and sales("2024-01-03") == []
    assert sales() == sales(day[1]) == [("c", None, 5, 9.0)]
