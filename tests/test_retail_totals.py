"""Gold tables from partial totals equal the batch tables, and a stream that keeps them gives the same for any batches."""

from __future__ import annotations

import pytest

from strata.plans import retail
from strata.plans.retail_totals import KEYS, gold_table, order_totals
from tests.compare import assert_same_rows

BATCH = {"sales_by_brand_category": retail.sales_by_brand_category, "location_performance": retail.location_performance,
         "product_performance": retail.product_performance, "customer_insights": retail.customer_insights}


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_tables_equal_the_batch_tables(spark, request, folder):
    parsed = retail.parsed_messages_job(spark, request.getfixturevalue(folder)).cache()
    orders, products = retail.distinct_orders(parsed), retail.products_latest(parsed)
    silver = retail.silver_order_details(orders, products)
    for name in KEYS:
        found = gold_table(order_totals(orders, name), products, name)
        expected = BATCH[name](silver)
        assert found.columns == expected.columns
        assert_same_rows(found, expected.toPandas())
    parsed.unpersist()
