"""The retail gold tables from partial totals, so a stream can keep them current.

A stream holds one row of totals per group, product and customer. Distinct
customers, products and places are then counted exactly over these rows,
without a set of them per group. Product fields are only joined when a table is
made, so every order counts with its product's latest name, brand and price, as
in the batch tables of ``strata.plans.retail``, which these equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.numeric import exact, round2
from strata.plans.retail import HIGH_VALUE, MEDIUM_VALUE, PRODUCT_COLUMNS, customer_table

# What identifies a row of totals for each table.
KEYS = {
    "sales_by_brand_category": ["product_id", "customer_id"],
    "location_performance": ["location", "product_id", "customer_id"],
    "product_performance": ["product_id", "customer_id", "location"],
    "customer_insights": ["customer_id", "customer_name", "location", "product_id"],
}


def order_totals(orders: DataFrame, table: str) -> DataFrame:
    """Totals of bronze orders per key of ``table``; works on batches and streams."""
    if table == "customer_insights":
        orders = orders.filter("customer_id IS NOT NULL AND order_timestamp_parsed IS NOT NULL")
    amount, quantity, discount = exact("total_amount"), F.col("quantity"), F.col("discount_pct")
    status = F.lower(F.trim("order_status"))
    return orders.groupBy(*KEYS[table]).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(status == "delivered").alias("delivered"), F.count_if(status == "pending").alias("pending"),
        F.sum(quantity).alias("quantity"), F.sum(amount).alias("amount"), F.count(amount).alias("amounts"),
        F.min("total_amount").alias("least"), F.max("total_amount").alias("most"),
        # An order's discount is its amount less quantity times the current price, where it has both.
        F.sum(F.when(quantity.isNotNull(), amount)).alias("charged"), F.sum(F.when(F.col("total_amount").isNotNull(), quantity)).alias("charged_quantity"),
        F.sum(exact(discount)).alias("discount"), F.count(exact(discount)).alias("discounts"),
        F.min("order_timestamp_parsed").alias("first"), F.max("order_timestamp_parsed").alias("last"))


def _sum(c: str) -> Column:
    return F.sum(c).cast("bigint")


def _total(c: str) -> Column:
    """The type of an exact sum over single rows, so quotients keep as many digits."""
    return F.sum(c).cast("decimal(32,6)")


def _mean(total: str, count: str) -> Column:
    return F.when(F.sum(count) > 0, _total(total) / F.sum(count))


def _discounts() -> Column:
    return round2(F.sum(F.col("charged") - F.col("charged_quantity") * exact("unit_price")))


def gold_table(totals: DataFrame, products: DataFrame, table: str) -> DataFrame:
    """The gold table ``table`` over all orders in ``totals``, with the products' current fields."""
    p = products.select(F.col("product_id").alias("__pid"), *PRODUCT_COLUMNS[1:])
    rows = totals.join(p, F.col("product_id") == F.col("__pid"), "left")
    revenue, count = round2(F.sum("amount")), _sum("orders").alias("order_count")
    mean = round2(_mean("amount", "amounts")).alias("avg_order_value")

    def distinct(c: str, name: str) -> Column:
        return F.countDistinct(c).alias(name)

    if table == "sales_by_brand_category":
        return rows.groupBy("brand", "category").agg(
            count, _sum("quantity").alias("total_quantity"), revenue.alias("total_revenue"), mean, round2(exact(F.min("least"))).alias("min_order_value"),
            round2(exact(F.max("most"))).alias("max_order_value"), distinct("customer_id", "unique_customers"), _discounts().alias("total_discounts"))
    if table == "location_performance":
        return rows.groupBy("location").agg(
            count, revenue.alias("total_revenue"), mean, _sum("quantity").alias("total_items_sold"), distinct("customer_id", "unique_customers"),
            distinct("product_name", "unique_products"), distinct("brand", "unique_brands"), _sum("delivered").alias("delivered_orders"),
            _sum("pending").alias("pending_orders"), round2(F.sum("delivered").cast("decimal(20,0)") * 100 / F.sum("orders")).alias("delivery_rate_pct"))
    if table == "product_performance":
        price = F.first(exact("unit_price"))
        return rows.groupBy("product_id", "product_name", "brand", "category", "base_price").agg(
            count, _sum("quantity").alias("total_quantity_sold"), revenue.alias("total_revenue"), round2(price).alias("avg_unit_price"),
            round2(price).alias("min_unit_price"), round2(price).alias("max_unit_price"), distinct("customer_id", "unique_customers"),
            distinct("location", "locations_sold"), round2(_mean("discount", "discounts") * 100).alias("avg_discount_pct"),
            _discounts().alias("total_discount_amount"),
            round2(F.when(F.sum("quantity") != 0, _total("amount") / F.sum("quantity"))).alias("revenue_per_unit"))
    return customer_table(rows.groupBy("customer_id", "customer_name", "location").agg(
        count, F.sum("amount").alias("__spend"), mean, _sum("quantity").alias("total_items"), F.min("first").alias("first_order_date"),
        F.max("last").alias("last_order_date"), distinct("product_name", "unique_products"),
        round2(F.coalesce(_total("discount"), F.lit(0)) * 100 / F.sum("orders")).alias("avg_discount_pct"),
        F.array_sort(F.collect_set("brand")).alias("brands_purchased"), F.array_sort(F.collect_set("category")).alias("categories_purchased")),
        HIGH_VALUE, MEDIUM_VALUE)
