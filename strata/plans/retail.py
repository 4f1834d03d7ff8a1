"""Retail orders: broker messages → bronze orders and products → silver order details → gold.

Bronze keeps every parsed message. Products hold, per product id, the
fields of its first message (``products_first``) or of its latest message
(``products_latest``, the table silver joins). Silver keeps one row per
distinct message (partition, sequence number) with an order id, joins the
product's current fields and derives time, money and quality fields. Gold
tables aggregate silver; the reporting views re-aggregate and rank gold.

Aggregations are grouped ``agg`` calls, which Spark computes partially in
every task before shuffling, so a popular product or brand does not
concentrate rows in one task. Distinct counts are exact
(``count(DISTINCT)``); in event-time windows of a stream, where Spark cannot
count distinct values, they are exact set sizes kept until the window closes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.catalog import read_table
from strata.functions.numeric import exact, exact_avg, exact_sum, round2
from strata.operators.facets import facet_counts
from strata.operators.merge import latest_per_key
from strata.operators.ranking import competition_rank, top_n
from strata.session import ensure_utc
from strata.sources.envelope import parse_event_envelope
from strata.sources.sinks import materialize, publish_view

BRONZE_ORDER_COLUMNS = ["order_id", "customer_id", "customer_name", "location", "product_id", "order_status",
                        "payment_method", "quantity", "discount_pct", "total_amount", "order_timestamp",
                        "order_timestamp_parsed", "event_time", "eventhub_offset", "sequence_number",
                        "partition_id", "bronze_timestamp"]
PRODUCT_COLUMNS = ["product_id", "product_name", "category", "brand", "base_price", "unit_price"]
MESSAGE_ORDER = ["event_time", "partition_id", "sequence_number"]

SILVER_COLUMNS = ["order_id", "customer_id", "customer_name", "location", "product_id", "product_name", "category",
                  "brand", "base_price", "unit_price", "order_status", "payment_method", "quantity", "discount_pct",
                  "total_amount", "order_timestamp", "order_date", "order_hour", "day_of_week", "line_total",
                  "discount_amount", "has_product_info", "is_valid_quantity", "is_valid_amount",
                  "data_quality_score", "partition_id", "sequence_number", "event_time", "silver_timestamp"]

HIGH_VALUE = 5000.0
MEDIUM_VALUE = 2000.0


def _distinct(c: str, streaming: bool = False) -> Column:
    if streaming:
        return F.size(F.collect_set(c)).cast("bigint")
    return F.countDistinct(c).cast("bigint")


# ----------------------------------------------------------------- bronze ----

def bronze_orders(parsed: DataFrame) -> DataFrame:
    """The order part of every parsed message (malformed bodies included)."""
    return parsed.select(*BRONZE_ORDER_COLUMNS)


def product_messages(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("product_id").isNotNull()).select(*PRODUCT_COLUMNS, *MESSAGE_ORDER)


def products_first(parsed: DataFrame) -> DataFrame:
    """Per product id, the product fields of the earliest message mentioning it."""
    return latest_per_key(product_messages(parsed), ["product_id"], MESSAGE_ORDER, latest=False) \
        .select(*PRODUCT_COLUMNS)


def products_latest(parsed: DataFrame) -> DataFrame:
    """Per product id, the product fields of the latest message mentioning it."""
    return latest_per_key(product_messages(parsed), ["product_id"], MESSAGE_ORDER, latest=True) \
        .select(*PRODUCT_COLUMNS)


# ----------------------------------------------------------------- silver ----

def distinct_orders(parsed: DataFrame) -> DataFrame:
    """One row per distinct message (partition, sequence number) that carries an order id."""
    return parsed.filter(F.col("order_id").isNotNull()).dropDuplicates(["partition_id", "sequence_number"])


def silver_order_details(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Enrich orders with their product's current fields and derived fields.

    ``discount_amount`` = total_amount − quantity × unit_price, using the
    product table's current unit price, so it is often negative; it is kept
    as defined. The product table is small after aggregation and adaptive
    execution broadcasts it at run time when it is.
    """
    o = orders.select("order_id", "customer_id", "customer_name", "location", F.col("product_id"),
                      "order_status", "payment_method", "quantity", "discount_pct", "total_amount",
                      F.col("order_timestamp_parsed").alias("order_timestamp"), "partition_id",
                      "sequence_number", "event_time")
    p = products.select(F.col("product_id").alias("__pid"), *PRODUCT_COLUMNS[1:])
    j = o.join(p, o["product_id"] == p["__pid"], "left")
    line_total = F.col("quantity") * F.col("unit_price")
    has_product = F.col("product_name").isNotNull()
    valid_qty = F.col("quantity") > 0
    valid_amt = F.col("total_amount") > 0
    score = F.when(F.col("quantity").isNotNull() & F.col("total_amount").isNotNull(),
                   has_product.cast("int") + valid_qty.cast("int") + valid_amt.cast("int"))
    return j.select(
        "order_id", "customer_id", "customer_name", "location", "product_id", "product_name", "category", "brand",
        "base_price", "unit_price", F.lower(F.trim("order_status")).alias("order_status"), "payment_method",
        "quantity", "discount_pct", "total_amount", "order_timestamp",
        F.to_date("order_timestamp").alias("order_date"), F.hour("order_timestamp").alias("order_hour"),
        F.dayofweek("order_timestamp").alias("day_of_week"), line_total.alias("line_total"),
        (F.col("total_amount") - line_total).alias("discount_amount"), has_product.alias("has_product_info"),
        valid_qty.alias("is_valid_quantity"), valid_amt.alias("is_valid_amount"),
        score.cast("int").alias("data_quality_score"), "partition_id", "sequence_number", "event_time",
        F.current_timestamp().alias("silver_timestamp"))


def order_quality_summary(silver: DataFrame) -> DataFrame:
    """One row: total, complete and incomplete orders, mean score, success rate."""
    return silver.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("has_product_info")).alias("complete_orders"),
        F.avg(exact("data_quality_score")).alias("__avg")
    ).select(
        F.col("total_orders").cast("bigint"), F.col("complete_orders").cast("bigint"),
        (F.col("total_orders") - F.col("complete_orders")).cast("bigint").alias("incomplete_orders"),
        round2(F.col("__avg")).alias("avg_quality_score"),
        F.when(F.col("total_orders") == 0, F.lit(0.0))
        .otherwise(round2(exact("complete_orders", "decimal(20,0)") * 100 / F.col("total_orders")))
        .alias("success_rate_pct"))


# ------------------------------------------------------------------- gold ----

def sales_by_brand_category(silver: DataFrame) -> DataFrame:
    """Per brand and category: orders, quantity, revenue statistics, customers, discounts."""
    return silver.groupBy("brand", "category").agg(
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        round2(exact_sum("total_amount")).alias("total_revenue"),
        round2(exact_avg("total_amount")).alias("avg_order_value"),
        round2(exact(F.min("total_amount"))).alias("min_order_value"),
        round2(exact(F.max("total_amount"))).alias("max_order_value"),
        _distinct("customer_id").alias("unique_customers"),
        round2(exact_sum("discount_amount")).alias("total_discounts"))


def location_performance(silver: DataFrame) -> DataFrame:
    """Per location: orders, revenue, items, distinct reach, delivery counts and rate."""
    delivered = F.count_if(F.col("order_status") == "delivered")
    return silver.groupBy("location").agg(
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        round2(exact_sum("total_amount")).alias("total_revenue"),
        round2(exact_avg("total_amount")).alias("avg_order_value"),
        F.sum("quantity").cast("bigint").alias("total_items_sold"),
        _distinct("customer_id").alias("unique_customers"),
        _distinct("product_name").alias("unique_products"),
        _distinct("brand").alias("unique_brands"),
        delivered.cast("bigint").alias("delivered_orders"),
        F.count_if(F.col("order_status") == "pending").cast("bigint").alias("pending_orders"),
        round2(delivered.cast("decimal(20,0)") * 100 / F.count(F.lit(1))).alias("delivery_rate_pct"))


def product_performance(silver: DataFrame) -> DataFrame:
    """Per product: orders, units, revenue, unit prices, reach, discounts, revenue per unit."""
    revenue = exact_sum("total_amount")
    qty = F.sum("quantity")
    return silver.groupBy("product_id", "product_name", "brand", "category", "base_price").agg(
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        qty.cast("bigint").alias("total_quantity_sold"),
        round2(revenue).alias("total_revenue"),
        round2(exact_avg("unit_price")).alias("avg_unit_price"),
        round2(exact(F.min("unit_price"))).alias("min_unit_price"),
        round2(exact(F.max("unit_price"))).alias("max_unit_price"),
        _distinct("customer_id").alias("unique_customers"),
        _distinct("location").alias("locations_sold"),
        round2(F.avg(exact("discount_pct") * 100)).alias("avg_discount_pct"),
        round2(exact_sum("discount_amount")).alias("total_discount_amount"),
        round2(F.when(qty != 0, revenue / qty)).alias("revenue_per_unit"))


def customer_insights(silver: DataFrame, high: float = HIGH_VALUE, medium: float = MEDIUM_VALUE) -> DataFrame:
    """Per customer (id, name, location): spend, reach, tenure and value segment.

    The segment compares the exact, unrounded spend with the thresholds.
    """
    spend = exact_sum("total_amount")
    agg = (silver.filter(F.col("customer_id").isNotNull() & F.col("order_timestamp").isNotNull())
           .groupBy("customer_id", "customer_name", "location").agg(
               F.count(F.lit(1)).cast("bigint").alias("order_count"),
               spend.alias("__spend"),
               round2(exact_avg("total_amount")).alias("avg_order_value"),
               F.sum("quantity").cast("bigint").alias("total_items"),
               F.min("order_timestamp").alias("first_order_date"),
               F.max("order_timestamp").alias("last_order_date"),
               _distinct("product_name").alias("unique_products"),
               round2(F.avg(exact(F.coalesce(F.col("discount_pct"), F.lit(0.0)))) * 100).alias("avg_discount_pct"),
               F.array_sort(F.collect_set("brand")).alias("brands_purchased"),
               F.array_sort(F.collect_set("category")).alias("categories_purchased")))
    return customer_table(agg, high, medium)


def customer_table(totals: DataFrame, high: float, medium: float) -> DataFrame:
    """The customer table from its totals (``__spend``: the exact amount spent)."""
    # The brand and category sets are built anyway; their sizes are the
    # distinct counts, which saves two distinct-aggregation expansions.
    segment = (F.when(F.col("__spend") >= F.lit(high), F.lit("High Value"))
               .when(F.col("__spend") >= F.lit(medium), F.lit("Medium Value")).otherwise(F.lit("Low Value")))
    return totals.select(
        "customer_id", "customer_name", "location", "order_count", round2(F.col("__spend")).alias("total_spent"),
        "avg_order_value", "total_items", "first_order_date", "last_order_date",
        F.datediff(F.to_date("last_order_date"), F.to_date("first_order_date")).cast("int").alias("days_as_customer"),
        "unique_products", F.size("brands_purchased").cast("bigint").alias("unique_brands"),
        F.size("categories_purchased").cast("bigint").alias("unique_categories"), "avg_discount_pct",
        "brands_purchased",
        "categories_purchased", segment.alias("customer_segment"))


def daily_summary_measures(streaming: bool = False) -> list[Column]:
    return [
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        round2(exact_sum("total_amount")).alias("daily_revenue"),
        round2(exact_avg("total_amount")).alias("avg_order_value"),
        F.sum("quantity").cast("bigint").alias("items_sold"),
        _distinct("customer_id", streaming).alias("unique_customers"),
        _distinct("product_name", streaming).alias("unique_products"),
        round2(exact(F.max("total_amount"))).alias("highest_order"),
        round2(exact(F.min("total_amount"))).alias("lowest_order"),
    ]


def daily_order_summary(silver: DataFrame) -> DataFrame:
    """Per UTC calendar day of order time, location and category."""
    return (silver.filter(F.col("order_timestamp").isNotNull())
            .groupBy(F.to_date("order_timestamp").alias("day"), "location", "category")
            .agg(*daily_summary_measures()))


# ----------------------------------------------------------------- views ----

def top_brands(sales: DataFrame) -> DataFrame:
    """Per brand: summed revenue, orders and (per-category) customers; revenue per order."""
    agg = sales.groupBy("brand").agg(
        F.sum(exact("total_revenue")).alias("__rev"),
        F.sum("order_count").cast("bigint").alias("total_orders"),
        F.sum("unique_customers").cast("bigint").alias("total_customers"))
    return agg.select("brand", F.col("__rev").cast("double").alias("total_revenue"), "total_orders",
                      "total_customers",
                      round2(F.when(F.col("total_orders") != 0, F.col("__rev") / F.col("total_orders")))
                      .alias("avg_order_value"))


def category_summary(sales: DataFrame) -> DataFrame:
    """Per category: summed revenue, orders, items, customers; unweighted mean order value."""
    return sales.groupBy("category").agg(
        F.sum(exact("total_revenue")).cast("double").alias("total_revenue"),
        F.sum("order_count").cast("bigint").alias("total_orders"),
        F.sum("total_quantity").cast("bigint").alias("total_items"),
        F.sum("unique_customers").cast("bigint").alias("total_customers"),
        round2(F.avg(exact("avg_order_value"))).alias("avg_order_value"))


def business_totals(sales: DataFrame) -> DataFrame:
    """One row of totals over the brand-category table."""
    return sales.agg(
        F.sum("order_count").cast("bigint").alias("total_orders"),
        F.sum(exact("total_revenue")).cast("double").alias("total_revenue"),
        F.sum("unique_customers").cast("bigint").alias("total_customers"),
        F.sum(exact("total_discounts")).cast("double").alias("total_discounts"),
        F.avg("avg_order_value").cast("double").alias("avg_order_value"))


def order_breakdown(df: DataFrame, keys: list[str], measures: dict[str, Column],
                    order: list[Column] | None = None) -> DataFrame:
    """An ad hoc report: ``measures`` (name → aggregate) per distinct ``keys``, optionally ordered."""
    out = df.groupBy(*keys).agg(*[m.alias(name) for name, m in measures.items()])
    return out.orderBy(*order) if order else out


def order_breakdowns(silver: DataFrame) -> DataFrame:
    """Order counts, revenue and quantity by brand, category, hour and location, stacked.

    Each row is exploded into its four (breakdown, value) pairs and grouped
    once, so the four breakdowns share one scan and one shuffle.
    """
    pairs = F.array(*[F.struct(F.lit(name).alias("breakdown"), value.cast("string").alias("group_value"))
                      for name, value in [("brand", F.col("brand")), ("category", F.col("category")),
                                          ("hour", F.col("order_hour")), ("location", F.col("location"))]])
    return (silver.select(F.explode(pairs).alias("__p"), "total_amount", "quantity")
            .groupBy(F.col("__p.breakdown").alias("breakdown"), F.col("__p.group_value").alias("group_value"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("order_count"),
                 round2(exact_sum("total_amount")).alias("revenue"),
                 F.sum("quantity").cast("bigint").alias("quantity")))


def hourly_sales_dashboard(silver: DataFrame) -> DataFrame:
    """Per date, hour, category, brand and location: sales and latest silver update."""
    return silver.groupBy("order_date", "order_hour", "category", "brand", "location").agg(
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        round2(exact_sum("total_amount")).alias("total_revenue"),
        round2(exact_avg("total_amount")).alias("avg_order_value"),
        F.sum("quantity").cast("bigint").alias("items_sold"),
        F.max("silver_timestamp").alias("last_updated"))


def sales_on_date(hourly: DataFrame, as_of=None) -> DataFrame:
    """Orders, revenue and last update per category and brand on the day ``as_of``, or else on the latest day present."""
    if as_of is None:
        latest = hourly.agg(F.max("order_date").alias("day"))
    else:
        latest = hourly.sparkSession.range(1).select(F.lit(as_of).cast("date").alias("day"))
    return (hourly.join(F.broadcast(latest), F.col("order_date") == F.col("day"))
            .groupBy("category", "brand").agg(
                F.sum("order_count").cast("bigint").alias("orders"),
                round2(F.sum(exact("total_revenue"))).alias("revenue"),
                F.max("last_updated").alias("last_update")))


def retail_dashboard_series(categories: DataFrame, locations: DataFrame, location: str | None = None) -> DataFrame:
    """Chart series: revenue and items by category; orders, revenue and items by location."""
    if location is not None:
        locations = locations.filter(F.col("location") == F.lit(location))

    def series(df: DataFrame, name: str, label: str, value: str) -> DataFrame:
        return df.select(F.lit(name).alias("series"), F.col(label).alias("label"),
                         F.col(value).cast("double").alias("value"))

    return (series(categories, "revenue_by_category", "category", "total_revenue")
            .unionByName(series(categories, "items_by_category", "category", "total_items"))
            .unionByName(series(locations, "orders_by_location", "location", "order_count"))
            .unionByName(series(locations, "revenue_by_location", "location", "total_revenue"))
            .unionByName(series(locations, "items_by_location", "location", "total_items_sold")))


def location_ranking(locations: DataFrame) -> DataFrame:
    """Locations ranked by revenue (ties share a rank), revenue per order, delivery rate."""
    ranked = competition_rank(locations, "total_revenue", "revenue_rank")
    return ranked.select(
        "location", "total_revenue", "order_count", "revenue_rank",
        round2(F.when(F.col("order_count") != 0, exact("total_revenue") / F.col("order_count")))
        .alias("avg_order_value"), "delivery_rate_pct")


def product_ranking(products: DataFrame) -> DataFrame:
    """Products ranked independently by revenue and by quantity; revenue per unit."""
    ranked = competition_rank(competition_rank(products, "total_revenue", "revenue_rank"),
                              "total_quantity_sold", "quantity_rank")
    qty = F.col("total_quantity_sold")
    return ranked.select(
        "product_id", "product_name", "brand", "category", "base_price", "total_revenue", "total_quantity_sold",
        "revenue_rank", "quantity_rank",
        round2(F.when(qty != 0, exact("total_revenue") / qty)).alias("revenue_per_unit"))


def customer_segments(insights: DataFrame) -> DataFrame:
    """Per value segment: counts, means, revenue and share of all revenue.

    The share divides by the total over all segments, a one-row aggregate
    broadcast to the (at most three) segment rows.
    """
    seg = insights.groupBy("customer_segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("customer_count"),
        round2(F.avg(exact("total_spent"))).alias("avg_spent"),
        round2(F.avg(exact("order_count", "decimal(20,0)"))).alias("avg_orders"),
        round2(F.avg(exact("avg_order_value"))).alias("avg_order_value"),
        F.sum(exact("total_spent")).alias("__rev"))
    total = insights.agg(F.sum(exact("total_spent")).alias("__all")).withColumn("__k", F.lit(1))
    seg = seg.withColumn("__k", F.lit(1))
    return seg.join(F.broadcast(total), "__k", "inner").select(
        "customer_segment", "customer_count", "avg_spent", "avg_orders", "avg_order_value",
        round2(F.col("__rev")).alias("total_revenue"),
        round2(F.when(F.col("__all") != 0, F.col("__rev") * 100 / F.col("__all"))).alias("revenue_contribution_pct"))


def discount_analysis(products: DataFrame) -> DataFrame:
    """Discounted products with discount totals and discount share of gross revenue."""
    denom = exact("total_revenue") + exact("total_discount_amount")
    return products.filter(F.col("avg_discount_pct") > 0).select(
        "product_id", "product_name", "brand", "category", "avg_discount_pct", "total_discount_amount",
        "total_revenue",
        round2(F.when(denom != 0, exact("total_discount_amount") * 100 / denom)).alias("discount_rate_pct"))


def vip_customers(insights: DataFrame) -> DataFrame:
    """High-value customers with spend, orders and brand and category counts."""
    return insights.filter(F.col("customer_segment") == "High Value").select(
        "customer_id", "customer_name", "location", "total_spent", "order_count",
        F.size("brands_purchased").cast("int").alias("brands_count"),
        F.size("categories_purchased").cast("int").alias("categories_count"))


def brand_location_matrix(sales: DataFrame, locations: DataFrame, min_revenue: float = 1000.0) -> DataFrame:
    """Every brand-category pair above ``min_revenue`` against every location.

    The result has one row per pair by definition. Locations are split into
    as many blocks as tasks can run at once; each brand row is repeated once per block and joined on the block id, so the pairing is a
    partitioned equi-join whose tasks are bounded by the block size.
    """
    brands = sales.filter(F.col("total_revenue") > F.lit(min_revenue)).select(
        "brand", "category", F.col("total_revenue").alias("brand_revenue"))
    blocks = sales.sparkSession.sparkContext.defaultParallelism
    locs = locations.select("location", F.col("total_revenue").alias("location_revenue")) \
        .withColumn("__block", F.pmod(F.xxhash64("location"), F.lit(blocks)))
    brands = brands.withColumn("__block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    pairs = brands.join(locs, "__block", "inner")
    return pairs.select(
        "brand", "category", "location", "brand_revenue", "location_revenue",
        round2(F.when(F.col("location_revenue") != 0,
                      exact("brand_revenue") * 100 / exact("location_revenue"))).alias("revenue_share_pct"))


def latest_orders(silver: DataFrame, k: int = 10) -> DataFrame:
    """The k most recent orders by order time (NULL last), ranked 1..k."""
    order = [F.col("order_timestamp").desc_nulls_last(), F.col("partition_id").asc_nulls_last(),
             F.col("sequence_number").desc_nulls_last()]
    top = top_n(silver, order, k, rank_col="rank")
    return top.select("rank", "order_id", "customer_id", "product_name", "total_amount", "order_status",
                      "order_timestamp")


def top_customers(silver: DataFrame, k: int = 20) -> DataFrame:
    """The k customers with the largest unrounded spend, ranked 1..k."""
    agg = (silver.filter(F.col("customer_id").isNotNull())
           .groupBy("customer_id", "customer_name", "location").agg(
               F.count(F.lit(1)).cast("bigint").alias("order_count"),
               exact_sum("total_amount").alias("__spend"),
               round2(exact_avg("total_amount")).alias("avg_order_value")))
    order = [F.col("__spend").desc_nulls_last(), F.col("customer_id").asc_nulls_last(),
             F.col("customer_name").asc_nulls_last(), F.col("location").asc_nulls_last()]
    top = top_n(agg, order, k, rank_col="rank")
    return top.select("rank", "customer_id", "customer_name", "location", "order_count",
                      round2(F.col("__spend")).alias("total_spent"), "avg_order_value")


def approx_customer_reach(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per location: exact orders and HyperLogLog++ estimates of distinct reach.

    ``rsd`` is the sketch's relative standard deviation; 1% keeps estimates
    well inside 10% of the exact counts while using a few kilobytes of
    state per group.
    """
    def estimate(c: str) -> Column:
        # A distinct count never exceeds the number of non-NULL values.
        return F.least(F.approx_count_distinct(c, rsd), F.count(c)).cast("bigint")

    return silver.groupBy("location").agg(
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        estimate("customer_id").alias("approx_customers"),
        estimate("product_name").alias("approx_products"),
        estimate("brand").alias("approx_brands"))


def order_current_status(orders: DataFrame) -> DataFrame:
    """Per order id: its latest status and how many distinct messages it had.

    Some orders get a later message with a new status; this is the
    current-state view of the order stream (latest by enqueue time, then
    partition and sequence number). Built with ``max_by`` so a busy order
    never concentrates rows in one task.
    """
    keyed = distinct_orders(orders).select(
        "order_id", F.lower(F.trim("order_status")).alias("order_status"), "customer_id", *MESSAGE_ORDER)
    latest = F.max_by(F.struct("order_status", "customer_id"), F.struct(*MESSAGE_ORDER))
    return keyed.groupBy("order_id").agg(
        latest.alias("__l"), F.count(F.lit(1)).cast("bigint").alias("messages"),
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen")
    ).select("order_id", F.col("__l.order_status").alias("order_status"),
             F.col("__l.customer_id").alias("customer_id"), "messages", "first_seen", "last_seen")


# ------------------------------------------------------------------- jobs ----

def parsed_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return parse_event_envelope(read_table(spark, tables_dir, "order_messages"))


def bronze_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the landed messages once and store them as the bronze table.

    Orders and products both read the stored bronze rows, so each body is
    decoded once, and their filters become plain column predicates pushed
    into the Parquet scan.
    """
    return materialize(parsed_messages_job(spark, tables_dir), "bronze_order_events")


def silver_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver order details over the landed messages (batch)."""
    parsed = bronze_job(spark, tables_dir)
    return silver_order_details(distinct_orders(parsed), products_latest(parsed))


def bronze_orders_job(spark, tables_dir):
    return bronze_orders(parsed_messages_job(spark, tables_dir))


def products_first_job(spark, tables_dir):
    return products_first(parsed_messages_job(spark, tables_dir))


def products_latest_job(spark, tables_dir):
    return products_latest(parsed_messages_job(spark, tables_dir))


def quality_summary_job(spark, tables_dir):
    return order_quality_summary(silver_job(spark, tables_dir))


def sales_job(spark, tables_dir):
    return sales_by_brand_category(silver_job(spark, tables_dir))


def locations_job(spark, tables_dir):
    return location_performance(silver_job(spark, tables_dir))


def products_job(spark, tables_dir):
    return product_performance(silver_job(spark, tables_dir))


def insights_job(spark, tables_dir):
    return customer_insights(silver_job(spark, tables_dir))


def daily_summary_job(spark, tables_dir):
    return daily_order_summary(silver_job(spark, tables_dir))


def top_brands_job(spark, tables_dir):
    return top_brands(sales_job(spark, tables_dir))


def category_summary_job(spark, tables_dir):
    return category_summary(sales_job(spark, tables_dir))


def business_totals_job(spark, tables_dir):
    return business_totals(sales_job(spark, tables_dir))


def breakdowns_job(spark, tables_dir):
    return order_breakdowns(silver_job(spark, tables_dir))


def hourly_dashboard_job(spark, tables_dir):
    """The hourly dashboard, published as a session view (a rerun replaces it)."""
    return publish_view(hourly_sales_dashboard(silver_job(spark, tables_dir)), "hourly_sales_dashboard")


def sales_on_date_job(spark, tables_dir, as_of=None):
    return sales_on_date(hourly_dashboard_job(spark, tables_dir), as_of)


def dashboard_series_job(spark, tables_dir):
    silver = silver_job(spark, tables_dir)
    return retail_dashboard_series(category_summary(sales_by_brand_category(silver)), location_performance(silver))


def facet_counts_job(spark, tables_dir, facet: str = "brand", filters: dict | None = None):
    """Brand facet under an active category filter (the dashboard's default view)."""
    return facet_counts(silver_job(spark, tables_dir), facet,
                        filters if filters is not None else {"category": "Electronics"})


def location_ranking_job(spark, tables_dir):
    return location_ranking(locations_job(spark, tables_dir))


def product_ranking_job(spark, tables_dir):
    return product_ranking(products_job(spark, tables_dir))


def customer_segments_job(spark, tables_dir):
    return customer_segments(insights_job(spark, tables_dir))


def discount_analysis_job(spark, tables_dir):
    return discount_analysis(products_job(spark, tables_dir))


def vip_customers_job(spark, tables_dir):
    return vip_customers(insights_job(spark, tables_dir))


def brand_location_matrix_job(spark, tables_dir):
    silver = silver_job(spark, tables_dir)
    return brand_location_matrix(sales_by_brand_category(silver), location_performance(silver))


def latest_orders_job(spark, tables_dir):
    return latest_orders(silver_job(spark, tables_dir))


def top_customers_job(spark, tables_dir):
    return top_customers(silver_job(spark, tables_dir))


def order_status_job(spark, tables_dir):
    return order_current_status(parsed_messages_job(spark, tables_dir))


def approx_reach_job(spark, tables_dir):
    return approx_customer_reach(silver_job(spark, tables_dir))
