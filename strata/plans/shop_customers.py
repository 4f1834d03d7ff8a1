"""What customers of the shop do over time: who comes back, and which products they combine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.retail import parsed_messages_job
from strata.sources.sinks import materialize

# About as many of one customer's products meet each other in one task.
BASKET_PART = 500


def customer_retention(orders: DataFrame) -> DataFrame:
    """Per week of a first order and number of weeks later: how many of those customers ordered then.

    A customer's weeks are put together once (their number is bounded by the
    calendar), so late and repeated messages change nothing.
    """
    weeks = (orders.filter("customer_id IS NOT NULL AND order_timestamp_parsed IS NOT NULL").groupBy("customer_id")
             .agg(F.collect_set(F.trunc("order_timestamp_parsed", "week")).alias("weeks")))
    active = (weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
              .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_week"))
    return (active.withColumn("cohort_size", size)
            .select("cohort_week", "weeks_later", "cohort_size", "active_customers",
                    (F.col("active_customers") / F.col("cohort_size") * 100).alias("retention_pct")))


def products_bought_together(orders: DataFrame, basket_part: int = BASKET_PART) -> DataFrame:
    """Every pair of products that a customer bought, with the customers of both and of each, and the lift.

    A lift above 1 means that the products share more customers than chance
    would give them. Customers with many products have them split into parts;
    each two parts meet in a task of their own, so no customer is too large.
    """
    bought = materialize(orders.filter("customer_id IS NOT NULL AND product_id IS NOT NULL").select("customer_id", "product_id").distinct(),
                         "products-bought")
    customers = materialize(bought.groupBy(F.col("customer_id").alias("customer")).agg(F.ceil(F.count(F.lit(1)) / basket_part).alias("parts")), "baskets")
    placed = (bought.join(customers, F.col("customer_id") == F.col("customer"))
              .select("customer", "product_id", F.pmod(F.xxhash64("product_id"), "parts").alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other")))
    one = placed.select("customer", F.col("own").alias("x"), F.col("other").alias("y"), F.col("product_id").alias("product_a"))
    two = placed.select("customer", F.col("other").alias("x"), F.col("own").alias("y"), F.col("product_id").alias("product_b"))
    both = (one.join(two, ["customer", "x", "y"]).filter("product_a < product_b")
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("customers_both")))
    reach = materialize(bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")), "product-reach")
    chance = F.col("customers_a").cast("double") * F.col("customers_b") / F.lit(customers.count())
    return (both.join(reach.toDF("product_a", "customers_a"), "product_a").join(reach.toDF("product_b", "customers_b"), "product_b")
            .select("product_a", "product_b", "customers_both", "customers_a", "customers_b", (F.col("customers_both") / chance).alias("lift")))


def customer_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention over all landed order messages."""
    return customer_retention(parsed_messages_job(spark, tables_dir))


def bought_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product pairs over all landed order messages."""
    return products_bought_together(parsed_messages_job(spark, tables_dir))
