"""What each customer's energy would have cost under every tariff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.catalog import read_table
from strata.plans import energy
from strata.plans.billing import DAY_TYPE, contracted_plans, rates_in_force, usage_by_day
from strata.session import ensure_utc
from strata.sources.sinks import materialize


def compare_tariffs(readings: DataFrame, customers: DataFrame, plans: DataFrame) -> DataFrame:
    """One row per customer with readings and plan: energy, cost under the plan, and its ratio to the own plan's cost.

    A plan without a rate for some of the readings has no cost. Rates are
    looked up once per plan and day of the calendar; a customer's days then
    meet all plans of their date in one join.
    """
    usage = materialize(usage_by_day(readings).join(contracted_plans(customers).withColumnRenamed("plan_id", "own_plan"), F.col("customer_id") == F.col("known_id")),
                        "usage-by-day")
    # The calendar times the tariff catalogue: neither grows with the readings.
    offers = usage.select("day").distinct().crossJoin(plans.select("plan_id").distinct())
    rates = rates_in_force(offers, plans).select(F.col("plan_id").alias("p"), F.col("day").alias("d"), "rate")
    by_day = (offers.join(rates, (F.col("plan_id") == F.col("p")) & (F.col("day") == F.col("d")), "left")
              .groupBy("day").agg(F.collect_list(F.struct("plan_id", "rate")).alias("offers")))
    total = (usage.join(by_day, "day").select("*", F.inline("offers")).groupBy("customer_id", "own_plan", "plan_id").agg(
        F.sum("kwh").cast("double").alias("total_kwh"),
        F.coalesce(F.sum(F.when(F.col("rate").isNull(), F.col("readings"))), F.lit(0)).alias("unrated_count"),
        F.sum(F.col("kwh").cast(DAY_TYPE) * F.col("rate")).cast("double").alias("rated_cost")))
    own = F.coalesce(F.col("plan_id") == F.col("own_plan"), F.lit(False))
    own_cost = F.max(F.when(F.col("is_own_plan"), F.col("cost"))).over(Window.partitionBy("customer_id"))
    return (total.select("customer_id", "plan_id", own.alias("is_own_plan"), "total_kwh", "unrated_count",
                         F.when(F.col("unrated_count") == 0, F.col("rated_cost")).alias("cost"))
            .withColumn("cost_ratio", F.col("cost") / own_cost))


def tariff_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comparison over all landed readings."""
    ensure_utc(spark)
    readings = energy.bronze_readings(read_table(spark, tables_dir, "meter_readings"))
    return compare_tariffs(readings, read_table(spark, tables_dir, "energy_customers"), energy.silver_plans(read_table(spark, tables_dir, "tariff_plans")))
