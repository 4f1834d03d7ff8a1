"""Energy metering: meter readings → validated and enriched → daily usage and cost.

Bronze keeps every landed row as delivered (readings get a parsed reading
time and an ingestion stamp). Silver applies named rules to customers and
tariff plans and counts what each rule drops. Readings join customers
(inner, exact id) and plans (left), and only positive readings are kept.
Gold aggregates per customer, plan and day with exact decimal sums and
half-away-from-zero rounding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from strata.catalog import read_table
from strata.functions.numeric import RATE_TYPE, TOTAL_TYPE, exact, exact_avg, exact_sum, round2
from strata.functions.parsing import parse_iso_local_timestamp, parse_month_day_year
from strata.operators.quality import expect_or_drop, rule_failures
from strata.session import delete_at_exit, ensure_utc, work_path
from strata.sources.stored import StoredTable

READING_SCHEMA = StructType([
    StructField("customer_id", StringType()),
    StructField("kwh_reading", DoubleType()),
    StructField("metername", StringType()),
    StructField("raw_source", StringType()),
    StructField("timestamp", StringType()),
    StructField("source_file", StringType()),
])
PLAN_SCHEMA = StructType([
    StructField("plan_id", StringType()),
    StructField("plan_name", StringType()),
    StructField("rate_per_kwh", DoubleType()),
    StructField("effective_start_date", StringType()),
    StructField("effective_end_date", StringType()),
])
CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "email", "address", "city",
                    "state", "zip_code", "plan_id"]
CUSTOMER_SCHEMA = StructType([StructField(c, StringType()) for c in CUSTOMER_COLUMNS])

# Validation rules (SQL predicates; NULL fails).
CUSTOMER_RULES = {"valid_customer_id": "customer_id IS NOT NULL",
                  "valid_email": "email LIKE '%@%.%'"}
PLAN_RULES = {"valid_plan_id": "plan_id IS NOT NULL", "valid_rate": "rate_per_kwh > 0"}
READING_RULES = {"positive_kwh": "kwh_reading > 0"}

DAILY_KEYS = ["customer_id", "first_name", "last_name", "city", "state", "plan_id", "plan_name",
              "rate_per_kwh", "reading_date"]
PLAN_DAILY_KEYS = ["plan_id", "plan_name", "rate_per_kwh", "reading_date"]


# ----------------------------------------------------------------- bronze ----

def bronze_readings(raw: DataFrame) -> DataFrame:
    """Landed readings unchanged, plus ``reading_timestamp`` and ``ingestion_timestamp``."""
    return raw.select("customer_id", "kwh_reading", "metername", "raw_source", "timestamp",
                      parse_iso_local_timestamp("timestamp").alias("reading_timestamp"),
                      "source_file", F.current_timestamp().alias("ingestion_timestamp"))


def bronze_plans(raw: DataFrame) -> DataFrame:
    """Landed tariff rows unchanged, plus ``ingestion_timestamp``."""
    return raw.select(*PLAN_SCHEMA.fieldNames(), F.current_timestamp().alias("ingestion_timestamp"))


def bronze_customers(raw: DataFrame) -> DataFrame:
    """Landed customer rows, all nine columns unchanged and unstamped."""
    return raw.select(*CUSTOMER_COLUMNS)


# ----------------------------------------------------------------- silver ----

def silver_customers(bronze: DataFrame) -> DataFrame:
    """Customers with an id and a plausible email."""
    return expect_or_drop(bronze.select(*CUSTOMER_COLUMNS), CUSTOMER_RULES)


def silver_plans(bronze: DataFrame) -> DataFrame:
    """Plans with an id and a positive rate; effective dates parsed as M/d/yyyy."""
    kept = expect_or_drop(bronze, PLAN_RULES)
    return kept.select("plan_id", "plan_name", "rate_per_kwh",
                       parse_month_day_year("effective_start_date").alias("effective_start_date"),
                       parse_month_day_year("effective_end_date").alias("effective_end_date"))


def _joined_readings(readings: DataFrame, customers: DataFrame, plans: DataFrame) -> DataFrame:
    c = customers.select("customer_id", "first_name", "last_name", "email", "city", "state",
                         F.col("plan_id").alias("__customer_plan"))
    p = plans.select(F.col("plan_id").alias("__plan_key"), "plan_id", "plan_name", "rate_per_kwh",
                     "effective_start_date", "effective_end_date")
    r = readings.select("customer_id", "metername", "kwh_reading", "reading_timestamp")
    # No join hints: Spark broadcasts a side only when its measured size is
    # under spark.sql.autoBroadcastJoinThreshold (file statistics at
    # planning, shuffle statistics under adaptive execution) and otherwise
    # shuffles, where a customer holding a large share of the readings is
    # split by adaptive skew-join handling.
    with_customer = r.join(c, "customer_id", "inner")
    return with_customer.join(p, F.col("__customer_plan") == F.col("__plan_key"), "left")


def enrich_readings(readings: DataFrame, customers: DataFrame, plans: DataFrame) -> DataFrame:
    """Readings joined to validated customers (inner) and plans (left); kWh > 0 kept.

    ``plan_id`` comes from the plan side, so an unknown plan gives NULL.
    """
    joined = _joined_readings(readings, customers, plans)
    return expect_or_drop(joined, READING_RULES).select(
        "customer_id", "first_name", "last_name", "email", "city", "state", "plan_id", "plan_name",
        "rate_per_kwh", "effective_start_date", "effective_end_date", "metername", "kwh_reading",
        "reading_timestamp")


def rule_counts(readings: DataFrame, bronze_customer_rows: DataFrame, bronze_plan_rows: DataFrame) -> DataFrame:
    """Rows each named rule drops, per dataset (five rows)."""
    customers = silver_customers(bronze_customer_rows)
    plans = silver_plans(bronze_plan_rows)
    joined = _joined_readings(readings, customers, plans)
    return (rule_failures(bronze_customer_rows, CUSTOMER_RULES, "silver_customers")
            .unionByName(rule_failures(bronze_plan_rows, PLAN_RULES, "silver_plans"))
            .unionByName(rule_failures(joined, READING_RULES, "enriched_readings")))


# ------------------------------------------------------------------- gold ----

def _usage_measures(suffix: str = "") -> list:
    total = F.round(exact_sum("kwh_reading"), 2)
    return [
        total.cast("double").alias(f"total_kwh_daily{suffix}"),
        F.count("kwh_reading").cast("bigint").alias(f"num_readings_daily{suffix}"),
        round2(exact_avg("kwh_reading")).alias(f"avg_kwh_per_reading_daily{suffix}"),
        round2(total.cast(TOTAL_TYPE) * F.first(exact("rate_per_kwh", RATE_TYPE))).alias(f"calculated_cost_daily{suffix}"),
    ]


def daily_customer_usage(enriched: DataFrame) -> DataFrame:
    """Per customer, plan and reading date: total, count, mean and cost.

    The group keys include the rate, so ``first(rate)`` is the group's rate.
    Aggregation is partial per task before the shuffle, so a customer with a
    large share of readings costs no more than any other.
    """
    return (enriched.withColumn("reading_date", F.to_date("reading_timestamp"))
            .groupBy(*DAILY_KEYS).agg(*_usage_measures()))


def daily_plan_usage(enriched: DataFrame) -> DataFrame:
    """Per tariff plan and reading date: total, count, mean and cost (suffix ``_plan``)."""
    return (enriched.withColumn("reading_date", F.to_date("reading_timestamp"))
            .groupBy(*PLAN_DAILY_KEYS).agg(*_usage_measures("_plan")))


def peak_usage_rows(daily: DataFrame) -> DataFrame:
    """Every daily row whose total equals the highest daily total (ties included).

    The maximum is a one-row aggregate joined back by value.
    """
    peak = daily.agg(F.max("total_kwh_daily").alias("__peak"))
    return daily.join(peak, daily["total_kwh_daily"] == peak["__peak"], "inner").drop("__peak")


def energy_dashboard_series(daily: DataFrame, plan_name: str | None = None) -> DataFrame:
    """Dashboard series: mean kWh per reading by state; customer-days by plan name."""
    if plan_name is not None:
        daily = daily.filter(F.col("plan_name") == F.lit(plan_name))
    by_state = daily.groupBy(F.col("state").alias("label")).agg(
        F.avg("avg_kwh_per_reading_daily").cast("double").alias("value"))
    by_plan = daily.groupBy(F.col("plan_name").alias("label")).agg(
        F.count("customer_id").cast("double").alias("value"))
    return (by_state.select(F.lit("avg_kwh_by_state").alias("series"), "label", "value")
            .unionByName(by_plan.select(F.lit("customer_days_by_plan").alias("series"), "label", "value")))


def reading_quality_by_day(readings: DataFrame, bronze_customer_rows: DataFrame) -> DataFrame:
    """Per reading date (NULL when the time text does not parse): landed rows and their defects.

    Counts rows, unparsed times, non-positive or missing kWh, readings whose
    customer id matches no customer row exactly, and exact repeats (rows
    beyond the first copy). Known customer ids are a distinct, aggregated
    side of a left-semi check, so each reading is counted once.
    """
    known = bronze_customer_rows.select(F.col("customer_id").alias("__cid")).distinct() \
        .withColumn("__known", F.lit(True))
    r = readings.join(known, readings["customer_id"] == known["__cid"], "left")
    dated = r.withColumn("reading_date", F.to_date("reading_timestamp"))
    base = dated.groupBy("reading_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("reading_timestamp").isNull()).cast("bigint").alias("unparsed_time"),
        F.count_if(~F.coalesce(F.col("kwh_reading") > 0, F.lit(False))).cast("bigint").alias("nonpositive_kwh"),
        F.count_if(F.col("__known").isNull()).cast("bigint").alias("unknown_customer"))
    copies = (dated.groupBy("reading_date", "customer_id", "kwh_reading", "metername", "raw_source", "timestamp",
                            "source_file").agg(F.count(F.lit(1)).alias("__c"))
              .groupBy(F.col("reading_date").alias("__d")).agg(
                  F.sum(F.col("__c") - 1).cast("bigint").alias("repeated_rows")))
    return base.join(copies, base["reading_date"].eqNullSafe(copies["__d"]), "left").drop("__d")


# ------------------------------------------------------------- search text ----

def record_id() -> Column:
    """Customer id, '_', reading date as yyyyMMdd (NULL without a date)."""
    return F.when(F.col("reading_date").isNotNull(),
                  F.concat(F.col("customer_id"), F.lit("_"), F.date_format("reading_date", "yyyyMMdd")))


def record_key(daily: DataFrame) -> DataFrame:
    return daily.withColumn("record_id", record_id())


def usage_tier(total: str = "total_kwh_daily"):
    """'High' above 20 kWh, 'Medium' above 10, else 'Low' (NULL → 'Low')."""
    return (F.when(F.col(total) > 20, F.lit("High"))
            .when(F.col(total) > 10, F.lit("Medium")).otherwise(F.lit("Low")))


def _clause(template_parts: list, *required: str):
    """Text of a clause, or NULL when any required value is NULL (so it is skipped)."""
    cond = None
    for r in required:
        c = F.col(r).isNotNull()
        cond = c if cond is None else (cond & c)
    return F.when(cond, F.concat(*template_parts))


def search_text(daily: DataFrame, short: bool = False) -> DataFrame:
    """Add ``usage_tier`` and ``search_text``: one sentence describing the usage row.

    Clauses whose value is missing are left out, so the sentence is never
    NULL. ``short`` leaves out plan id, tier, rate and date.
    """
    def s(c: str):
        return F.col(c).cast("string")

    name = F.concat_ws(" ", F.col("first_name"), F.col("last_name"))
    clauses = [
        F.concat(F.lit("Customer "), F.coalesce(F.nullif(name, F.lit("")), s("customer_id"), F.lit("unknown"))),
        F.when(F.col("city").isNotNull() | F.col("state").isNotNull(),
               F.concat(F.lit("in "), F.concat_ws(", ", F.col("city"), F.col("state")))),
        _clause([F.lit("on plan "), s("plan_name")], "plan_name"),
    ]
    if not short:
        clauses.append(_clause([F.lit("(plan id "), s("plan_id"), F.lit(")")], "plan_id"))
        clauses.append(F.concat(F.lit("with "), usage_tier(), F.lit(" usage")))
    clauses.append(_clause([F.lit("used "), s("total_kwh_daily"), F.lit(" kWh")], "total_kwh_daily"))
    clauses.append(_clause([F.lit("costing $"), s("calculated_cost_daily")], "calculated_cost_daily"))
    if not short:
        clauses.append(_clause([F.lit("at $"), s("rate_per_kwh"), F.lit(" per kWh")], "rate_per_kwh"))
        clauses.append(_clause([F.lit("on "), F.date_format("reading_date", "yyyy-MM-dd")], "reading_date"))
    sentence = F.concat(F.concat_ws(" ", *clauses), F.lit("."))
    return daily.withColumn("usage_tier", usage_tier()).withColumn("search_text", sentence)


# ------------------------------------------------------------------- jobs ----

def _inputs(spark: SparkSession, tables_dir: str):
    ensure_utc(spark)
    readings = bronze_readings(read_table(spark, tables_dir, "meter_readings"))
    customers = bronze_customers(read_table(spark, tables_dir, "energy_customers"))
    plans = read_table(spark, tables_dir, "tariff_plans").select(*PLAN_SCHEMA.fieldNames())
    return readings, customers, plans


def enriched_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings, customers, plans = _inputs(spark, tables_dir)
    return enrich_readings(readings, silver_customers(customers), silver_plans(plans))


def daily_usage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily usage and cost per customer over the landed tables (batch)."""
    return daily_customer_usage(enriched_readings_job(spark, tables_dir))


def daily_plan_usage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_plan_usage(enriched_readings_job(spark, tables_dir))


def silver_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_customers(_inputs(spark, tables_dir)[1])


def silver_plans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_plans(_inputs(spark, tables_dir)[2])


def rule_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings, customers, plans = _inputs(spark, tables_dir)
    return rule_counts(readings, customers, plans)


def peak_usage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_usage_rows(daily_usage_job(spark, tables_dir))


def dashboard_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy_dashboard_series(daily_usage_job(spark, tables_dir))


def reading_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings, customers, _ = _inputs(spark, tables_dir)
    return reading_quality_by_day(readings, customers)


def record_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the daily usage table and add the record key to every stored row."""
    path = work_path(spark, "daily_usage")
    delete_at_exit(spark, path)
    table = StoredTable(spark, path)
    table.replace(daily_usage_job(spark, tables_dir))
    return table.add_column("record_id", record_id()).select("record_id", "customer_id", "reading_date")


def search_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_text(record_key(daily_usage_job(spark, tables_dir))).select(
        "record_id", "usage_tier", "search_text")
