"""Taxi trips: landed CSV rows → trip fact and lookup dimensions → reporting queries.

The fact parses pickup and drop-off text once (24-hour short form, else
12-hour long form, else NULL), renames the keys, and derives the pickup date
and duration. Dimensions are small fixed lookups (vendor, rate code,
payment type, trip type, location) and a calendar; their size is fixed by
construction, so joins to them are broadcast hash joins and the fact is
never shuffled for a join. Date ranges are ``[start, end)`` on pickup date.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType
from pyspark.sql.window import Window

from strata.catalog import read_table
from strata.functions.numeric import round2, round2_sum_nan_aware, round_to, sum_nan_aware
from strata.functions.parsing import parse_trip_time
from strata.operators.ranking import top_n
from strata.operators.stats import exact_medians
from strata.session import ensure_utc, work_path
from strata.sources.sinks import file_ranges, write_clustered

TRIP_COLUMNS = StructType([
    StructField("VendorID", IntegerType()), StructField("lpep_pickup_datetime", StringType()),
    StructField("lpep_dropoff_datetime", StringType()), StructField("store_and_fwd_flag", StringType()),
    StructField("RatecodeID", IntegerType()), StructField("PULocationID", IntegerType()),
    StructField("DOLocationID", IntegerType()), StructField("passenger_count", IntegerType()),
    StructField("trip_distance", DoubleType()), StructField("fare_amount", DoubleType()),
    StructField("extra", DoubleType()), StructField("mta_tax", DoubleType()),
    StructField("tip_amount", DoubleType()), StructField("tolls_amount", DoubleType()),
    StructField("ehail_fee", DoubleType()), StructField("improvement_surcharge", DoubleType()),
    StructField("total_amount", DoubleType()), StructField("payment_type", IntegerType()),
    StructField("trip_type", IntegerType()), StructField("congestion_surcharge", DoubleType()),
])

# Lookup values: (id, name, code or description).
VENDORS = [(1, "Creative Mobile Technologies, LLC", "CMT"), (2, "VeriFone Inc.", "VTS")]
RATE_CODES = [(1, "Standard rate", "Standard"), (2, "JFK", "JFK Airport"), (3, "Newark", "Newark Airport"),
              (4, "Nassau or Westchester", "Nassau/Westchester"), (5, "Negotiated fare", "Negotiated"),
              (6, "Group ride", "Group")]
PAYMENT_TYPES = [(1, "Credit card", "CC"), (2, "Cash", "CASH"), (3, "No charge", "NC"), (4, "Dispute", "DIS"),
                 (5, "Unknown", "UNK"), (6, "Voided trip", "VOID")]
TRIP_TYPES = [(1, "Street-hail", "Street"), (2, "Dispatch", "Dispatch")]
# Locations are the 265 taxi zones, named "Zone <id>" with an unknown borough.
LOCATION_COUNT = 265
# Days that the stored date dimension covers unless told otherwise (inclusive).
CALENDAR_START = dt.date(2023, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)

# Default report windows: all days.
ALL_FROM = dt.date(1000, 1, 1)
ALL_UNTIL = dt.date(9999, 12, 31)


# ------------------------------------------------------------- dimensions ----

def lookup_dimensions(spark: SparkSession) -> dict[str, DataFrame]:
    """Vendor, rate code, payment type, trip type and location lookups, with ``created_at``."""
    now = F.current_timestamp().alias("created_at")

    def table(rows, cols):
        return spark.createDataFrame(rows, cols).select("*", now)

    location = (spark.range(1, LOCATION_COUNT + 1)
                .select(F.col("id").cast("int").alias("location_id"),
                        F.concat(F.lit("Zone "), F.col("id").cast("string")).alias("zone_name"),
                        F.lit("Unknown").alias("borough"), now))
    return {
        "vendor": table(VENDORS, "vendor_id int, vendor_name string, vendor_code string"),
        "ratecode": table(RATE_CODES, "ratecode_id int, ratecode_name string, ratecode_description string"),
        "payment_type": table(PAYMENT_TYPES, "payment_type_id int, payment_type_name string, payment_type_code string"),
        "trip_type": table(TRIP_TYPES, "trip_type_id int, trip_type_name string, trip_type_description string"),
        "location": location,
    }


def calendar_attributes(day: Column) -> dict[str, Column]:
    """What the date dimension says about a day; weekdays count from Monday = 1, weeks are ISO."""
    dow = (F.weekday(day) + 1).cast("int")
    return {"year": F.year(day), "quarter": F.quarter(day), "month": F.month(day), "month_name": F.date_format(day, "MMMM"),
            "day": F.dayofmonth(day), "day_of_week": dow, "day_name": F.date_format(day, "EEEE"),
            "week_of_year": F.weekofyear(day), "is_weekend": F.when(dow >= 6, 1).when(dow < 6, 0)}


def date_dimension(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day in [start, end]."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
    return (days.withColumns(calendar_attributes(F.col("date")))
            .select("*", F.lit(0).alias("is_holiday"), F.current_timestamp().alias("created_at")))


class Star:
    """The trip fact with its dimensions, broadcast for joins (fixed, small sizes)."""

    def __init__(self, fact: DataFrame):
        spark = fact.sparkSession
        self.fact = fact
        dims = lookup_dimensions(spark)
        self.vendor = F.broadcast(dims["vendor"])
        self.ratecode = F.broadcast(dims["ratecode"])
        self.payment = F.broadcast(dims["payment_type"])
        self.trip_type = F.broadcast(dims["trip_type"])
        self.location = F.broadcast(dims["location"])

    def with_vendor(self, df: DataFrame, how: str = "inner") -> DataFrame:
        return df.join(self.vendor.select("vendor_id", "vendor_name"), "vendor_id", how)

    def with_payment(self, df: DataFrame, how: str = "inner") -> DataFrame:
        return df.join(self.payment.select("payment_type_id", "payment_type_name"), "payment_type_id", how)

    def with_trip_type(self, df: DataFrame, how: str = "inner") -> DataFrame:
        return df.join(self.trip_type.select("trip_type_id", "trip_type_name"), "trip_type_id", how)

    def with_ratecode(self, df: DataFrame, how: str = "inner") -> DataFrame:
        return df.join(self.ratecode.select("ratecode_id", "ratecode_name"), "ratecode_id", how)

    def with_dates(self, df: DataFrame, how: str = "inner", cols=("day_name", "is_weekend")) -> DataFrame:
        """Calendar attributes of the pickup date, for any year; an inner join drops rows without a date."""
        known = df if how == "left" else df.filter("pickup_date IS NOT NULL")
        attributes = calendar_attributes(F.col("pickup_date"))
        return known.withColumns({c: attributes[c] for c in cols}) if cols else known


# ------------------------------------------------------------------- fact ----

def trip_fact(bronze: DataFrame) -> DataFrame:
    """Parse times once, rename keys, derive pickup date and duration (minutes)."""
    pickup = parse_trip_time("lpep_pickup_datetime")
    dropoff = parse_trip_time("lpep_dropoff_datetime")
    staged = bronze.select("*", pickup.alias("pickup_datetime"), dropoff.alias("dropoff_datetime"))
    duration = (F.unix_timestamp("dropoff_datetime") - F.unix_timestamp("pickup_datetime")) / 60.0
    return staged.select(
        F.col("VendorID").alias("vendor_id"), F.col("RatecodeID").alias("ratecode_id"),
        F.col("PULocationID").alias("pickup_location_id"), F.col("DOLocationID").alias("dropoff_location_id"),
        F.col("payment_type").alias("payment_type_id"), F.col("trip_type").alias("trip_type_id"),
        "pickup_datetime", "dropoff_datetime", F.to_date("pickup_datetime").alias("pickup_date"),
        duration.cast("double").alias("trip_duration_minutes"), "passenger_count", "trip_distance", "fare_amount",
        "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
        "congestion_surcharge", "store_and_fwd_flag", "source_file")


def latest_pickup(bronze: DataFrame) -> DataFrame:
    """Freshness: the latest parsed pickup time, and how many pickup texts do not parse."""
    parsed = parse_trip_time("lpep_pickup_datetime")
    return bronze.agg(F.max(parsed).alias("latest_pickup"),
                      F.count_if(parsed.isNull()).cast("bigint").alias("unparsed_rows"))


def _between(start, end) -> Column:
    return (F.col("pickup_date") >= F.lit(start).cast("date")) & (F.col("pickup_date") < F.lit(end).cast("date"))


def _since(since) -> Column:
    return F.col("pickup_date") >= F.lit(since).cast("date")


def trips_enriched(star: Star) -> DataFrame:
    """Every fact row with all dimension attributes (six left joins and the calendar)."""
    f = star.fact
    loc = star.location
    pu = loc.select(F.col("location_id").alias("pickup_location_id"), F.col("zone_name").alias("pickup_zone"),
                    F.col("borough").alias("pickup_borough"))
    do = loc.select(F.col("location_id").alias("dropoff_location_id"), F.col("zone_name").alias("dropoff_zone"),
                    F.col("borough").alias("dropoff_borough"))
    j = star.with_vendor(f, "left")
    j = star.with_ratecode(j, "left")
    j = star.with_payment(j, "left")
    j = star.with_trip_type(j, "left")
    j = star.with_dates(j, "left")
    j = j.join(pu, "pickup_location_id", "left").join(do, "dropoff_location_id", "left")
    return j.select("vendor_id", "vendor_name", "ratecode_id", "ratecode_name", "payment_type_id",
                    "payment_type_name", "trip_type_id", "trip_type_name", "pickup_datetime", "pickup_date",
                    "day_name", "is_weekend", "pickup_location_id", "pickup_zone", "pickup_borough",
                    "dropoff_location_id", "dropoff_zone", "dropoff_borough", "trip_distance",
                    "trip_duration_minutes", "total_amount", "tip_amount")


def star_join_summary(star: Star, since=ALL_FROM, k: int = 20) -> DataFrame:
    """Trips, revenue and mean distance by date, vendor, payment and trip type; first k rows."""
    f = star.fact.filter(_since(since))
    j = star.with_trip_type(star.with_payment(star.with_vendor(f)))
    agg = j.groupBy("pickup_date", "vendor_id", "payment_type_id", "trip_type_id", "vendor_name",
                    "payment_type_name", "trip_type_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("trip_count"),
        F.sum("total_amount").alias("total_revenue"), F.avg("trip_distance").alias("avg_distance"))
    order = [F.col("pickup_date").asc(), F.col("total_revenue").desc_nulls_last(), F.col("vendor_id").asc(),
             F.col("payment_type_id").asc(), F.col("trip_type_id").asc()]
    return top_n(agg, order, k, rank_col="rank").select(
        "rank", "pickup_date", "vendor_id", "vendor_name", "payment_type_name", "trip_type_name", "trip_count",
        "total_revenue", "avg_distance")


def top_routes(star: Star, since=ALL_FROM, min_trips: int = 10, k: int = 50) -> DataFrame:
    """Busiest routes between different zones since a date (non-equi filter, two location joins)."""
    f = star.fact.filter(_since(since) & (F.col("pickup_location_id") != F.col("dropoff_location_id")))
    loc = star.location
    pu = loc.select(F.col("location_id").alias("pickup_location_id"), F.col("zone_name").alias("pickup_zone"),
                    F.col("borough").alias("pickup_borough"))
    do = loc.select(F.col("location_id").alias("dropoff_location_id"), F.col("zone_name").alias("dropoff_zone"),
                    F.col("borough").alias("dropoff_borough"))
    j = f.join(pu, "pickup_location_id").join(do, "dropoff_location_id")
    agg = (j.groupBy("pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough").agg(
        F.count(F.lit(1)).cast("bigint").alias("trip_count"), F.sum("total_amount").alias("total_revenue"),
        F.avg("trip_distance").alias("avg_distance"), F.avg("trip_duration_minutes").alias("avg_duration"),
        F.avg("total_amount").alias("avg_fare"))
        .filter(F.col("trip_count") >= min_trips))
    order = [F.col("trip_count").desc(), F.col("pickup_zone").asc(), F.col("dropoff_zone").asc(),
             F.col("pickup_borough").asc(), F.col("dropoff_borough").asc()]
    return top_n(agg, order, k, rank_col="rank").select(
        "rank", "pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough", "trip_count", "total_revenue",
        "avg_distance", "avg_duration", "avg_fare")


def daily_vendor_revenue(star: Star, start=ALL_FROM, end=ALL_UNTIL) -> DataFrame:
    f = star.fact.filter(_between(start, end))
    j = star.with_dates(star.with_vendor(f), cols=("day_name",))
    return j.groupBy(F.col("pickup_date").alias("date"), "day_name", "vendor_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("trip_count"), F.sum("total_amount").alias("daily_revenue"),
        F.avg("trip_distance").alias("avg_distance"), F.avg("trip_duration_minutes").alias("avg_duration"))


def payment_analysis(star: Star, since=ALL_FROM) -> DataFrame:
    j = star.with_payment(star.fact.filter(_since(since)))
    tips = F.count_if(F.col("tip_amount") > 0)
    return j.groupBy("payment_type_id", "payment_type_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("trip_count"), F.sum("total_amount").alias("total_revenue"),
        F.avg("total_amount").alias("avg_fare"), F.avg("tip_amount").alias("avg_tip"),
        F.avg("trip_distance").alias("avg_distance"), tips.cast("bigint").alias("tips_given"),
        round2(tips.cast("decimal(20,0)") * 100 / F.count(F.lit(1))).alias("tip_percentage"))


def _hourly(star: Star, start, end) -> DataFrame:
    f = star.fact.filter(_between(start, end))
    return star.with_dates(f, cols=("day_name",)).withColumn("pickup_hour", F.hour("pickup_datetime"))


def hourly_trip_patterns(star: Star, start=ALL_FROM, end=ALL_UNTIL) -> DataFrame:
    """Per pickup hour and weekday: trips, mean fare and distance, exact median fare."""
    j = _hourly(star, start, end)
    keys = ["pickup_hour", "day_name"]
    base = j.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("trip_count"),
                                F.avg("total_amount").alias("avg_fare"), F.avg("trip_distance").alias("avg_distance"))
    med = exact_medians(j, keys, {"median_fare": "total_amount"})
    return _attach(base, med, keys).select(*keys, "trip_count", "avg_fare", "avg_distance", "median_fare")


def approx_hourly_fare_median(star: Star, start=ALL_FROM, end=ALL_UNTIL, accuracy: int = 10_000) -> DataFrame:
    """As ``hourly_trip_patterns`` with a bounded-memory median (rank error ≤ 1/accuracy)."""
    j = _hourly(star, start, end)
    return j.groupBy("pickup_hour", "day_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("trip_count"), F.avg("total_amount").alias("avg_fare"),
        F.avg("trip_distance").alias("avg_distance"),
        F.percentile_approx("total_amount", 0.5, accuracy).cast("double").alias("approx_median_fare"))


def _attach(base: DataFrame, extra: DataFrame, keys) -> DataFrame:
    """Left-join per-group results computed from the same input (NULL-safe on the keys)."""
    renamed = extra.select(*[F.col(k).alias(f"__x_{k}") for k in keys],
                           *[c for c in extra.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"__x_{k}")) for k in keys))
    return base.join(renamed, cond, "left").drop(*[f"__x_{k}" for k in keys])


def vendor_revenue(star: Star, after=dt.date(2022, 12, 31)) -> DataFrame:
    j = star.with_vendor(star.fact.filter(F.col("pickup_date") > F.lit(after).cast("date")))
    return j.groupBy("vendor_id", "vendor_name").agg(F.count(F.lit(1)).cast("bigint").alias("trip_count"),
                                                    F.sum("total_amount").alias("total_revenue"))


def vendor_payment_slice(star: Star, vendor: int = 2, payment: int | None = None, start=ALL_FROM,
                         end=ALL_UNTIL) -> DataFrame:
    """One vendor (and optionally one payment type): filters on the clustering columns."""
    cond = _between(start, end) & (F.col("vendor_id") == F.lit(vendor))
    if payment is not None:
        cond = cond & (F.col("payment_type_id") == F.lit(payment))
    j = star.with_payment(star.with_vendor(star.fact.filter(cond)))
    return j.groupBy("pickup_date", "vendor_id", "vendor_name", "payment_type_id", "payment_type_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("trip_count"), F.sum("total_amount").alias("total_revenue"),
        F.avg("trip_distance").alias("avg_distance"))


def long_trips_by_ratecode(star: Star, min_distance: float = 10.0) -> DataFrame:
    j = star.with_ratecode(star.fact.filter(F.col("trip_distance") > F.lit(min_distance)))
    return j.groupBy("ratecode_id", "ratecode_name").agg(F.count(F.lit(1)).cast("bigint").alias("trip_count"),
                                                        F.avg("trip_distance").alias("avg_distance"))


def weekend_split(star: Star, start=ALL_FROM, end=ALL_UNTIL) -> DataFrame:
    j = star.with_dates(star.fact.filter(_between(start, end)), cols=("is_weekend",))
    day_type = F.when(F.col("is_weekend") == 1, F.lit("Weekend")).otherwise(F.lit("Weekday"))
    return j.groupBy(day_type.alias("day_type")).agg(
        F.count(F.lit(1)).cast("bigint").alias("trip_count"), F.sum("total_amount").alias("total_revenue"),
        F.avg("total_amount").alias("avg_fare"), F.avg("trip_distance").alias("avg_distance"),
        F.avg("trip_duration_minutes").alias("avg_duration"), F.avg("tip_amount").alias("avg_tip"))


def trip_type_comparison(star: Star, since=ALL_FROM) -> DataFrame:
    """Street-hail against dispatch per vendor, with exact medians of fare and distance."""
    j = star.with_vendor(star.with_trip_type(star.fact.filter(_since(since))))
    keys = ["trip_type_id", "vendor_id"]
    base = j.groupBy("trip_type_id", "trip_type_name", "vendor_id", "vendor_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("trip_count"), F.sum("total_amount").alias("total_revenue"),
        F.avg("trip_distance").alias("avg_distance"), F.avg("trip_duration_minutes").alias("avg_duration"))
    med = exact_medians(j, keys, {"median_fare": "total_amount", "median_distance": "trip_distance"})
    return _attach(base, med, keys).select("trip_type_id", "trip_type_name", "vendor_id", "vendor_name",
                                           "trip_count", "total_revenue", "avg_distance", "avg_duration",
                                           "median_fare", "median_distance")


def trip_daily_summary(star: Star) -> DataFrame:
    """Gold: trips per day and vendor with calendar attributes."""
    j = star.with_dates(star.with_vendor(star.fact), cols=("year", "month", "day_name", "is_weekend"))
    return j.groupBy("pickup_date", "year", "month", "day_name", "is_weekend", "vendor_id", "vendor_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("trip_count"), F.sum("total_amount").alias("total_revenue"),
        F.avg("total_amount").alias("avg_fare"), F.sum("trip_distance").alias("total_distance"),
        F.avg("trip_distance").alias("avg_distance"), F.avg("trip_duration_minutes").alias("avg_duration_minutes"),
        F.sum("tip_amount").alias("total_tips"))


def trip_payment_summary(star: Star) -> DataFrame:
    """Gold: trips per day and payment type with tips."""
    j = star.with_dates(star.with_payment(star.fact), cols=())
    return j.groupBy("pickup_date", "payment_type_id", "payment_type_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("trip_count"), F.sum("total_amount").alias("total_revenue"),
        F.avg("total_amount").alias("avg_fare"), F.sum("tip_amount").alias("total_tips"),
        F.avg("tip_amount").alias("avg_tip"), F.count_if(F.col("tip_amount") > 0).cast("bigint").alias("trips_with_tip"))


def running_vendor_revenue(star: Star, start=ALL_FROM, end=ALL_UNTIL) -> DataFrame:
    """Daily revenue per vendor with a running total and a seven-row moving mean.

    The window is partitioned by vendor over daily rows, so each partition
    holds one row per day of that vendor.
    """
    j = star.with_vendor(star.fact.filter(_between(start, end)))
    daily = j.groupBy("vendor_id", "vendor_name", "pickup_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("daily_trips"), F.sum("total_amount").alias("daily_revenue"))
    w = Window.partitionBy("vendor_id").orderBy("pickup_date")
    return daily.select(
        "vendor_id", "vendor_name", "pickup_date", "daily_trips", "daily_revenue",
        F.sum("daily_revenue").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running_revenue"),
        F.avg("daily_revenue").over(w.rowsBetween(-6, 0)).alias("moving_avg_revenue_7"))


def _text(c: Column) -> Column:
    return c.cast("string")


def _decimal_text(c: Column) -> Column:
    """Plain decimal text of a double (NaN and infinities keep their names)."""
    special = F.isnan(c) | (c == float("inf")) | (c == float("-inf"))
    return F.when(special, c.cast("string")).otherwise(c.cast("decimal(38,12)").cast("string"))


def star_statistics(fact: DataFrame) -> DataFrame:
    """Two text rows: totals and means of the fact, and its pickup date range."""
    s = fact.agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("vendor_id").alias("v"), F.countDistinct("pickup_date").alias("d"),
        F.sum("trip_distance").alias("dist"), F.sum("total_amount").alias("rev"),
        F.avg("trip_distance").alias("adist"), F.avg("total_amount").alias("afare"),
        F.avg("trip_duration_minutes").alias("adur"), F.min("pickup_date").alias("lo"),
        F.max("pickup_date").alias("hi"))
    null = F.lit(None).cast("string")
    totals = s.select(F.lit("totals").alias("row_type"), _text(F.col("n")).alias("total_trips"),
                      _text(F.col("v")).alias("unique_vendors"), _text(F.col("d")).alias("unique_days"),
                      _decimal_text(F.col("dist")).alias("total_distance"),
                      _decimal_text(F.col("rev")).alias("total_revenue"),
                      _decimal_text(F.col("adist")).alias("avg_distance"),
                      _decimal_text(F.col("afare")).alias("avg_fare"),
                      _decimal_text(F.col("adur")).alias("avg_duration"), null.alias("date_range"))
    date_range = s.select(F.lit("date_range").alias("row_type"), *[null.alias(c) for c in totals.columns[1:-1]],
                          F.concat(F.date_format("lo", "yyyy-MM-dd"), F.lit(" to "),
                                   F.date_format("hi", "yyyy-MM-dd")).alias("date_range"))
    return totals.unionByName(date_range)


def revenue_dashboard_metrics(star: Star, start=ALL_FROM, end=ALL_UNTIL) -> DataFrame:
    """Metric rows (metric, value, breakdown) over one daily aggregate and one vendor aggregate."""
    j = star.with_vendor(star.fact.filter(_between(start, end)))
    daily = j.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("rev"),
                                         F.avg("total_amount").alias("fare"))
    overall = daily.agg(F.sum("n").cast("double").alias("total_trips"), F.sum("rev").alias("total_revenue"),
                        F.avg("n").alias("avg_daily_trips"), F.avg("fare").alias("avg_daily_fare"))
    stacked = overall.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in ["total_trips", "total_revenue", "avg_daily_trips", "avg_daily_fare"]])).alias("m")) \
        .select("m.metric", "m.value", F.lit(None).cast("string").alias("breakdown"))
    vendors = j.groupBy("vendor_name").agg(F.count(F.lit(1)).cast("double").alias("value")).select(
        F.lit("trips_by_vendor").alias("metric"), "value", F.col("vendor_name").alias("breakdown"))
    return stacked.unionByName(vendors)


def monitoring_metrics(star: Star) -> DataFrame:
    """Seven (metric, value) rows: fact size, day span, revenue, trips per day, dimension sizes."""
    f = star.fact
    s = f.agg(F.count(F.lit(1)).alias("fact_rows"),
              F.datediff(F.max("pickup_date"), F.min("pickup_date")).alias("day_span"),
              round2_sum_nan_aware("total_amount").alias("total_revenue"),
              round_to(F.try_divide(F.count(F.lit(1)).cast("decimal(20,0)"),
                                    F.countDistinct("pickup_date")), 0).alias("trips_per_day"))
    dims = lookup_dimensions(f.sparkSession)
    metric_names = ["fact_rows", "day_span", "total_revenue", "trips_per_day"]
    first = s.select(F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                                         for m in metric_names])).alias("m")).select("m.metric", "m.value")

    def count_of(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("double").alias("value")).select(F.lit(name).alias("metric"), "value")

    return (first.unionByName(count_of("vendor_rows", dims["vendor"]))
            .unionByName(count_of("payment_type_rows", dims["payment_type"]))
            .unionByName(count_of("location_rows", dims["location"])))


def trip_zone_heatmap(fact: DataFrame) -> DataFrame:
    """Trips and revenue per pickup zone and hour; a NULL hour holds trips without a readable time."""
    zone = F.col("pickup_location_id")
    return (fact.groupBy("pickup_location_id", F.hour("pickup_datetime").alias("pickup_hour"))
            .agg(F.count(F.lit(1)).alias("trip_count"), sum_nan_aware("total_amount").alias("total_revenue"))
            .select("pickup_location_id", F.when(zone.between(1, LOCATION_COUNT), F.concat(F.lit("Zone "), zone.cast("string"))).alias("pickup_zone"),
                    "pickup_hour", "trip_count", "total_revenue"))


def trip_dimension_coverage(fact: DataFrame) -> DataFrame:
    """Per dimension and id: how many trips use it, and whether the dimension lists it.

    Reports join trips to the dimensions, so trips with an id that no
    dimension lists (NULL included) are missing there.
    """
    dims = lookup_dimensions(fact.sparkSession)
    used = {"vendor": "vendor_id", "ratecode": "ratecode_id", "payment_type": "payment_type_id", "trip_type": "trip_type_id",
            "pickup_location": "pickup_location_id", "dropoff_location": "dropoff_location_id"}
    ids = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(c).alias("member_id")) for d, c in used.items()]))
    counts = fact.select(ids.alias("u")).select("u.*").groupBy("dimension", "member_id").agg(F.count(F.lit(1)).alias("n"))

    def members(dimension: str) -> DataFrame:
        table = dims["location" if dimension.endswith("_location") else dimension]
        return table.select(F.lit(dimension).alias("d"), F.col(table.columns[0]).cast("int").alias("i"), F.col(table.columns[1]).alias("member_name"))

    listed = reduce(DataFrame.unionAll, map(members, used))
    return (counts.join(listed, (F.col("dimension") == F.col("d")) & (F.col("member_id") == F.col("i")), "full_outer")
            .select(F.coalesce("dimension", "d").alias("dimension"), F.coalesce("member_id", "i").alias("member_id"), "member_name",
                    F.col("i").isNotNull().alias("is_member"), F.coalesce("n", F.lit(0)).alias("trip_count")))


# ------------------------------------------------------------------- jobs ----

def fact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return trip_fact(read_table(spark, tables_dir, "trip_records"))


def star_job(spark: SparkSession, tables_dir: str) -> Star:
    return Star(fact_job(spark, tables_dir))


def latest_pickup_job(spark, tables_dir):
    ensure_utc(spark)
    return latest_pickup(read_table(spark, tables_dir, "trip_records"))


def trips_enriched_job(spark, tables_dir):
    return trips_enriched(star_job(spark, tables_dir))


def star_join_summary_job(spark, tables_dir):
    return star_join_summary(star_job(spark, tables_dir))


def top_routes_job(spark, tables_dir):
    return top_routes(star_job(spark, tables_dir))


def daily_vendor_revenue_job(spark, tables_dir):
    return daily_vendor_revenue(star_job(spark, tables_dir))


def payment_analysis_job(spark, tables_dir):
    return payment_analysis(star_job(spark, tables_dir))


def hourly_patterns_job(spark, tables_dir):
    return hourly_trip_patterns(star_job(spark, tables_dir))


def approx_hourly_median_job(spark, tables_dir):
    return approx_hourly_fare_median(star_job(spark, tables_dir))


def vendor_revenue_job(spark, tables_dir):
    return vendor_revenue(star_job(spark, tables_dir))


def vendor_payment_slice_job(spark, tables_dir):
    return vendor_payment_slice(star_job(spark, tables_dir))


def long_trips_job(spark, tables_dir):
    return long_trips_by_ratecode(star_job(spark, tables_dir))


def weekend_split_job(spark, tables_dir):
    return weekend_split(star_job(spark, tables_dir))


def trip_type_comparison_job(spark, tables_dir):
    return trip_type_comparison(star_job(spark, tables_dir))


def trip_daily_summary_job(spark, tables_dir):
    return trip_daily_summary(star_job(spark, tables_dir))


def trip_payment_summary_job(spark, tables_dir):
    return trip_payment_summary(star_job(spark, tables_dir))


def running_revenue_job(spark, tables_dir):
    return running_vendor_revenue(star_job(spark, tables_dir))


def star_statistics_job(spark, tables_dir):
    return star_statistics(fact_job(spark, tables_dir))


def revenue_dashboard_job(spark, tables_dir):
    return revenue_dashboard_metrics(star_job(spark, tables_dir))


def monitoring_metrics_job(spark, tables_dir):
    return monitoring_metrics(star_job(spark, tables_dir))


def zone_heatmap_job(spark, tables_dir):
    return trip_zone_heatmap(fact_job(spark, tables_dir))


def dimension_coverage_job(spark, tables_dir):
    return trip_dimension_coverage(fact_job(spark, tables_dir))


CLUSTER_COLUMNS = ["pickup_date", "vendor_id", "payment_type_id"]


def clustered_fact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the fact clustered by date, vendor and payment type; summarise the table read back.

    The per-file pickup_date ranges are stored beside the table
    (``<table>_file_ranges``) to show how much a date filter can skip.
    """
    target = work_path(spark, "trip_fact_clustered")
    write_clustered(fact_job(spark, tables_dir), target, CLUSTER_COLUMNS)
    file_ranges(spark, target, "pickup_date").write.mode("overwrite").parquet(f"{target}_file_ranges")
    return (spark.read.parquet(target).groupBy(*CLUSTER_COLUMNS)
            .agg(F.count(F.lit(1)).cast("bigint").alias("trip_count"),
                 F.sum("total_amount").alias("total_revenue")))
