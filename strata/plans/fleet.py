"""How many trips each vendor has under way at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.trips import fact_job


def peak_trips_under_way(fact: DataFrame) -> DataFrame:
    """Per pickup date and vendor: trips, the most of them under way at a pickup, and when that was first reached.

    Trips from earlier days count while they last. Starts and ends are first
    summed per second, so a vendor's day has at most 86,400 rows however many
    trips it has. What a day takes over from those before it raises all its
    counts alike; it is added at the end from one row per vendor and day.
    """
    trips = fact.filter("pickup_datetime < dropoff_datetime").distinct()
    change = F.array(F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("by")), F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("by")))
    moments = (trips.select("vendor_id", F.explode(change).alias("e")).groupBy("vendor_id", F.col("e.at").alias("at"))
               .agg(F.sum("e.by").alias("change"), F.count_if(F.col("e.by") > 0).alias("started")))
    so_far = Window.partitionBy("vendor_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    level = F.when(F.col("started") > 0, F.struct("level", (-F.unix_micros("at")).alias("early"), "at"))
    days = (moments.withColumn("day", F.to_date("at")).withColumn("level", F.sum("change").over(so_far))
            .groupBy("vendor_id", "day").agg(F.sum("change").alias("change"), F.sum("started").alias("trip_count"), F.max(level).alias("peak")))
    before = Window.partitionBy("vendor_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return (days.withColumn("taken_over", F.coalesce(F.sum("change").over(before), F.lit(0))).filter("trip_count > 0")
            .select(F.col("day").alias("pickup_date"), "vendor_id", "trip_count",
                    (F.col("peak.level") + F.col("taken_over")).alias("peak_trips"), F.col("peak.at").alias("peak_at")))


def peak_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peaks over all landed trips."""
    return peak_trips_under_way(fact_job(spark, tables_dir))
