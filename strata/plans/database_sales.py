"""Monthly sales from copies of a shop database's order and customer tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.numeric import exact_sum
from strata.session import ensure_utc
from strata.sources.database import SourceTable
from strata.sources.incremental import DatabaseCopy
from strata.sources.stored import StoredTable


def monthly_sales(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per order month, territory and kind of customer: orders, shipped orders, customers and amount due.

    ``customer_kind`` is 'store' or 'person', and NULL for orders whose
    customer the customer table doesn't have. The inputs hold one row per key.
    """
    kinds = customers.select(F.col("CustomerID").alias("known"), F.when(F.col("StoreID").isNull(), "person").otherwise("store").alias("customer_kind"))
    return (orders.join(kinds, F.col("CustomerID") == F.col("known"), "left")
            .groupBy(F.trunc("OrderDate", "month").alias("order_month"), F.col("TerritoryID").alias("territory_id"), "customer_kind")
            .agg(F.count(F.lit(1)).alias("order_count"), F.count("ShipDate").alias("shipped_count"),
                 F.countDistinct("CustomerID").alias("customer_count"), exact_sum("TotalDue").cast("double").alias("total_due")))


def run_sales(spark: SparkSession, extracts: list[tuple[datetime, SourceTable, str]], workspace: str,
              bounds: tuple[datetime, datetime], ranges: int = 8, system: str = "shop") -> DataFrame:
    """Load the extracts that are new, oldest first, and rewrite the monthly sales if there were any.

    ``extracts`` holds time, source and 'orders' or 'customers'. ``bounds`` and
    ``ranges`` say how the reads are spread over time; they never change the result.
    """
    ensure_utc(spark)
    copies = {"orders": DatabaseCopy(spark, workspace, "orders", ["SalesOrderID"]),
              "customers": DatabaseCopy(spark, workspace, "customers", ["CustomerID"])}
    loaded = [copies[kind].load_extract(source, at, system, "ModifiedDate", bounds, ranges)
              for at, source, kind in sorted(extracts, key=lambda e: (e[0], e[2]))]
    gold = StoredTable(spark, f"{workspace}/gold/monthly_sales")
    inputs = {name: copy.current.notes().get("loaded_until") for name, copy in copies.items()}
    if any(loaded) or gold.notes() != inputs:
        orders, customers = (copies[name].current.read() for name in ("orders", "customers"))
        if orders is None:
            raise ValueError("no extract of the orders has been loaded yet")
        if customers is None:
            customers = spark.createDataFrame([], "CustomerID long, StoreID long")
        gold.replace(monthly_sales(orders, customers), inputs)
    return gold.read()
