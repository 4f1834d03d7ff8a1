"""Each product's list price over time, rebuilt from order messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.catalog import read_table
from strata.operators.runs import runs_of_equal_values
from strata.session import ensure_utc
from strata.sources.envelope import parse_event_envelope


def product_price_history(parsed: DataFrame) -> DataFrame:
    """One row per product and unbroken run of one list price, in order of the orders' own times.

    Each message counts once, however often and in whatever order it arrived.
    A price that returns later starts a new period. ``valid_to`` is the start
    of the next period and NULL for the last.
    """
    priced = (parsed.filter("product_id IS NOT NULL AND base_price IS NOT NULL AND order_timestamp_parsed IS NOT NULL")
              .select("product_id", "base_price", F.col("order_timestamp_parsed").alias("ordered_at"), "sequence_number", "partition_id")
              .dropDuplicates(["partition_id", "sequence_number"]))
    runs = runs_of_equal_values(priced, "product_id", ["ordered_at", "sequence_number", "partition_id"], "base_price")
    return runs.select("product_id", F.col("run").alias("period"), "base_price", F.col("first.ordered_at").alias("valid_from"),
                       F.col("next_first.ordered_at").alias("valid_to"), F.col("rows").alias("message_count"))


def price_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price history of all landed messages."""
    ensure_utc(spark)
    return product_price_history(parse_event_envelope(read_table(spark, tables_dir, "order_messages")))
