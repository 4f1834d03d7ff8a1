"""Incremental retail job: broker envelopes → bronze orders and products → silver → gold and views.

Envelopes are read from the earliest position (here: landed Parquet files of
broker records; on a cluster, ``readStream.format("kafka")`` with the same
columns). Orders are stored without product fields, each message once: a
redelivered copy carries the same enqueue time, so a batch is compared with
the stored messages of its own enqueue dates only, however late it comes.
Products are merged per micro-batch. Silver is rebuilt from these tables at the
end of every run; four gold tables are kept current from totals in stream state
and rewritten on every trigger. All hold each product's latest fields and do
not depend on how messages are split into runs. The daily summary is also kept
as an append-only stream of closed days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

from strata.catalog import read_table
from strata.plans import retail
from strata.plans.retail_totals import KEYS, gold_table, order_totals
from strata.session import delete_at_exit, ensure_utc, folder_exists, work_path
from strata.sources.envelope import malformed_bodies, parse_event_envelope
from strata.sources.files import append_stream, parquet_file_stream, run_to_completion
from strata.sources.sinks import publish_view
from strata.sources.stored import StoredTable
from strata.streaming.state import daily_window_stream, late_rows, latest_version, maintain_aggregate, upsert_stream

ENVELOPE_SCHEMA = StructType([
    StructField("body", BinaryType()), StructField("enqueuedTime", TimestampType()),
    StructField("offset", StringType()), StructField("sequenceNumber", LongType()),
    StructField("partition", StringType()),
])
MESSAGE_KEY = ["partition_id", "sequence_number"]

GOLD = [*KEYS, "daily_order_summary"]


def paths(workspace: str) -> dict[str, str]:
    w = workspace.rstrip("/")
    out = {
        "bronze_orders": f"{w}/bronze/orders",
        "products_latest": f"{w}/bronze/products_latest",
        "products_first": f"{w}/bronze/products_first",
        "malformed": f"{w}/bronze/malformed_counts",
        "orders": f"{w}/bronze/distinct_orders",
        "silver": f"{w}/silver/order_details",
        "daily_stream": f"{w}/gold/daily_order_summary_stream",
        "late_rows": f"{w}/gold/daily_order_summary_late_rows",
        "views": f"{w}/views",
        "totals": f"{w}/gold/_totals",
        "checkpoints": f"{w}/_checkpoints",
    }
    out.update({name: f"{w}/gold/{name}" for name in GOLD})
    return out


def ingest_bronze(spark: SparkSession, landing: str, workspace: str) -> None:
    ensure_utc(spark)
    p = paths(workspace)
    ck = p["checkpoints"]
    parsed = parse_event_envelope(parquet_file_stream(spark, landing, ENVELOPE_SCHEMA))
    products = retail.product_messages(parsed)
    cols = retail.PRODUCT_COLUMNS
    queries = [
        append_stream(retail.bronze_orders(parsed), p["bronze_orders"], f"{ck}/bronze_orders"),
        upsert_stream(products, p["products_latest"], f"{ck}/products_latest", ["product_id"],
                      retail.MESSAGE_ORDER, cols, latest=True),
        maintain_aggregate(parsed, retail.products_first, p["products_first"], f"{ck}/products_first"),
    ]
    for q in queries:
        run_to_completion(q)
    malformed_bodies(spark.read.schema(ENVELOPE_SCHEMA).parquet(landing)).write.mode("overwrite").parquet(p["malformed"])


def products_table(spark: SparkSession, workspace: str) -> DataFrame:
    version = latest_version(spark, paths(workspace)["products_latest"])
    if version is None:
        return spark.createDataFrame([], "product_id string, product_name string, category string, brand string, "
                                         "base_price double, unit_price double")
    return spark.read.parquet(version).select(*retail.PRODUCT_COLUMNS)


def store_distinct_orders(spark: SparkSession, workspace: str) -> None:
    """Append each new order message once, partitioned by enqueue date.

    A batch writes to partitions of its own, which a repeated batch replaces.
    """
    p = paths(workspace)
    stream = spark.readStream.schema(spark.read.parquet(p["bronze_orders"]).schema).parquet(p["bronze_orders"])

    def store(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        fresh = retail.distinct_orders(batch).withColumns(
            {"enqueue_date": F.coalesce(F.to_date("event_time").cast("string"), F.lit("none")), "batch": F.lit(batch_id)})
        if folder_exists(session, p["orders"]):
            dates = [r[0] for r in fresh.select("enqueue_date").distinct().collect()]
            stored = session.read.schema(fresh.schema).parquet(p["orders"]).filter(
                F.col("enqueue_date").isin(dates) & (F.col("batch") < batch_id))
            fresh = fresh.join(stored.select(*MESSAGE_KEY), MESSAGE_KEY, "left_anti").select(*fresh.columns)
        (fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("enqueue_date", "batch").parquet(p["orders"]))

    run_to_completion(stream.writeStream.foreachBatch(store).trigger(availableNow=True)
                      .option("checkpointLocation", f"{p['checkpoints']}/orders").start())


def _order_schema(spark: SparkSession, workspace: str) -> StructType:
    bronze = spark.read.parquet(paths(workspace)["bronze_orders"]).schema
    return StructType([*bronze.fields, StructField("enqueue_date", StringType()), StructField("batch", LongType())])


def refresh_silver(spark: SparkSession, workspace: str) -> None:
    """Rebuild the order details with every product's latest fields."""
    p = paths(workspace)
    orders = spark.read.schema(_order_schema(spark, workspace)).parquet(p["orders"])
    retail.silver_order_details(orders, products_table(spark, workspace)).write.mode("overwrite").parquet(p["silver"])


def maintain_gold(spark: SparkSession, workspace: str) -> None:
    """Add the new orders to the totals of each gold table and rewrite it, on every trigger.

    Each table has a stream, state and checkpoint of its own. Without new
    orders the tables are still made anew, since products may have changed.
    """
    p = paths(workspace)
    for name in KEYS:
        totals = StoredTable(spark, f"{p['totals']}/{name}")
        triggers = []

        def gold(found: DataFrame) -> DataFrame:
            triggers.append(name)
            return gold_table(totals.replace(found), products_table(spark, workspace), name)

        orders = spark.readStream.schema(_order_schema(spark, workspace)).parquet(p["orders"])
        run_to_completion(maintain_aggregate(orders, lambda rows: order_totals(rows, name), p[name], f"{p['checkpoints']}/{name}", gold))
        if not triggers and totals.exists():
            gold(totals.read()).write.mode("overwrite").parquet(p[name])


def refresh_daily_summary(spark: SparkSession, workspace: str) -> None:
    p = paths(workspace)
    retail.daily_order_summary(spark.read.parquet(p["silver"])).write.mode("overwrite").parquet(p["daily_order_summary"])


def daily_summary_stream(spark: SparkSession, workspace: str, delay: str = "1 hour") -> None:
    """Append each closed day (per location and category) once the watermark passes its end."""
    p = paths(workspace)
    orders = spark.readStream.schema(_order_schema(spark, workspace)).parquet(p["orders"])
    silver = retail.silver_order_details(orders, products_table(spark, workspace))
    closed = daily_window_stream(silver, "order_timestamp", ["location", "category"],
                                 retail.daily_summary_measures(streaming=True), delay=delay)
    run_to_completion(append_stream(closed, p["daily_stream"], f"{p['checkpoints']}/daily_stream"))
    read = spark.read.schema(_order_schema(spark, workspace)).parquet(p["orders"])
    late = late_rows(read, spark.read.schema(closed.schema).parquet(p["daily_stream"]), "order_timestamp_parsed", delay)
    spark.createDataFrame([(late,)], "late_rows_dropped bigint").write.mode("overwrite").parquet(p["late_rows"])


VIEWS = ["top_brands", "category_summary", "location_ranking", "product_ranking", "customer_segments",
         "discount_analysis", "vip_customers", "brand_location_matrix"]


def publish_views(spark: SparkSession, workspace: str, materialize: bool = True) -> DataFrame:
    """Publish the eight reporting views over the gold tables; returns (view_name, row_count)."""
    p = paths(workspace)
    sales = spark.read.parquet(p["sales_by_brand_category"])
    locations = spark.read.parquet(p["location_performance"])
    products = spark.read.parquet(p["product_performance"])
    insights = spark.read.parquet(p["customer_insights"])
    results = {
        "top_brands": retail.top_brands(sales),
        "category_summary": retail.category_summary(sales),
        "location_ranking": retail.location_ranking(locations),
        "product_ranking": retail.product_ranking(products),
        "customer_segments": retail.customer_segments(insights),
        "discount_analysis": retail.discount_analysis(products),
        "vip_customers": retail.vip_customers(insights),
        "brand_location_matrix": retail.brand_location_matrix(sales, locations),
    }
    counts = []
    for name in VIEWS:
        view = publish_view(results[name], name, f"{p['views']}/{name}" if materialize else None)
        counts.append((name, view.count()))
    return spark.createDataFrame(counts, "view_name string, row_count bigint")


def run_retail(spark: SparkSession, landing: str, workspace: str) -> dict[str, str]:
    """One incremental run of the retail job; returns the table locations."""
    ensure_utc(spark)
    ingest_bronze(spark, landing, workspace)
    store_distinct_orders(spark, workspace)
    refresh_silver(spark, workspace)
    maintain_gold(spark, workspace)
    refresh_daily_summary(spark, workspace)
    daily_summary_stream(spark, workspace)
    publish_views(spark, workspace)
    return paths(workspace)


def products_first_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first message of every product, kept in stream state while the landed messages are read."""
    workspace = work_path(spark, "products-first")
    delete_at_exit(spark, workspace)
    parsed = parse_event_envelope(read_table(spark, tables_dir, "order_messages", streaming=True))
    run_to_completion(maintain_aggregate(parsed, retail.products_first, f"{workspace}/table", f"{workspace}/checkpoint"))
    if not folder_exists(spark, f"{workspace}/table"):
        return spark.createDataFrame([], retail.products_first(parsed).schema)
    return spark.read.parquet(f"{workspace}/table")
