"""Streaming building blocks: watermarked windows, per-batch merges, deduplication."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from strata.operators.merge import latest_per_key
from strata.sources.files import append_stream, parquet_file_stream, run_to_completion
from strata.streaming.state import daily_window_stream, late_rows, latest_version, maintain_aggregate, upsert_stream

SCHEMA = "order_timestamp timestamp, location string, category string, total_amount double, k string, seq long"


def _land(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_closed_days_emitted_once_and_late_rows_dropped(spark, scratch):
    landing, out, ck = (os.path.join(scratch, x) for x in ("in", "out", "ck"))
    _land(spark, landing, [(dt.datetime(2024, 1, 1, 10), "x", "c", 5.0, "a", 1),
                           (dt.datetime(2024, 1, 2, 1, 30), "x", "c", 7.0, "b", 2)])
    schema = spark.read.parquet(landing).schema

    def run():
        stream = parquet_file_stream(spark, landing, schema)
        closed = daily_window_stream(stream, "order_timestamp", ["location", "category"],
                                     [F.count(F.lit(1)).alias("order_count")], delay="1 hour")
        return run_to_completion(append_stream(closed, out, ck))

    run()
    # Three late rows for 1 January in one group, and one in a group that has no other row; 2 January is still open.
    _land(spark, landing, [(dt.datetime(2024, 1, 1, h), "x", "c", 9.0, "c", h) for h in (11, 12, 13)]
          + [(dt.datetime(2024, 1, 1, 12), "y", "c", 9.0, "c", 3), (dt.datetime(2024, 1, 2, 2), "y", "c", 9.0, "c", 3), (None, "y", "c", 9.0, "c", 3)])
    run()
    assert late_rows(spark.read.parquet(landing), spark.read.parquet(out), "order_timestamp") == 4
    rows = spark.read.parquet(out).collect()
    assert [(r.day, r.order_count) for r in rows] == [(dt.date(2024, 1, 1), 1)]


def test_upsert_stream_is_idempotent_and_keeps_latest(spark, scratch):
    landing, root, ck = (os.path.join(scratch, x) for x in ("in", "table", "ck"))
    _land(spark, landing, [(dt.datetime(2024, 1, 1), "x", "old", 1.0, "a", 1)])
    schema = spark.read.parquet(landing).schema

    def run():
        stream = parquet_file_stream(spark, landing, schema)
        run_to_completion(upsert_stream(stream, root, ck, ["k"], ["order_timestamp", "seq"],
                                        ["k", "category", "total_amount"]))

    run()
    _land(spark, landing, [(dt.datetime(2024, 1, 3), "x", "new", 2.0, "a", 2),
                           (dt.datetime(2023, 12, 1), "x", "older", 3.0, "a", 0),
                           (dt.datetime(2024, 1, 2), "x", "b1", 4.0, "b", 3)])
    run()
    run()  # nothing new: no change
    table = {r.k: r.category for r in spark.read.parquet(latest_version(spark, root)).collect()}
    assert table == {"a": "new", "b": "b1"}


def test_complete_mode_result_equals_batch(spark, scratch):
    landing, target, ck = (os.path.join(scratch, x) for x in ("in", "t", "ck"))
    _land(spark, landing, [(dt.datetime(2024, 1, 1), "x", "c", 1.0, "a", 1)])
    schema = spark.read.parquet(landing).schema

    def agg(df):
        return df.groupBy("location").agg(F.sum("total_amount").alias("s"))

    for extra in ([(dt.datetime(2024, 1, 2), "x", "c", 2.0, "b", 2)], [(dt.datetime(2024, 1, 3), "y", "c", 4.0, "c", 3)]):
        run_to_completion(maintain_aggregate(parquet_file_stream(spark, landing, schema), agg, target, ck))
        _land(spark, landing, extra)
    run_to_completion(maintain_aggregate(parquet_file_stream(spark, landing, schema), agg, target, ck))
    assert {r.location: r.s for r in spark.read.parquet(target).collect()} == {"x": 3.0, "y": 4.0}


def test_first_message_per_key_survives_restarts(spark, scratch):
    """The earliest message wins, even when it arrives after a restart."""
    landing, target, ck = (os.path.join(scratch, x) for x in ("in", "t", "ck"))
    days = {"k1": (3, 2, 4), "k2": (5, 6, 1)}
    for run in range(3):
        _land(spark, landing, [(dt.datetime(2024, 1, d[run]), "x", f"day {d[run]}", 1.0, k, run) for k, d in days.items()])
        stream = parquet_file_stream(spark, landing, spark.read.parquet(landing).schema)
        run_to_completion(maintain_aggregate(
            stream, lambda s: latest_per_key(s.select("k", "category", "order_timestamp", "seq"), ["k"], ["order_timestamp", "seq"], latest=False), target, ck))
    assert {r.k: r.category for r in spark.read.parquet(target).collect()} == {"k1": "day 2", "k2": "day 1"}
