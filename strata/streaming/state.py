"""Stateful streaming building blocks.

* ``upsert_stream`` merges every micro-batch into a keyed table with
  ``foreachBatch``. Each batch writes a new version folder named by its batch
  id and marks it complete; a replayed batch finds its own version and does
  nothing, so restarts never apply a batch twice.
* ``maintain_aggregate`` keeps an aggregate current: the aggregation runs in
  ``complete`` mode (state per group in the state store, which restarts keep)
  and every trigger rewrites the whole result table. Aggregates such as the
  first message per product need no more state than one row per group.
* ``daily_window_stream`` counts rows in tumbling event-time windows and
  emits each window once, after the watermark passes its end.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.operators.merge import latest_per_key

DONE_MARKER = "_BATCH_DONE"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def completed_versions(spark: SparkSession, root: str) -> list[int]:
    """Batch ids of the version folders under ``root`` that finished writing."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), DONE_MARKER)):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def latest_version(spark: SparkSession, root: str) -> str | None:
    versions = completed_versions(spark, root)
    return f"{root}/batch={versions[-1]:012d}" if versions else None


def _mark_done(spark: SparkSession, folder: str) -> None:
    fs, p, jvm = _fs(spark, f"{folder}/{DONE_MARKER}")
    fs.create(p, True).close()


def upsert_stream(stream: DataFrame, root: str, checkpoint: str, keys: Sequence[str], order: Sequence[str],
                  columns: Sequence[str], latest: bool = True) -> StreamingQuery:
    """Keep, per key, the row with the largest (or, with ``latest=False``, smallest) ``order``.

    Empty batches are skipped; the table is created by the first non-empty
    batch. The merge is ``max_by`` over the previous version plus the
    batch, so its result does not depend on batch sizes or replays.
    """
    spark = stream.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        target = f"{root}/batch={batch_id:012d}"
        if batch_id in completed_versions(spark, root):
            return  # replay of a batch already applied
        if batch.isEmpty():
            return
        rows = batch.select(*keys, *[c for c in columns if c not in keys], *[o for o in order if o not in columns])
        previous = None
        earlier = [v for v in completed_versions(spark, root) if v < batch_id]
        if earlier:
            previous = spark.read.parquet(f"{root}/batch={earlier[-1]:012d}")
            rows = previous.unionByName(rows)
        merged = latest_per_key(rows, list(keys), list(order), latest=latest)
        merged.write.mode("overwrite").parquet(target)
        _mark_done(spark, target)

    return (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def maintain_aggregate(stream: DataFrame, aggregate: Callable[[DataFrame], DataFrame], target: str,
                       checkpoint: str, finish: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Rewrite the whole aggregate result at ``target`` on every trigger (complete mode)."""

    def overwrite(result: DataFrame, batch_id: int) -> None:
        out = finish(result) if finish else result
        out.write.mode("overwrite").parquet(target)

    return (aggregate(stream).writeStream.outputMode("complete").foreachBatch(overwrite)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def daily_window_stream(stream: DataFrame, time_col: str, keys: Sequence[str], measures: list,
                        delay: str = "1 hour", size: str = "1 day") -> DataFrame:
    """Tumbling event-time windows, each emitted once after the watermark passes its end.

    Rows arriving after their window closed are dropped by the watermark.
    Rows with a NULL event time are ignored.
    """
    counted = (stream.filter(F.col(time_col).isNotNull())
               .withWatermark(time_col, delay)
               .groupBy(F.window(time_col, size).alias("__w"), *keys).agg(*measures))
    return counted.select(F.to_date(F.col("__w.start")).alias("day"),
                          *[c for c in counted.columns if c != "__w"])


def late_rows(rows: DataFrame, emitted: DataFrame, time_col: str, delay: str = "1 hour", size: str = "1 day",
              count_col: str = "order_count") -> int:
    """How many rows of a drained stream came after their window had closed.

    Every row of a closed window was either counted in an emitted one or late,
    so late are the rows that the emitted counts lack. This holds across
    restarts and counts rows, not the groups they would have gone to. ``rows``
    are all rows that the stream has read, ``emitted`` all it has written.
    """
    times = rows.filter(F.col(time_col).isNotNull()).select(F.col(time_col).alias("t"))
    newest = times.agg(F.max("t").alias("newest"))
    closed = times.groupBy(F.window("t", size).alias("w")).count().join(newest, F.expr(f"w.end <= newest - INTERVAL {delay}"))
    return (closed.agg(F.sum("count")).first()[0] or 0) - (emitted.agg(F.sum(count_col)).first()[0] or 0)
