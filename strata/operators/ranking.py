"""Ranking and top-k.

``competition_rank`` gives 1 + the number of rows with a strictly larger
value (ties share a rank and leave gaps; NULL ranks after every value).
It collapses the input to its distinct values with a map-side combined
count, computes a distributed prefix sum over them in descending order,
and joins the ranks back on the value.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def competition_rank(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out`` = 1 + rows with a strictly larger ``value``; NULLs last."""
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("__n"))
    before = rows_before(counts, value, "__n")
    ranks = before.select(F.col(value).alias("__v"), (F.col("__before") + 1).cast("int").alias(out))
    return df.join(ranks, df[value].eqNullSafe(ranks["__v"]), "left").drop("__v")


def rows_before(counts: DataFrame, value: str, weight: str) -> DataFrame:
    """For each distinct ``value``: the total ``weight`` of all larger values (NULL last)."""
    return prefix_weights(counts, [F.col(value).desc_nulls_last()], weight).select(value, "__before")


def prefix_weights(rows: DataFrame, order: list, weight: str) -> DataFrame:
    """Add ``__before``: the total ``weight`` of all rows that precede each row in ``order``.

    A distributed prefix sum: rows are range-partitioned by ``order`` and
    stored once (so partition numbers stay fixed); each partition sums its
    own rows in order, and a table with one total per partition (as many
    rows as partitions) gives every partition its offset. No step puts a
    whole key, or the whole table, in one task.
    """
    from strata.sources.sinks import materialize

    parts = max(1, rows.sparkSession.sparkContext.defaultParallelism)
    placed = materialize(rows.repartitionByRange(parts, *order).withColumn("__pid", F.spark_partition_id()),
                         "prefix_rows")
    totals = placed.groupBy("__pid").agg(F.sum(weight).alias("__t"))
    offsets = totals.select("__pid", F.coalesce(F.sum("__t").over(
        Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__off"))
    within = Window.partitionBy("__pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (placed.withColumn("__in", F.coalesce(F.sum(weight).over(within), F.lit(0)))
            .join(F.broadcast(offsets), "__pid")
            .withColumn("__before", F.col("__off") + F.col("__in"))
            .drop("__pid", "__in", "__off"))


def top_n(df: DataFrame, order: Sequence[Column], k: int | None = None,
          rank_col: str | None = None) -> DataFrame:
    """Sort by ``order`` (which must end in a unique tiebreaker) and keep k rows.

    With a limit Spark plans ``TakeOrderedAndProject``: each task keeps its
    own k best rows and only those reach the final merge. ``rank_col`` adds
    1..k in that order.
    """
    ordered = df.orderBy(*order)
    if k is not None:
        ordered = ordered.limit(k)
    if rank_col is None:
        return ordered
    w = Window.orderBy(*order)
    return ordered.withColumn(rank_col, F.row_number().over(w).cast("int"))
