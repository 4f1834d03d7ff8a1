"""Shards of near-equal size from a k-d tree over document metadata."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.text import documents, whole_text
from strata.sources.sinks import materialize

BITS = 13  # of a metadata coordinate, and of each half of the tie-breaking hash
CELLS = 1 << BITS


def coordinate(value: Column, numeric: bool) -> Column:
    """A metadata value as an integer below CELLS: log scale for numbers, a hash for names. NULL is 0."""
    if numeric:
        return F.coalesce(F.least(F.floor(F.log2(F.greatest(value, F.lit(0)) + 1) * 128), F.lit(CELLS - 1)).cast("int"), F.lit(0))
    return F.coalesce(F.when(value.isNotNull(), F.pmod(F.xxhash64(value), F.lit(CELLS)).cast("int")), F.lit(0))


def _split_points(rows: DataFrame, share: dict[int, float], axis: dict[int, str]) -> dict[int, list[int]]:
    """Per node, the value (cell, tie high, tie low) at which its weighted share is reached.

    Three histograms of at most CELLS buckets a node narrow the point down;
    each one looks only at the rows that match the buckets found so far.
    """
    chosen = F.coalesce(*[F.when(F.col("node") == n, F.col(c)) for n, c in axis.items()])
    rows = rows.filter(F.col("node").isin(list(share))).withColumn("cell", chosen)
    goal = None
    found: dict[int, list[int]] = {n: [] for n in share}
    for level, column in enumerate(("cell", "high", "low")):
        near = rows
        if level:
            same = [(F.col("node") == n) & (F.col("cell") == v[0]) & (F.lit(True) if level == 1 else F.col("high") == v[1])
                    for n, v in found.items()]
            near = rows.filter(reduce(Column.__or__, same))
        sums = near.groupBy("node", F.col(column).alias("bucket")).agg(F.sum("size").alias("w"))
        running = Window.partitionBy("node").orderBy("bucket")
        sums = sums.withColumn("upto", F.sum("w").over(running)).withColumn("all", F.sum("w").over(Window.partitionBy("node")))
        if goal is None:
            limit = F.coalesce(*[F.when(F.col("node") == n, F.col("all") * s) for n, s in share.items()])
        else:
            limit = F.coalesce(*[F.when(F.col("node") == n, F.lit(g)) for n, g in goal.items()])
        hit = (sums.withColumn("limit", limit).filter("upto >= limit")
               .groupBy("node").agg(F.min(F.struct("bucket", "upto", "w", "limit")).alias("b")).collect())
        goal = {r["node"]: max(0.0, float(r["b"]["limit"] - (r["b"]["upto"] - r["b"]["w"]))) for r in hit}
        for r in hit:
            # The last bucket goes to the side that it leaves closer to its share.
            near_side = column == "low" and goal[r["node"]] < r["b"]["w"] / 2
            found[r["node"]].append(r["b"]["bucket"] - int(near_side))
    return found


def kd_shards(points: DataFrame, dimensions: list[str], target: float) -> DataFrame:
    """Add ``shard`` to stored rows with a ``size``, coordinates and a tie-breaking hash (``high``, ``low``).

    Starting from all rows, a node larger than ``target`` is cut along its
    widest dimension at the weighted point that gives both sides a whole
    number of shards. Rows that share a coordinate are told apart by hash, so
    one very common value does not unbalance the cut. The tree holds one entry
    per shard; rows never leave the executors.
    """
    total = points.agg(F.sum("size")).first()[0] or 0
    quota = {0: max(1, math.ceil(total / target - 1e-9))} if total else {0: 1}
    nodes = points.withColumn("node", F.lit(0))
    while any(q > 1 for q in quota.values()):
        spans = [(F.max(d) - F.min(d)).alias(d) for d in dimensions]
        widest = {r["node"]: max(dimensions, key=lambda d, r=r: r[d]) for r in nodes.groupBy("node").agg(*spans).collect()}
        cut = {n: (q // 2) / q for n, q in quota.items() if q > 1 and n in widest}
        points_at = _split_points(nodes, cut, widest)
        after, branch = {}, F.col("node") * 2
        for n, q in quota.items():
            after |= {2 * n: q // 2, 2 * n + 1: q - q // 2} if n in cut else {2 * n: 1}
        for n, at in points_at.items():
            right = F.struct(F.col(widest[n]), "high", "low") > F.struct(*[F.lit(v) for v in at])
            branch = F.when(F.col("node") == n, 2 * F.col("node") + right.cast("int")).otherwise(branch)
        # Stored per level: branch reads the node several times, so nested levels would grow it exponentially.
        nodes, quota = materialize(nodes.withColumn("node", branch), "shard-tree"), after
    order = {n: i for i, n in enumerate(sorted(quota))}
    return nodes.withColumn("shard", F.coalesce(*[F.when(F.col("node") == n, F.lit(i)) for n, i in order.items()])).drop("node")


def number_within(rows: DataFrame, group: str, block: str, order: list[str]) -> DataFrame:
    """Add ``slot``, a gapless number from 0 within each group.

    Rows are numbered inside (group, block) and shifted by the counts of the
    blocks before, so no group is sorted in one task.
    """
    counts = rows.groupBy(group, block).agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy(group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select(group, block, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    inside = F.row_number().over(Window.partitionBy(group, block).orderBy(*order))
    return (rows.withColumn("inside", inside).join(first, [group, block])
            .withColumn("slot", (F.col("first") + F.col("inside") - 1).cast("long")).drop("inside", "first"))


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Put every document into one of ``shards`` shards of near-equal bytes: doc_id, size, text_crc32, shard, slot.

    Size is the text's UTF-8 bytes plus 1, so NULL and empty texts count too.
    The dimensions are size, source and language. Repeated rows are placed one
    by one; an empty table gives an empty result.
    """
    text = whole_text("text")
    tie = F.xxhash64("doc_id", F.monotonically_increasing_id())
    points = materialize(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        coordinate(F.octet_length(text), True).alias("by_size"), coordinate(F.col("source"), False).alias("by_source"),
        coordinate(F.col("lang"), False).alias("by_lang"), tie.alias("tie"))
        .withColumn("high", F.pmod("tie", F.lit(CELLS)).cast("int"))
        .withColumn("low", F.pmod(F.floor(F.col("tie") / CELLS), F.lit(CELLS)).cast("int")), "shard-points")
    total = points.agg(F.sum("size")).first()[0] or 1
    placed = kd_shards(points, ["by_size", "by_source", "by_lang"], total / shards)
    return number_within(placed, "shard", "high", ["doc_id", "tie"]).select("doc_id", "size", "text_crc32", "shard", "slot")


def sharding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, balanced by bytes."""
    placed = shard_documents(documents(spark, tables_dir, "doc_id", "text", "source", "lang"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"), "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
