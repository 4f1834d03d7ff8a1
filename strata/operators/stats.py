"""Exact medians that stay bounded when one group holds most rows.

``percentile(x, 0.5)`` buffers every value of a group in one task. Here the
values are first counted per (group, value) with a map-side combined
aggregate; the counted pairs are then range-partitioned in (group, value)
order and a distributed prefix sum gives each pair its rank within its
group. A group holding most of the rows is therefore spread over many
range partitions. The two middle ranks are located from those ranks, and
the median interpolates linearly between them, matching
``percentile(x, 0.5)``.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.ranking import prefix_weights


def exact_medians(df: DataFrame, keys: Sequence[str], values: dict[str, str]) -> DataFrame:
    """Per group of ``keys``: the exact median of each value column.

    ``values`` maps an output name to an input column. NULL values are
    skipped; a group whose values are all NULL gets NULL. Returns one row per
    group that has at least one non-NULL value in some column.
    """
    results = [_one_median(df, keys, col, out) for out, col in values.items()]

    def join(a: DataFrame, b: DataFrame) -> DataFrame:
        # Both sides derive from the same input, so key columns are renamed
        # apart before joining.
        b = b.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in b.columns if c not in keys])
        cond = reduce(lambda x, y: x & y, (F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in keys))
        joined = a.join(b, cond, "full_outer")
        return joined.select(*[F.coalesce(F.col(k), F.col(f"__r_{k}")).alias(k) for k in keys],
                             *[c for c in a.columns if c not in keys],
                             *[c for c in b.columns if not c.startswith("__r_")])

    return reduce(join, results)


def _one_median(df: DataFrame, keys: Sequence[str], col: str, out: str) -> DataFrame:
    counts = (df.filter(F.col(col).isNotNull())
              .groupBy(*keys, F.col(col).alias("__v")).agg(F.count(F.lit(1)).alias("__n")))
    # Global position of each (group, value) in group-then-value order; a
    # group's first position is its smallest one.
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col("__v").asc()]
    placed = prefix_weights(counts, order, "__n")
    per_group = placed.groupBy(*keys).agg(F.min("__before").alias("__start"), F.sum("__n").alias("__tot"))
    renamed = per_group.select(*[F.col(k).alias(f"__g_{k}") for k in keys], "__start", "__tot")
    cond = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"__g_{k}")) for k in keys), F.lit(True))
    ranked = placed.join(renamed, cond, "inner")
    first = F.col("__before") - F.col("__start")          # 0-based rank of the value's first row
    last = first + F.col("__n")                            # one past its last row
    pos = (F.col("__tot") - 1) / 2.0
    lo, hi = F.floor(pos), F.ceil(pos)
    picked = ranked.groupBy(*keys).agg(
        F.min(F.when((first <= lo) & (lo < last), F.col("__v"))).alias("__lo"),
        F.min(F.when((first <= hi) & (hi < last), F.col("__v"))).alias("__hi"))
    median = (F.col("__lo").cast("double") + F.col("__hi").cast("double")) / 2.0
    return picked.select(*keys, median.alias(out))
