"""Dashboard facet counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def facet_counts(df: DataFrame, facet: str, filters: dict[str, str] | None = None) -> DataFrame:
    """For each value of ``facet``: rows that satisfy every other active filter.

    Filters are exact equality on other columns (NULL never equal); a filter
    on the facet column itself is ignored. Every facet value present in the
    input appears, with 0 when no row passes. One grouped aggregate.
    """
    active = {c: v for c, v in (filters or {}).items() if c != facet and v is not None}
    cond = reduce(lambda a, b: a & b, (F.col(c) == F.lit(v) for c, v in active.items()), F.lit(True))
    return (df.groupBy(F.col(facet).alias("facet_value"))
            .agg(F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint").alias("row_count")))
