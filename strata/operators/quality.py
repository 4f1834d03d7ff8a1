"""Named row rules: keep the rows that pass, count the rows that fail.

A rule is a SQL predicate. A row passes only when every predicate is TRUE;
FALSE and NULL both fail. Counting is a separate aggregate over the same
input, so it runs as one partial-plus-final aggregation and never touches
the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rules = dict[str, str | Column]


def _predicate(rule: str | Column) -> Column:
    return F.expr(rule) if isinstance(rule, str) else rule


def passes(rule: str | Column) -> Column:
    """TRUE only when the predicate is TRUE (NULL counts as a failure)."""
    return F.coalesce(_predicate(rule), F.lit(False))


def expect_or_drop(df: DataFrame, rules: Rules) -> DataFrame:
    """Keep rows for which every named predicate is TRUE."""
    if not rules:
        return df
    return df.filter(reduce(lambda a, b: a & b, (passes(r) for r in rules.values())))


def rule_failures(df: DataFrame, rules: Rules, dataset: str) -> DataFrame:
    """One row per rule: (dataset, rule, input_rows, failed_rows).

    Each rule is counted independently, so a row failing two rules counts in
    both.
    """
    aggs = [F.count(F.lit(1)).alias("__input")]
    aggs += [F.count_if(~passes(r)).alias(f"__fail_{i}") for i, r in enumerate(rules.values())]
    totals = df.agg(*aggs)
    stacked = [
        F.struct(F.lit(dataset).alias("dataset"), F.lit(name).alias("rule"),
                 F.col("__input").cast("bigint").alias("input_rows"),
                 F.col(f"__fail_{i}").cast("bigint").alias("failed_rows"))
        for i, name in enumerate(rules)
    ]
    return totals.select(F.explode(F.array(*stacked)).alias("r")).select("r.*")


def find_rows(df: DataFrame, equals: dict | None = None, contains: dict | None = None) -> DataFrame:
    """Rows whose columns equal the given values and contain the given substrings.

    Values are bound as literals, never spliced into SQL text, so quotes,
    ``%`` and ``_`` have no special meaning. NULL never equals or contains
    anything. Both filters push into the scan when the input is a table.
    """
    cond = F.lit(True)
    for column, value in (equals or {}).items():
        cond = cond & (F.col(column) == F.lit(value))
    for column, value in (contains or {}).items():
        cond = cond & F.col(column).contains(F.lit(value))
    return df.filter(F.coalesce(cond, F.lit(False)))
