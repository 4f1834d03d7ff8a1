"""Unbroken runs of one value per key, for keys of any size."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.sources.sinks import materialize


def runs_of_equal_values(rows: DataFrame, key: str, order: Sequence[str], value: str) -> DataFrame:
    """One row per key and run of equal ``value`` in the given order, which must be unique per key.

    Columns: the key, ``run`` (from 1), the value, ``rows``, ``first`` (the order
    columns of the run's first row) and ``next_first`` (those of the next run,
    NULL for the last). NULL values equal each other.

    The rows are stored in slices of the whole order, so a key with a large
    share of them is spread over many tasks. Runs are first found inside each
    slice; a summary of one row per key and slice then tells how many runs came
    before and whether the first run continues the one before the border.
    """
    sliced = materialize(rows.select(key, value, *order).repartitionByRange(key, *order)
                         .withColumn("slice", F.spark_partition_id()), "value-runs")
    inside = Window.partitionBy("slice", key).orderBy(*order)
    marked = sliced.withColumn("starts", (F.row_number().over(inside) == 1) | ~F.col(value).eqNullSafe(F.lag(value).over(inside)))
    local = (marked.withColumn("local", F.sum(F.col("starts").cast("int")).over(inside.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("slice", key, "local")
             .agg(F.min(F.struct(*order)).alias("first"), F.first(value).alias("value"), F.count(F.lit(1)).alias("rows")))
    pieces = materialize(local, "value-runs")

    across = Window.partitionBy("of").orderBy("at")
    summary = (pieces.groupBy(F.col("slice").alias("at"), F.col(key).alias("of"))
               .agg(F.max("local").alias("runs"), F.min_by(F.struct("value"), "local").alias("opens"), F.max_by(F.struct("value"), "local").alias("closes"))
               .withColumn("continues", F.coalesce(F.col("opens").eqNullSafe(F.lag("closes").over(across)), F.lit(False)).cast("int"))
               .withColumn("before", F.sum(F.col("runs") - F.col("continues")).over(across.rowsBetween(Window.unboundedPreceding, 0)) - F.col("runs"))
               .select("at", "of", "before"))
    numbered = (pieces.join(summary, (F.col("slice") == F.col("at")) & F.col(key).eqNullSafe(F.col("of")))
                .withColumn("run", (F.col("before") + F.col("local")).cast("int")))
    # Each piece also tells the run before it where the next one starts.
    own = F.struct(F.col("run"), F.col("value"), F.col("rows"), F.col("first"), F.lit(None).cast(numbered.schema["first"].dataType).alias("next_first"))
    told = F.struct((F.col("run") - 1).alias("run"), F.lit(None).cast(numbered.schema["value"].dataType).alias("value"), F.lit(0).cast("long").alias("rows"),
                    F.lit(None).cast(numbered.schema["first"].dataType).alias("first"), F.col("first").alias("next_first"))
    return (numbered.select(key, F.explode(F.array(own, told)).alias("m")).select(key, "m.*").filter("run > 0")
            .groupBy(key, "run").agg(F.max("value").alias(value), F.sum("rows").alias("rows"), F.min("first").alias("first"),
                                     F.min("next_first").alias("next_first")))
