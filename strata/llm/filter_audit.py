"""Which filter removes which documents, for every order in which the filters can run."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.catalog import read_table
from strata.llm.text import documents, whole_text
from strata.sources.sinks import materialize

# The filter that drops copies; unlike the others it looks at all documents at once.
COPIES = "E"


def text_filters(text: Column, words: Column) -> dict[str, Column]:
    """The failure condition of each filter that judges a text by itself, in the order of its letter."""
    capitals = F.regexp_count(text, F.lit("[A-Z]"))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.char_length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   part_col: str = "source") -> DataFrame:
    """Documents per part and set of failed filters: part, mask, n, good, toxic.

    Bit i of ``mask`` is set when filter i fails. Of equal texts the row with
    the smallest id passes the filter for copies and the others fail it; no
    group of copies ever meets in one task, since only its first row is
    looked up (partly in every task) and the rest follow by subtraction.
    NULL text is empty, a NULL part is the empty string, a NULL id comes last,
    and repeated rows are copies of each other.
    """
    kept = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"),
                       F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"))
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+", -1), "")
    # The words are a column of their own, or each filter would split the text again.
    split = kept.withColumn("words", words)
    checks = text_filters(F.col("text"), F.col("words"))
    mask = sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(checks.values())), F.lit(0))
    marks = (labels.groupBy(F.col(id_col).alias("label_id"))
             .agg(F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")))
    judged = split.select("id", "part", mask.alias("mask"), F.unhex(F.sha2("text", 256)).alias("content"))
    rows = materialize(judged.join(marks, F.col("id") == F.col("label_id"), "left").select(
        "id", "part", "mask", "content", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")),
        "filter-failures")
    first = (rows.groupBy("content")
             .agg(F.min(F.struct(F.col("id").isNull(), "id", "part", "mask", "good", "toxic")).alias("row")).select("row.*"))
    # Every row counts as a copy; then the first ones move over to those that pass.
    copies = 1 << len(checks)
    moves = F.explode(F.array(F.struct(F.col("mask"), F.lit(1).alias("by")), F.struct((F.col("mask") + copies).alias("mask"), F.lit(-1).alias("by"))))
    moved = (rows.select("part", (F.col("mask") + copies).alias("mask"), F.lit(1).alias("n"), "good", "toxic")
             .union(first.select("part", "good", "toxic", moves.alias("to"))
                    .select("part", "to.mask", "to.by", F.col("to.by") * F.col("good"), F.col("to.by") * F.col("toxic"))))
    return moved.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])


class RemovalSteps:
    """For every set of failed filters and every order, the step at which a document goes."""

    def __init__(self, letters: str):
        self.orders = list(permutations(range(len(letters))))
        self.names = ["".join(letters[f] for f in order) for order in self.orders]
        size = len(letters)
        never = size + 1
        masks = np.arange(1 << size)
        fails = (masks[:, None] >> np.arange(size)) & 1
        barrier = np.where(fails == 1, 0, never)  # masks x filters
        places = np.argsort(self.orders, axis=1) + 1  # orders x filters: the inverse permutations
        # Min-plus product: a document goes at the earliest place of a filter that it fails.
        self.step = (barrier[:, None, :] + places[None, :, :]).min(2)
        self.filter_at = np.array(self.orders)  # orders x steps
        self.fails = fails.astype(bool)
        self.alone = masks[:, None] == 1 << np.arange(size)
        self.size, self.never = size, never

    def audit(self, counts: np.ndarray) -> dict[str, np.ndarray]:
        """Counts of each order and step from (masks x measures) totals: documents, good and toxic ones."""
        order = np.arange(len(self.orders))
        removed = np.zeros((len(order), self.never + 1, counts.shape[1]), "i8")
        for mask in np.flatnonzero(counts.any(1)):
            np.add.at(removed, (order, self.step[mask] - 1), counts[mask])
        removed = removed[:, :self.size]
        failing = (counts[:, 0] @ self.fails)[self.filter_at]
        shapley = np.zeros(self.size, "i8")
        np.add.at(shapley, self.filter_at, removed[:, :, 0])
        return {
            "kept": counts[:, 0].sum() - removed[:, :, 0].cumsum(1), "removed": removed[:, :, 0], "redundant": failing - removed[:, :, 0],
            "unique_fails": (counts[:, 0] @ self.alone)[self.filter_at], "good_lost": removed[:, :, 1], "toxic_lost": removed[:, :, 2],
            "shapley": shapley[self.filter_at],
        }


MEASURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "source") -> DataFrame:
    """One row per part, order of the filters and step, with what the step removes and what it finds gone.

    ``kept``: left after the step; ``removed``: taken by it; ``redundant``:
    failing its filter, but gone before; ``unique_fails``: failing no other
    filter; ``good_lost`` and ``toxic_lost``: removed documents that are
    labelled good and toxic; ``shapley``: what the filter removes over all
    orders. A table without rows has no parts and gives no rows. For odd
    values see ``failure_counts``; other input columns are ignored.
    """
    letters = "".join(text_filters(F.lit(""), F.array())) + COPIES
    steps = RemovalSteps(letters)
    totals = failure_counts(docs, labels, id_col, text_col, part_col)
    # At most one entry per set of failed filters.
    per_part = totals.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("totals"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts = np.zeros((1 << steps.size, 3), "i8")
                for row in found:
                    counts[row["mask"]] = row["n"], row["good"], row["toxic"]
                shape = steps.filter_at.shape
                columns = [[part] * (shape[0] * shape[1]), np.repeat(steps.names, shape[1]).tolist(), np.tile(np.arange(1, shape[1] + 1, dtype="i4"), shape[0])]
                columns += [values.ravel() for values in steps.audit(counts).values()]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["part", "filter_order", "step", *MEASURES])

    return per_part.mapInArrow(run, "part string, filter_order string, step int, " + ", ".join(f"{m} long" for m in MEASURES))


def filter_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of every document, by source."""
    return audit_filters(documents(spark, tables_dir, "doc_id", "text", "source"), read_table(spark, tables_dir, "labels"))
