"""Exact deduplication by 128-bit content hash with a byte comparison inside hash groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import ascii_lower, documents, whole_text
from strata.sources.sinks import materialize


def content_hash(text: Column) -> Column:
    """128-bit content hash as 16 bytes."""
    return F.unhex(F.md5(text))


def _resolve(rows: DataFrame, key: str, largest: bool) -> DataFrame:
    """Add the staying row's id, the group size and the decision to rows that share ``key``.

    Only groups of two or more are joined back, and from a stored table, so
    that the rows of one very large group can be split over many tasks.
    """
    pick = F.max if largest else F.min
    groups = materialize(
        rows.groupBy(F.col(key).alias("__key"))
        .agg(F.count(F.lit(1)).alias("__n"), pick(F.struct("id", "uid")).alias("__stays"))
        .filter("__n > 1"), "equal-texts")
    return (rows.join(groups, rows[key] == groups["__key"], "left")
            .select("id", "text_sha256", "hash",
                    F.when(F.col("__n").isNull(), F.col("id")).otherwise(F.col("__stays.id")).alias("keep_id"),
                    F.coalesce("__n", F.lit(1)).cast("long").alias("group_size"),
                    (F.col("__n").isNull() | (F.col("uid") == F.col("__stays.uid"))).alias("kept")))


def equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", largest: bool = True,
                hash_of=content_hash) -> DataFrame:
    """Group documents whose texts are equal up to the case of A-Z, and choose one row per group.

    Rows are grouped by ``hash_of`` the normalised text. Each group's smallest
    and largest text are then compared byte for byte; they differ only when
    different texts share a hash, and the rows of such hashes are grouped by
    the text itself. The row with the largest (or smallest) id stays.

    Returns one row per input row: id, text_sha256, hash, keep_id,
    group_size, kept. NULL text counts as empty. Of repeated rows with one id
    exactly one stays. A NULL id ranks below all others. An empty table gives
    an empty result; other input columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), ascii_lower(whole_text(text_col)).alias("norm"))
    keyed = texts.select("id", "norm", hash_of(F.col("norm")).alias("hash"))
    digests = materialize(
        keyed.select("id", "hash", F.sha2("norm", 256).alias("text_sha256"),
                     F.monotonically_increasing_id().alias("uid")), "text-digests")
    collided = materialize(
        keyed.groupBy("hash").agg(F.min("norm").alias("low"), F.max("norm").alias("high"))
        .filter("low != high").select("hash"), "hash-collisions")
    if collided.isEmpty():
        return _resolve(digests, "hash", largest)
    apart = keyed.join(collided, "hash", "left_semi").select(
        "id", "hash", "norm", F.sha2("norm", 256).alias("text_sha256"), F.monotonically_increasing_id().alias("uid"))
    return (_resolve(digests.join(collided, "hash", "left_anti"), "hash", largest)
            .unionByName(_resolve(materialize(apart, "collided-texts"), "norm", largest)))


def drop_equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     largest: bool = True) -> DataFrame:
    """The input rows that stay, with all their columns."""
    kept = (equal_texts(docs, id_col, text_col, largest).filter("kept")
            .select(F.col("id").alias("__id"), F.col("hash").alias("__hash")))
    keyed = docs.withColumn("__key", content_hash(ascii_lower(whole_text(text_col))))
    return (keyed.join(kept, keyed[id_col].eqNullSafe(kept["__id"]) & (keyed["__key"] == kept["__hash"]), "left_semi")
            .dropDuplicates([id_col, "__key"]).drop("__key"))


def exact_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the equal text that stays in its place."""
    found = equal_texts(documents(spark, tables_dir, "doc_id", "text"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")
