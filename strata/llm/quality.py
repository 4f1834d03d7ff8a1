"""Quality rules: word and line statistics, then a hashed n-gram likelihood ratio against trusted text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.catalog import read_table
from strata.llm.text import WORD, documents, whole_text
from strata.sources.sinks import materialize

# Hash buckets of the two n-gram distributions; fixes the size of the weight
# table, 4 MB that every task reads. With far fewer, n-grams of clean and of
# damaged text share buckets and the ratio no longer tells them apart.
BUCKETS = 2**20
BLOCK = 1024  # buckets whose weights are put together at once
# At most this many labelled documents describe the trusted text; each is a
# row of the broadcast id list.
MAX_TRUSTED = 20_000
# N-grams of average quality added to every bucket, so rare ones say little.
PRIOR = 50.0
# A document stays when its mean log ratio per n-gram is at least this. Set on
# labelled documents kept out of the trusted counts, in three corpora: 838 of 840
# bad ones that pass the base rules fall below, and none of 9,071 good, non-toxic ones.
MIN_RATIO = -0.2


def _with_words(docs: DataFrame, text_col: str) -> DataFrame:
    return docs.withColumn("__words", F.array_remove(F.split(whole_text(text_col), r"[\x20\x09-\x0D]+", -1), ""))


def _bucket(*words: Column) -> Column:
    return F.pmod(F.xxhash64(*words), F.lit(BUCKETS)).cast("int")


def _pairs() -> Column:
    """Every word ``a`` with the next one ``b``, which is NULL after the last."""
    return F.arrays_zip(F.col("__words").alias("a"), F.slice("__words", 2, F.greatest(F.size("__words"), F.lit(1))).alias("b"))


def _key(id_col: str, text_col: str) -> Column:
    """128 bits that identify an id with its text."""
    return F.struct(F.xxhash64(id_col, whole_text(text_col)).alias("x"), F.xxhash64(whole_text(text_col), id_col).alias("y"))


def _with_repeats(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words in three-word windows whose hash occurs at least twice.

    Sorting puts equal windows side by side; each repeated one covers its own
    position and the next two. Arrays that a lambda looks into are columns of
    their own; written inline they would be computed again for every element.
    """
    def same(e: Column, k: Column) -> Column:
        return F.coalesce(e["h"] == F.get("__ranked", k)["h"], F.lit(False))

    windows = F.transform(F.slice("__words", 1, F.greatest(F.size("__words") - 2, F.lit(0))),
                          lambda w, i: F.xxhash64(w, F.get("__words", i + 1), F.get("__words", i + 2)))
    ranked = F.sort_array(F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    some = F.size(F.array_distinct("__windows")) < F.size("__windows")
    return (rows.withColumn("__windows", windows)
            .withColumn("__ranked", F.when(some, ranked))
            .withColumn("__twice", F.filter("__ranked", lambda e, k: same(e, k - 1) | same(e, k + 1)))
            .withColumn("n_repeat_words", F.greatest(F.size(F.array_distinct(F.flatten(F.transform(
                "__twice", lambda e: F.array(e["i"], e["i"] + 1, e["i"] + 2))))), F.lit(0)).cast("long"))
            .drop("__windows", "__ranked", "__twice"))


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add word, symbol, repeated-line and repeated-word counts of every whole text, and ``base_failed``.

    A text fails with fewer than 50 words, or when more than half of its
    words lie in three-word windows that occur more than once. NULL text has
    no words.
    """
    text = whole_text(text_col)
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    return (_with_repeats(_with_words(docs, text_col))
            .withColumn("__lines", lines)
            .withColumns({
                "n_words": F.size("__words").cast("long"),
                "word_chars": F.char_length(F.array_join("__words", "")).cast("long"),
                "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
                "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
            })
            .withColumn("base_failed", (F.col("n_words") < 50)
                        | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
            .drop("__lines"))


def trusted_ids(labels: DataFrame, id_col: str = "doc_id", limit: int = MAX_TRUSTED) -> DataFrame:
    """Ids of the documents labelled good and not toxic; a fixed choice by hash when there are more than ``limit``."""
    good = labels.groupBy(id_col).agg(F.min("quality").alias("q"), F.max("toxic").alias("t")).filter("q = 1 and t = 0")
    return good.orderBy(F.xxhash64(id_col), id_col).limit(limit).select(F.col(id_col).alias("__trusted"))


def log_ratios(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row, ``weights``: per hash bucket, the log of its share in trusted text over its share in the whole corpus.

    Both distributions are counted in one pass over every document. The last word of a text pairs with nothing and hashes alone.
    Smoothing keeps the penalty of buckets that trusted text never shows finite,
    and small where few n-grams were seen. Without trusted text all are 0.
    """
    rows = docs.join(F.broadcast(trusted), docs[id_col] == trusted["__trusted"], "left")
    # explode_outer: for a plain explode Spark first filters on the array's size, which computes it twice.
    pairs = (_with_words(rows, text_col)
             .select(F.col("__trusted").isNotNull().cast("long").alias("good"), F.explode_outer(_pairs()).alias("w"))
             .filter("w IS NOT NULL"))
    grams = F.explode(F.array(_bucket(F.col("w.a")), _bucket(F.col("w.a"), F.col("w.b"))))
    counts = materialize(pairs.select("good", grams.alias("b")).groupBy("b").agg(F.count(F.lit(1)).alias("n"), F.sum("good").alias("good")),
                         "ngram-counts")
    totals = counts.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    share = totals["good"] / totals["n"] if totals["good"] else None
    weight = F.log((F.col("good") + PRIOR * share) / (F.col("n") + PRIOR) / share) if share else F.lit(0.0)
    # Buckets that no n-gram fell into are filled in; blocks of buckets are put together before the whole table is.
    unseen = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("b"), F.lit(0.0).alias("weight"))
    every = counts.select("b", weight.alias("weight")).union(unseen).groupBy("b").agg(F.sum("weight").cast("float").alias("weight"))
    blocks = every.groupBy(F.floor(F.col("b") / BLOCK).alias("block")).agg(F.sort_array(F.collect_list(F.struct("b", "weight")))["weight"].alias("part"))
    return materialize(blocks.agg(F.flatten(F.sort_array(F.collect_list(F.struct("block", "part")))["part"]).alias("weights")), "ngram-weights")


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id, the statistics, the mean log ratio ``target_ratio`` and the verdict ``kept``.

    A text is kept when it passes the base rules and its n-grams are, on
    average, not much rarer in trusted text than in the corpus. The rule is
    the same threshold for every document, without sampling. Repeated rows
    get equal verdicts; without labels only the base rules decide. ``key``
    identifies id and text together, as ids may be repeated or NULL.
    """
    table = log_ratios(docs.select(id_col, text_col), trusted_ids(labels), id_col, text_col).scalar()
    stats = (text_statistics(docs.select(id_col, text_col, _key(id_col, text_col).alias("key")), text_col)
             .withColumn("__row", F.monotonically_increasing_id()))
    known = [c for c in stats.columns if c not in (text_col, "__words")]
    # One row per word, added up again before anything is shuffled.
    words = stats.select(*known, F.explode_outer(_pairs()).alias("w"))
    weight = F.when(F.col("w").isNotNull(), F.get(table, _bucket(F.col("w.a"))).cast("double") + F.get(table, _bucket(F.col("w.a"), F.col("w.b"))))
    return (words.groupBy(*known).agg(F.sum(weight).alias("__total"))
            .withColumn("target_ratio", F.col("__total") / (2 * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("target_ratio") >= MIN_RATIO))
            .drop("__row", "__total"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The input rows that the rules keep, with their columns.

    The verdicts are stored first: Spark would otherwise push the filter below
    the word arrays and compute them again for every word.
    """
    kept = materialize(judge(docs, labels).select("key", "kept"), "verdicts").filter("kept").select(F.col("key").alias("__key"))
    return docs.join(kept, _key("doc_id", "text") == F.col("__key"), "left_semi")


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    judged = judge(documents(spark, tables_dir, "doc_id", "text"), read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "target_ratio")
