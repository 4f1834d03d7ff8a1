"""What the removal of repeated passages writes to disk. All texts are made up."""

import random

from pyspark.sql import functions as F

from strata.llm import substring_dedup


def test_text_of_exact_copies_is_never_stored(spark, monkeypatch):
    """Runs that are equal wherever their anchor stands are told by their hashes; only others need their bytes."""
    stored, materialize = [], substring_dedup.materialize

    def measured(df, name):
        table = materialize(df, name)
        sizes = [F.sum(F.octet_length(c)) for c, kind in table.dtypes if kind in ("string", "binary")]
        stored.extend(n or 0 for n in (table.agg(*sizes).first() if sizes else []))
        return table

    monkeypatch.setattr(substring_dedup, "materialize", measured)
    text = "".join(random.Random(3).choices("abcdefgh ", k=2000))
    docs = spark.createDataFrame([(i, text) for i in range(20)], "doc_id long, text string")
    kept = {r.doc_id: r.n_removed for r in substring_dedup.remove_repeats(docs).collect()}
    assert kept == {0: 0} | dict.fromkeys(range(1, 20), 2000)
    assert sum(stored) == 0


def test_texts_that_share_only_a_short_phrase_need_no_suffix_order(spark, monkeypatch):
    """A phrase of 27 bytes gives many texts the same anchor, but no two of them a common passage."""
    def none(runs, first):
        raise AssertionError(f"{len(runs)} runs were put in order")

    monkeypatch.setattr(substring_dedup, "covered_windows", none)
    pick = random.Random(4)
    sides = ["".join(pick.choices("abcdefgh ", k=80)) for _ in range(600)]
    docs = spark.createDataFrame([(i, f"{sides[2 * i]} on the first of the month {sides[2 * i + 1]}") for i in range(300)], "doc_id long, text string")
    assert docs.count() == substring_dedup.remove_repeats(docs).filter("n_removed = 0").count()
