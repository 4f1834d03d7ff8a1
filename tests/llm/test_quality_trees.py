"""The quality score: statistics against plain counting, and accuracy on invented texts that were held out."""

import random
import re

import numpy as np

from strata.llm import quality_trees


def repeats(items):
    return len(items) - len(set(items))


def test_statistics_equal_plain_counts():
    texts = ["", " \n ", "One", "a a a b a b\nx\nx\n\nÉ!! 12,", "again and again\n" * 50, "word " * 30000]
    got = quality_trees.text_statistics([t.encode() for t in texts])
    for text, row in zip(texts, got):
        data = text.encode()
        words, lines = re.findall(rb"[^ \t-\r]+", data), [line for line in data.split(b"\n") if line]
        pairs = list(zip(words, words[1:]))
        upper = len(re.findall(b"[A-Z]", data)) / max(1, len(data))
        expected = [np.log1p(len(words)), sum(map(len, words)) / max(1, len(words)), len(data) / max(1, len(lines)),
                    len(set(words)) / max(1, len(words) ** 0.5), repeats(pairs) / max(1, len(words) - 1),
                    sum(a == b for a, b in pairs) / max(1, len(words)), repeats(lines) / max(1, len(lines))]
        assert np.allclose(row[9:], expected, rtol=1e-5) and np.isclose(row[3], upper)


def test_trees_learn_a_rule_of_two_statistics():
    made = np.random.default_rng(1)
    x = made.uniform(0, 1, (3000, 5)).astype("f4")
    y = ((x[:, 1] > 0.4) ^ (x[:, 3] > 0.7)).astype("f8")
    trees = quality_trees.BoostedTrees(x[:2000], y[:2000])
    assert ((trees.scores(x[2000:]) >= 0.5) == y[2000:]).mean() > 0.97
    one = trees.scores(x[:1])
    assert np.allclose(one, trees.scores(x[:7])[:1])  # a row's score doesn't depend on the others


def test_held_out_texts_and_odd_rows(spark):
    """Invented clean and damaged texts; columns named like those used inside."""
    pick = random.Random(6)

    def text(good):
        words = ["".join(pick.choices("abcdeßé", k=pick.randint(2, 8))) for _ in range(pick.randint(5, 200))]
        return " ".join(words) + "." if good else pick.choice([" ".join(w + "$$" for w in words), " ".join(words).upper(), f"{words[0]} " * 60])

    rows = [(i, text(i % 2), i % 2) for i in range(500)]
    odd = [(900, None, None), (901, "", None), (None, "a b", 1), (902, "x " * 200000, None), (3, rows[3][1], 1)]
    docs = spark.createDataFrame([(i, t, "s", 0.0) for i, t, _ in rows + odd], "doc_id long, text string, id string, score double").repartition(3)
    labels = spark.createDataFrame([(i, q) for i, _, q in rows[:400] + odd], "doc_id long, quality int")
    got = [(r.id, r.score) for r in quality_trees.score_quality(docs, quality_trees.train_quality(docs, labels)).collect()]
    assert len(got) == len(rows) + len(odd) and all(0 <= s <= 1 for _, s in got)
    scores = dict(got)
    assert sum((scores[i] >= 0.5) == bool(q) for i, _, q in rows[400:]) >= 97
    assert scores[900] == scores[901]


def test_without_usable_labels(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    trees = quality_trees.train_quality(docs, none)
    assert [r.score for r in quality_trees.score_quality(docs, trees).collect()] == [0.5, 0.5]
    assert quality_trees.score_quality(docs.limit(0), trees).count() == 0
    only_good = quality_trees.train_quality(docs, spark.createDataFrame([(1, 1)], "doc_id long, quality int"))
    assert all(r.score > 0.5 for r in quality_trees.score_quality(docs, only_good).collect())
