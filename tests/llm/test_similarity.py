"""Near-duplicate groups against comparing every pair, and how many pairs shared text leads to. All texts are made up."""

import random

import pytest

from strata.llm import similarity


@pytest.fixture()
def compared(monkeypatch):
    """The number of pairs of each step whose whole sets were compared."""
    counts, linked = [], similarity._linked

    def counting(pairs, sets):
        counts.append(pairs.count())
        return linked(pairs, sets)

    monkeypatch.setattr(similarity, "_linked", counting)
    return counts


def components(texts):
    sets = [set(similarity.shingles(t.encode()).tolist()) for t in texts]
    low = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and low[i] != low[j]:
                low = [min(low[i], low[j]) if x in (low[i], low[j]) else x for x in low]
    return low


def found(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    return [r.component_id for r in sorted(similarity.similar_documents(docs).collect())]


def test_chains_and_edited_copies_equal_all_pairs(spark, compared):
    """Copies with some words replaced, around the limit of similarity, and chains of them across groups."""
    pick = random.Random(9)

    def words(n):
        return ["".join(pick.choices("abcdefgh", k=5)) for _ in range(n)]

    texts = []
    for size in (5, 7, 12, 40, 150, 400):
        for _ in range(5):
            text = words(size)
            for _ in range(9):
                texts.append(" ".join(text))
                text = list(text)
                for _ in range(pick.choice([1, max(1, size // 60), max(1, size // 35)])):
                    text[pick.randrange(size)] = words(1)[0]
                text += words(pick.choice([0, 0, size // 12]))
    pick.shuffle(texts)
    assert found(spark, texts) == components(texts)


def test_common_text_leads_to_few_comparisons(spark, compared):
    """Pages that share 80 of 100 shingles aren't similar; their common part must not pair them with each other."""
    pick = random.Random(2)
    common = " ".join("".join(pick.choices("abcdefgh", k=6)) for _ in range(84))
    pages = [common + " " + " ".join("".join(pick.choices("ijklmnop", k=7)) for _ in range(20)) for _ in range(600)]
    assert found(spark, pages) == list(range(600))
    assert sum(compared) < 600


def test_half_equal_pages_never_move_whole_sets(spark, compared):
    """Each page shares one half with the page before and one with the next; a few bits of each token rule the pairs out."""
    pick = random.Random(5)
    halves = [" ".join("".join(pick.choices("abcdefgh", k=7)) for _ in range(50)) for _ in range(200)]
    assert found(spark, [halves[i - 1] + " " + halves[i] for i in range(200)]) == list(range(200))
    assert sum(compared) == 0


def test_copies_just_below_the_limit_are_ruled_out_by_their_prefixes(spark, monkeypatch):
    """Each copy of one text has words of its own at other places, so any two share some 60 of 100 shingles."""
    pairs, close = [], similarity._close

    def counting(rows, halves):
        pairs.append(rows.count())
        return close(rows, halves)

    monkeypatch.setattr(similarity, "_close", counting)
    pick = random.Random(7)
    text = ["".join(pick.choices("abcdefgh", k=6)) for _ in range(400)]
    texts = []
    for _ in range(60):
        copy = list(text)
        for at in pick.sample(range(400), 22):
            copy[at] = "".join(pick.choices("ijklmnop", k=6))
        texts.append(" ".join(copy))
    assert found(spark, texts) == components(texts)
    assert sum(pairs) < 600


def test_copies_on_both_sides_of_the_limit_are_hardly_compared(spark, monkeypatch):
    """Half of the copies of one text are similar to it, half just aren't; these must not be compared with all others."""
    pairs, close = [], similarity._close

    def counting(rows, sets):
        pairs.append(rows.count())
        return close(rows, sets)

    monkeypatch.setattr(similarity, "_close", counting)
    pick = random.Random(3)
    text = ["".join(pick.choices("abcdefgh", k=6)) for _ in range(150)]
    texts = [" ".join(text)]
    for i in range(400):
        copy = list(text)
        for at in pick.sample(range(150), 3 if i % 2 else 6):
            copy[at] = "".join(pick.choices("ijklmnop", k=6))
        texts.append(" ".join(copy))
    assert found(spark, texts) == components(texts)
    assert sum(pairs) < 5 * len(texts)
