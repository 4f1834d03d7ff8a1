"""Vector codes against plain rounds that measure every distance, on small invented vectors."""

import math

import numpy as np

from strata.llm import vector_codes

INF, NAN = float("inf"), float("nan")


def plain_codes(rows, parts, entries, rounds):
    whole = sorted((r for r in rows if r[1] and all(v is not None and math.isfinite(v) for v in r[1])), key=lambda r: r[0])
    x = np.array([[math.floor(v * 1024) for v in r[1]] for r in whole], "i8").reshape(len(whole), parts, -1)
    books = x[:entries].swapaxes(0, 1).copy()
    for last in [False] * rounds + [True]:
        distance = np.stack([((x[:, p, None] - books[p]) ** 2).sum(2) for p in range(parts)], 1)
        code = distance.argmin(2)
        if last:
            return {r[0]: (c, int(d)) for r, c, d in zip(whole, code.tolist(), distance.min(2).sum(1))}, books
        for p in range(parts):
            for e in set(code[:, p].tolist()):
                mine = x[code[:, p] == e, p]
                books[p, e] = mine.sum(0) // len(mine)


def frame(spark, rows):
    """The columns after the third clash with names used inside."""
    return spark.createDataFrame([(*r, 1, "c") for r in rows], "vec_id long, embedding array<float>, label int, x int, codes string").repartition(3)


def codes_of(spark, rows, **sizes):
    coded, books = vector_codes.compress(frame(spark, rows), **sizes)
    return {r.id: (list(r.codes), r.error) for r in coded.collect()}, books


def test_codes_equal_plain_rounds(spark):
    made = np.random.default_rng(2)
    vectors = made.normal(0, 1, (900, 8)) * made.choice([0.01, 1, 30], (900, 1))  # near, usual and far
    vectors[100:160] = vectors[5]  # copies, also among the first entries
    vectors[10:14] = np.round(vectors[10:14])  # ties
    rows = [(i, np.float32(v).tolist(), i % 3) for i, v in enumerate(vectors)]
    rows += [(2000, None, 1), (2001, [1.0, None] * 4, 1), (2002, [NAN] * 8, 1), (2003, [INF] * 8, None), (2004, [], 1)]
    for sizes in ({"parts": 4, "entries": 32, "rounds": 4}, {"parts": 2, "entries": 5, "rounds": 7}, {"parts": 1, "entries": 1, "rounds": 2}):
        got, books = codes_of(spark, rows, **sizes)
        expected, entries = plain_codes(rows, **sizes)
        assert got == expected and (books.history[-1] == entries).all()


def test_bounds_rule_out_groups_but_never_the_nearest(monkeypatch):
    """Well separated groups are measured once; the codes stay those of a full comparison."""
    made = np.random.default_rng(3)
    centres = np.arange(64)[:, None] * np.full(4, 1000)
    x = (centres[made.integers(0, 64, 3000)] + made.integers(-40, 40, (3000, 4))).astype("i8")
    books = vector_codes.Codebooks(centres[None] + 7)
    code, bound, stamp = np.zeros(3000, "i4"), np.zeros((3000, 8), "i4"), np.zeros((3000, 8), "i4")
    for turn in range(4):
        before = stamp.copy()
        books.assign(0, x, code, bound, stamp)
        assert (code == ((x[:, None] - books.history[-1][0]) ** 2).sum(2).argmin(1)).all()
        measured = (stamp == turn).mean() if turn else 1
        assert turn < 2 or measured < 0.2, (turn, measured, (before != stamp).mean())
        books.refine([(0, e, int((code == e).sum()), x[code == e].sum(0)) for e in np.unique(code)])


def test_odd_tables(spark):
    assert codes_of(spark, []) == ({}, None)
    assert codes_of(spark, [(1, None, 1)]) == ({}, None)
    got, books = codes_of(spark, [(1, [1e30, 0.5, -1e30], 1), (1, [1e30, 0.5, -1e30], 1), (None, [0.0, 0.0, 0.0], 1), (5, [1.0], 1)])
    assert set(got) == {1, None} and got[1] == ([0, 0, 0, 0], 0)
    assert books.history[0][:, 0].ravel().tolist() == [vector_codes.LIMIT, 512, -vector_codes.LIMIT, 0]
