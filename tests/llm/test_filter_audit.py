"""The filter audit against a plain simulation of every order, on small invented texts."""

import collections
import itertools
import random
import re

from strata.llm import filter_audit


def failed(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": text in earlier}


def simulate(rows, labels):
    """Walk every document through every order; returns {(part, order, step): measures}."""
    parts = collections.defaultdict(list)
    earlier = set()
    for i, text, part in sorted(rows, key=lambda r: r[0]):
        parts[part or ""].append((i, failed(text or "", earlier)))
        earlier.add(text or "")
    out = {}
    for part, docs in parts.items():
        shapley = collections.Counter()
        for order in itertools.permutations("ABCDE"):
            left = docs
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if d[1][letter]]
                shapley[letter] += len(gone)
                fails = [d for d in docs if d[1][letter]]
                left = [d for d in left if not d[1][letter]]
                out[part, "".join(order), step] = [
                    len(left), len(gone), len(fails) - len(gone), sum(sum(d[1].values()) == 1 for d in fails),
                    sum(labels.get(d[0], (0, 0))[0] == 1 for d in gone), sum(labels.get(d[0], (0, 0))[1] == 1 for d in gone)]
        for (p, order, step), values in out.items():
            if p == part:
                values.append(shapley[order[step - 1]])
    return out


def test_audit_equals_simulation(spark):
    pick = random.Random(4)

    def prose(n, letters="abcdefgh", end=""):
        return " ".join("".join(pick.choices(letters, k=5)) + end for _ in range(n))

    long = prose(30000)
    texts = [None, "", " \n\t", "One", prose(60), prose(60, end="$"), prose(60, "ABCdef"), prose(60, "ab"), long, long, prose(49), "é" * 50]
    texts += [prose(pick.choice([20, 70]), pick.choice(["ab", "abcdefgh", "Abcd"]), pick.choice(["", "|"])) for _ in range(30)]
    texts += texts[4:20]
    rows = [(i, t, pick.choice(["a", "b", None, ""])) for i, t in enumerate(texts)]
    labels = {i: (pick.choice([0, 1, None]), pick.choice([0, 1])) for i in range(0, len(rows), 2)}
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, source string, mask int, part int").repartition(3)
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): list(r)[3:] for r in filter_audit.audit_filters(docs, marks).collect()}
    assert got == simulate(rows, labels)
    assert filter_audit.audit_filters(docs.limit(0), marks.limit(0)).count() == 0


def test_repeated_rows_and_null_ids(spark):
    """All but the first of equal texts fail as copies, whatever their ids."""
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (3, "a"), (3, "a")], "doc_id long, text string").selectExpr("*", "'x' AS source")
    marks = spark.createDataFrame([(None, 1, 1), (3, 1, 0)], "doc_id long, quality int, toxic int")
    first = {r.step: r for r in filter_audit.audit_filters(docs, marks).filter("filter_order = 'EABCD'").collect()}[1]
    assert (first.kept, first.removed, first.good_lost, first.toxic_lost) == (1, 3, 1, 0)
