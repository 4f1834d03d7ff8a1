"""Similarity search, indexes and support jobs, checked against brute force."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from strata.plans import support
from strata.plans.sql import reference_sql
from tests.compare import assert_same_rows, duck


def brute_force(index_rows, query_rows, k, ties):
    """Rank every (query, index row) pair in Python: the exact answer."""
    out = {}
    for qid, qv in query_rows:
        qv = np.asarray(qv, dtype=float)
        scored = []
        for row in index_rows:
            v = np.asarray(row["embedding"], dtype=float)
            if not np.any(v) or not np.any(qv):
                continue
            s = float(qv @ v / (np.linalg.norm(qv) * np.linalg.norm(v)))
            scored.append((-round(s, 6), tuple((x is None, x) for x in (row[t] for t in ties)), s, row))
        scored.sort(key=lambda x: (x[0], x[1]))
        out[qid] = [(r[3][ties[0]], r[2]) for r in scored[:k]]
    return out


def test_ticket_search_equals_brute_force(spark, sf_dir):
    index = support.ticket_index_job(spark, sf_dir)
    got = {}
    for r in support.similar_tickets(index).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.ticket_id)
    rows = [r.asDict() for r in index.collect()]
    cands = [r for r in rows if (r["status"] or "").strip().lower() == "resolved" and r["resolution"] is not None]
    queries = [(r["ticket_id"], r["embedding"]) for r in rows if (r["status"] or "").strip().lower() != "resolved"]
    expected = brute_force(cands, queries, 3, ["ticket_id"])
    assert {q: [t for t, _ in v] for q, v in expected.items() if v} == got


def test_recommendations_follow_matches(spark, sf_dir):
    rec = support.recommend_job(spark, sf_dir).collect()
    index = support.ticket_index_job(spark, sf_dir)
    matches = {}
    for r in support.similar_tickets(index).orderBy("query_id", "rank").collect():
        matches.setdefault(r.query_id, []).append((r.ticket_id, r.resolution))
    for r in rec:
        m = matches.get(r.request_id, [])
        assert r.similar_ticket_ids == [t for t, _ in m]
        assert r.recommended_resolution == (m[0][1] if m else None)


@pytest.mark.parametrize("name,job", [("ticket_lookup", support.ticket_lookup_job),
                                      ("prorated_credit", support.prorated_credit_job)])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_support_matches_reference(spark, request, name, job, folder):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables), duck(tables, reference_sql(name)))


def test_lookup_binds_values_literally(spark):
    # Made-up tickets for the test; the second issue holds SQL wildcard characters.
    t = spark.createDataFrame([("T1", "50% off _now_", "x"), ("T2", "half off now", "y"), ("T3", None, "z")],
                              "ticket_id string, issue string, status string")
    for c in support.TICKET_COLUMNS:
        if c not in t.columns:
            t = t.withColumn(c, F.lit(None).cast("string"))
    assert [r.ticket_id for r in support.ticket_lookup(t, issue_contains="50% off _").collect()] == ["T1"]
    assert [r.ticket_id for r in support.ticket_lookup(t, issue_contains="%").collect()] == ["T1"]


def test_credit_function(spark):
    from strata.functions.credit import calculate_credit, register_calculate_credit
    register_calculate_credit(spark)
    assert spark.sql("SELECT calculate_credit(90, 15) AS c").collect()[0].c == 45.0
    assert spark.range(1).select(calculate_credit(F.lit(90.0), F.lit(15)).alias("c")).collect()[0].c == 45.0
