"""Upserts, type-2 history and change feeds over database extracts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators.merge import (DuplicateKeyError, apply_change_feed, change_feed, merge_scd2,
                                    start_history, upsert)
from strata.plans import extracts
from strata.plans.sql import reference_sql
from strata.sources.stored import StoredTable
from tests.compare import assert_same_rows, duck

BATCH_QUERIES = {
    "customer_current_upsert": extracts.customer_upsert_job,
    "order_header_upsert": extracts.order_header_current_job,
    "customer_scd2_merge": extracts.customer_scd2_job,
    "customer_change_feed": extracts.customer_change_feed_job,
    "customer_history_replay": extracts.customer_history_job,
}


@pytest.mark.parametrize("name", sorted(BATCH_QUERIES))
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, name, folder):
    tables = request.getfixturevalue(folder)
    assert_same_rows(BATCH_QUERIES[name](spark, tables), duck(tables, reference_sql(name)))


def test_upsert_small_case(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    source = spark.createDataFrame([(2, "c"), (3, "d"), (3, "d")], "k int, v string")
    got = sorted(tuple(r) for r in upsert(target, source, ["k"]).collect())
    assert got == [(1, "a"), (2, "c"), (3, "d")]
    again = sorted(tuple(r) for r in upsert(upsert(target, source, ["k"]), source, ["k"]).collect())
    assert again == got
    with pytest.raises(DuplicateKeyError):
        upsert(target, spark.createDataFrame([(3, "x"), (3, "y")], "k int, v string"), ["k"])


def test_scd2_null_to_value_is_a_change_and_idempotent(spark):
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    h = start_history(spark.createDataFrame([(1, None), (2, "x")], "k int, v string"), F.lit(t0))
    s = spark.createDataFrame([(1, "x"), (2, "x"), (3, "y")], "k int, v string")
    m1 = merge_scd2(h, s, ["k"], ["v"], F.lit(t1))
    m2 = merge_scd2(m1, s, ["k"], ["v"], F.lit(t1))
    rows = sorted(((r.k, r.v, r.is_current, r.effective_end_date) for r in m1.collect()), key=repr)
    assert rows == sorted([(1, None, False, t1), (1, "x", True, None), (2, "x", True, None), (3, "y", True, None)], key=repr)
    assert sorted(map(tuple, m2.collect()), key=repr) == sorted(map(tuple, m1.collect()), key=repr)


def test_history_replay_equals_one_shot(spark, sf_dir):
    replay = extracts.customer_history_job(spark, sf_dir)
    oneshot = extracts.customer_history_oneshot(spark, sf_dir).select(*replay.columns)
    assert sorted(map(tuple, replay.collect()), key=repr) == sorted(map(tuple, oneshot.collect()), key=repr)
    current = replay.filter("is_current").groupBy("CustomerID").count().filter("count > 1").count()
    assert current == 0


def test_change_feed_round_trip(spark, sf_dir):
    ex = extracts._extracts(spark, sf_dir, "customer_extracts")
    times = extracts.extract_times(ex)
    old, new = extracts.snapshot(ex, times[0]), extracts.snapshot(ex, times[-1])
    feed = change_feed(old, new, ["CustomerID"])
    rebuilt = apply_change_feed(old, feed, ["CustomerID"]).select(*new.columns)
    assert sorted(map(tuple, rebuilt.collect()), key=repr) == sorted(map(tuple, new.collect()), key=repr)


def test_extracts_may_be_applied_singly_or_at_once(spark, sf_dir, scratch):
    ex = extracts._extracts(spark, sf_dir, "order_header_extracts")
    at_once = extracts.apply_extracts(StoredTable(spark, f"{scratch}/a"), ex, ["SalesOrderID"])
    table = StoredTable(spark, f"{scratch}/b")
    for at in extracts.extract_times(ex):
        extracts.apply_extracts(table, ex.filter(F.col("_extracted_at") <= F.lit(at)), ["SalesOrderID"])
    commits = table._numbers()
    singly = extracts.apply_extracts(table, ex, ["SalesOrderID"])  # nothing new
    assert len(commits) > 1 and table._numbers() == commits
    assert sorted(map(tuple, singly.select(*at_once.columns).collect()), key=repr) == sorted(map(tuple, at_once.collect()), key=repr)


def test_stored_history_rejects_two_rows_for_a_key_and_keeps_a_second_run_out(spark, scratch):
    days = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    ex = spark.createDataFrame([(1, "a", days[0]), (1, "a", days[0]), (1, "b", days[1]), (2, "x", days[2]), (2, "y", days[2])],
                               "k int, v string, _extracted_at timestamp")
    table = StoredTable(spark, scratch)
    for at in (days[0], days[1], days[0], days[1]):
        extracts.merge_extract_history(table, ex, at, ["k"], ["v"])
    expected = [(1, "a", days[0], days[1], False), (1, "b", days[1], None, True)]
    assert sorted(map(tuple, table.read().collect())) == expected
    with pytest.raises(DuplicateKeyError):
        extracts.merge_extract_history(table, ex, days[2], ["k"], ["v"])
    assert sorted(map(tuple, table.read().collect())) == expected


def test_columns_and_rows_added_to_a_stored_table(spark, scratch):
    table = StoredTable(spark, scratch)
    table.insert(spark.createDataFrame([(1, "a")], "k int, v string"))
    assert [tuple(r) for r in table.add_column("w", F.upper("v")).collect()] == [(1, "a", "A")]
    table.insert(spark.createDataFrame([(7, 2)], "n int, k int"))
    assert sorted(tuple(r) for r in StoredTable(spark, scratch).read().select("k", "v", "w", "n").collect()) == [(1, "a", "A", None), (2, None, None, 7)]


def test_table_profile(spark, sf_dir):
    rows = {r.table_name: r for r in extracts.table_profile_job(spark, sf_dir).collect()}
    assert rows["tariff_plans"].row_count == 9 and rows["tariff_plans"].file_count == 1
    assert all(r.fits_broadcast == (r.size_bytes <= 10 * 1024 * 1024) for r in rows.values())
