"""Properties of the table-maintenance operators on generated keyed tables."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators.merge import apply_change_feed, change_feed, merge_scd2, start_history, upsert

SCHEMA = "k int, a string, b int"
rows_strategy = st.dictionaries(st.integers(0, 12), st.tuples(st.sampled_from(["x", "y", None]),
                                                              st.one_of(st.none(), st.integers(0, 3))),
                                max_size=10)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _df(spark, d):
    return spark.createDataFrame([(k, a, b) for k, (a, b) in d.items()], SCHEMA)


def _set(df):
    return sorted(map(tuple, df.collect()), key=repr)


@SETTINGS
@given(target=rows_strategy, source=rows_strategy)
def test_upsert_is_idempotent_and_keeps_source_rows(spark, target, source):
    t, s = _df(spark, target), _df(spark, source)
    once = upsert(t, s, ["k"])
    assert _set(upsert(once, s, ["k"])) == _set(once)
    expected = {**target, **source}
    assert _set(once) == sorted(((k, a, b) for k, (a, b) in expected.items()), key=repr)


@SETTINGS
@given(old=rows_strategy, new=rows_strategy)
def test_change_feed_applied_to_old_gives_new(spark, old, new):
    o, n = _df(spark, old), _df(spark, new)
    feed = change_feed(o, n, ["k"])
    assert _set(apply_change_feed(o, feed, ["k"]).select("k", "a", "b")) == _set(n)


@SETTINGS
@given(first=rows_strategy, second=rows_strategy)
def test_scd2_one_current_row_per_key_and_idempotent(spark, first, second):
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    h = start_history(_df(spark, first), F.lit(t0))
    merged = merge_scd2(h, _df(spark, second), ["k"], ["a", "b"], F.lit(t1))
    current = merged.filter("is_current").groupBy("k").count().filter("count > 1").count()
    assert current == 0
    assert _set(merge_scd2(merged, _df(spark, second), ["k"], ["a", "b"], F.lit(t1))) == _set(merged)
    keys = set(first) | set(second)
    assert {r.k for r in merged.filter("is_current").collect()} == keys
