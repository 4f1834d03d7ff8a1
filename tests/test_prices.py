"""Price periods of products, also of one that holds most of the messages."""

from __future__ import annotations

import random
from itertools import groupby

import pytest

from strata.operators.runs import runs_of_equal_values
from strata.plans import prices
from strata.plans.sql import reference_sql
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_price_history_matches_reference_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same_rows(prices.price_history_job(spark, tables), duck(tables, reference_sql("product_price_history")))


def plain_runs(rows):
    out = {}
    for key, mine in groupby(sorted(rows, key=lambda r: (str(r[0]), r[1])), key=lambda r: r[0]):
        runs = [list(g) for _, g in groupby(mine, key=lambda r: r[2])]
        for i, run in enumerate(runs):
            out[key, i + 1] = (run[0][2], len(run), run[0][1], runs[i + 1][0][1] if i + 1 < len(runs) else None)
    return out


@pytest.mark.parametrize("values", [[1.0], [1.0, 2.0, None], [1.0] * 200 + [2.0]])
def test_runs_cross_task_borders(spark, values):
    """One key holds nearly all rows; few, many and alternating changes of the value."""
    pick = random.Random(len(values))
    rows = [("hot" if pick.random() < 0.9 else pick.choice(["a", "b", None]), i, pick.choice(values)) for i in range(4000)]
    pick.shuffle(rows)
    runs = runs_of_equal_values(spark.createDataFrame(rows, "k string, at int, v double").repartition(5), "k", ["at"], "v")
    got = {(r.k, r.run): (r.v, r.rows, r.first.at, r.next_first and r.next_first.at) for r in runs.collect()}
    assert got == plain_runs(rows)


def test_repeated_and_late_messages_change_nothing(spark):
    """Invented messages: a price that returns, two prices at one order time, copies, and any order of arrival."""
    rows = [("p", 5.0, "2024-01-01 10:00:00", 1, "0"), ("p", 6.0, "2024-01-01 11:00:00", 2, "0"), ("p", 6.0, "2024-01-01 12:00:00", 1, "1"),
            ("p", 5.0, "2024-01-01 12:00:00", 3, "0"), ("p", None, "2024-01-02 00:00:00", 4, "0"), ("q", 1.0, None, 5, "0"), (None, 1.0, "2024-01-01 10:00:00", 6, "0")]
    expected = [(1, 5.0, "10", "11", 1), (2, 6.0, "11", "12", 2), (3, 5.0, "12", None, 1)]
    for arrived in (rows, rows[::-1] + rows[:4]):
        parsed = spark.createDataFrame(arrived, "product_id string, base_price double, t string, sequence_number long, partition_id string")
        history = prices.product_price_history(parsed.withColumn("order_timestamp_parsed", parsed.t.cast("timestamp"))).orderBy("period").collect()
        assert [(r.period, r.base_price, f"{r.valid_from:%H}", r.valid_to and f"{r.valid_to:%H}", r.message_count) for r in history] == expected
