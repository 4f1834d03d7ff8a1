"""Stored tables and database copies: replaced while read, interrupted, rerun."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest

from strata.plans import database_sales
from strata.sources import incremental
from strata.sources.database import FrameTable, time_range_predicates
from strata.sources.incremental import DatabaseCopy, compare_copy
from strata.sources.sinks import materialize
from strata.sources.stored import StoredTable

T = dt.datetime
BOUNDS = (T(2024, 1, 1), T(2024, 2, 1))


def test_replace_reads_itself_and_survives_a_failed_attempt(spark, scratch):
    table = StoredTable(spark, f"file:{scratch}/t")
    assert table.read() is None and table.notes() == {} and not table.exists()
    table.replace(spark.range(3), {"step": 1})
    for step in (2, 3, 4):
        table.replace(table.read().selectExpr("id + 1 AS id"), {"step": step})
    assert sorted(r.id for r in table.read().collect()) == [3, 4, 5] and table.notes() == {"step": 4}
    with pytest.raises(Exception):
        table.replace(table.read().selectExpr("raise_error('stopped') AS id"), {"step": 5})
    assert sorted(r.id for r in table.read().collect()) == [3, 4, 5] and table.notes() == {"step": 4}
    assert table.replace(spark.range(0)).count() == 0


def test_any_time_ranges_hold_every_row_once(spark):
    rows = [(i, T(2023, 12, 25) + dt.timedelta(hours=7 * i)) for i in range(200)] + [(900, None), (901, T(1970, 1, 1)), (902, T(2024, 1, 16, 12))]
    source = FrameTable("t", spark.createDataFrame(rows, "id long, at timestamp"))
    for lower, upper in (BOUNDS, BOUNDS[::-1], (T(2030, 1, 1), T(2031, 1, 1)), (T(2024, 1, 1), T(2024, 1, 1, 0, 0, 0, 2))):
        for n in (1, 2, 7):
            predicates = time_range_predicates("at", lower, upper, n)
            assert sorted(r.id for r in source.read_ranges(predicates).select("id").collect()) == sorted(r[0] for r in rows)


def _orders(spark, rows, extra=""):
    return FrameTable("orders", spark.createDataFrame(rows, "SalesOrderID long, CustomerID long, TerritoryID int, OrderDate timestamp, "
                                                            "ShipDate timestamp, TotalDue double, ModifiedDate timestamp" + extra))


def test_interrupted_load_is_repeated_once(spark, scratch, monkeypatch):
    """Stopped after the bronze rows are written and before the current table is; a later extract brings a column."""
    copy = DatabaseCopy(spark, scratch, "orders", ["SalesOrderID"])
    first = _orders(spark, [(1, 7, 3, T(2024, 1, 5), None, 10.5, T(2024, 1, 5)), (2, 8, 3, T(2024, 1, 6), None, 1.0, None)])

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(incremental, "upsert", stop)
        with pytest.raises(RuntimeError):
            copy.load_extract(first, T(2024, 1, 8), "shop", "ModifiedDate", BOUNDS)
    assert copy.current.read() is None
    assert copy.load_extract(first, T(2024, 1, 8), "shop", "ModifiedDate", BOUNDS)
    assert not copy.load_extract(first, T(2024, 1, 8), "shop", "ModifiedDate", BOUNDS)
    later = _orders(spark, [(2, 8, 3, T(2024, 1, 6), T(2024, 1, 9), 1.0, T(2024, 1, 9), "x")], ", Note string")
    assert copy.load_extract(later, T(2024, 2, 5), "shop", "ModifiedDate", BOUNDS)
    assert {(r.SalesOrderID, r.Note) for r in copy.bronze().collect()} == {(1, None), (2, None), (2, "x")} and copy.bronze().count() == 3
    assert {r.SalesOrderID: (r.ShipDate, r.Note) for r in copy.current.read().collect()} == {1: (None, None), 2: (T(2024, 1, 9), "x")}


def test_monthly_sales_by_kind_of_customer(spark, scratch):
    orders = _orders(spark, [(1, 7, 3, T(2024, 1, 5), T(2024, 1, 9), 10.5, T(2024, 1, 5)), (2, 7, 3, T(2024, 1, 31, 23), None, 0.25, None),
                             (3, 8, 3, T(2024, 1, 1), None, 4.0, T(2024, 3, 5)), (4, 99, None, T(2024, 2, 1), None, 2.0, T(2024, 1, 5))])
    customers = FrameTable("customers", spark.createDataFrame([(7, 500, T(2024, 1, 1)), (8, None, T(2024, 1, 1))],
                                                              "CustomerID long, StoreID long, ModifiedDate timestamp"))
    extracts = [(T(2024, 3, 6), orders, "orders"), (T(2024, 3, 6), customers, "customers")]
    expected = {(dt.date(2024, 1, 1), 3, "store", 2, 1, 1, 10.75), (dt.date(2024, 1, 1), 3, "person", 1, 0, 1, 4.0),
                (dt.date(2024, 2, 1), None, None, 1, 0, 1, 2.0)}
    for _ in range(2):
        assert {tuple(r) for r in database_sales.run_sales(spark, extracts, scratch, BOUNDS, ranges=3).collect()} == expected


def test_only_modified_rows_are_loaded(spark, scratch):
    def source(*rows):
        return FrameTable("c", spark.createDataFrame(rows, "id long, v string, m timestamp"))

    copy = DatabaseCopy(spark, scratch, "c", ["id"])
    assert copy.load_modified(source((1, "a", T(2024, 1, 1)), (2, "b", T(2024, 1, 3)), (2, "b", T(2024, 1, 3)), (3, "c", T(2024, 1, 2))), "m") == 4
    # 1 changes without a new date, 3 is deleted, 4 is new but older than the watermark, 5 was modified at the watermark.
    last = source((1, "A", T(2024, 1, 1)), (2, "B", T(2024, 1, 4)), (4, "d", T(2024, 1, 2)), (5, "e", T(2024, 1, 3)))
    assert copy.load_modified(last, "m") == 2
    held = copy.current.notes()
    assert copy.load_modified(last, "m") == 1 and copy.current.notes() == held == {"watermark": "2024-01-04 00:00:00.000000"}
    status = {r.id: (r.v, r.load_status) for r in compare_copy(copy.current.read(), last.read(), "id", ["v", "m"]).collect()}
    assert status == {1: ("a", "stale"), 2: ("B", "same"), 3: ("c", "deleted"), 4: (None, "missing"), 5: ("e", "same")}


def test_work_tables_pass_rows_to_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], names=["n"])

    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch", None)
    found = materialize(spark.range(0, 5000, 1, 1).mapInArrow(sizes, "n long"), "batch-sizes")
    assert [r.n for r in found.collect()] == [1000] * 5
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch", None) == before
