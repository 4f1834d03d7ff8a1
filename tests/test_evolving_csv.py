"""Loading CSV files that gain columns: interrupted loads, new columns and odd files. All rows are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from strata.sources.files import EvolvingCsvTable

KNOWN = StructType([StructField("id", IntegerType()), StructField("fare", DoubleType())])


@pytest.fixture()
def table(spark, scratch):
    return EvolvingCsvTable(spark, f"{scratch}/bronze", f"{scratch}/loads", KNOWN)


def land(scratch, name, text):
    path = f"{scratch}/in/{name}"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def rows(table, *columns):
    return sorted((tuple(r) for r in table.read().select(*columns).collect()), key=repr)


def test_columns_are_added_and_files_loaded_once(table, scratch):
    land(scratch, "a.csv", "id,fare\n1,2.5\n2,\n")
    assert table.load(f"{scratch}/in") == 1 and table.load(f"{scratch}/in") == 0
    land(scratch, "day 2/b.csv", 'fare,"note, long",id,zone\n3.5,x,3,7\n"4.5","two\nlines",4,8\n')
    land(scratch, "c.csv", "id,zone\n5,1.5\n")
    land(scratch, "empty.csv", "")
    land(scratch, "notes.txt", "id\n9\n")
    assert table.load(f"{scratch}/in", max_files=10) == 2  # a file without a single byte holds nothing to load
    assert rows(table, "id", "fare", "note, long", "zone") == [
        (1, 2.5, None, None), (2, None, None, None), (3, 3.5, "x", 7.0), (4, 4.5, "two\nlines", 8.0), (5, None, None, 1.5)]
    assert {r.source_file for r in table.read().collect()} == {"a.csv", "day 2/b.csv", "c.csv"}
    assert table.read().schema["zone"].dataType == DoubleType() and table.read().schema["note, long"].dataType == StringType()


def test_values_that_do_not_fit_are_kept_as_text(table, scratch):
    land(scratch, "a.csv", "id,fare\none,1\n2,2\n")
    table.load(f"{scratch}/in")
    assert rows(table, "id", "fare", "unread_row") == [(2, 2.0, None), (None, 1.0, "one,1")]


def test_load_stopped_between_data_and_record_is_repeated(table, scratch, monkeypatch):
    land(scratch, "a.csv", "id,fare\n1,2.5\n")
    table.load(f"{scratch}/in")
    land(scratch, "b.csv", "id,extra\n2,5\n")
    land(scratch, "c.csv", "id,extra\n3,6\n")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        # The rows of b and c are written; their schema and the list of loaded files are not.
        patch.setattr(table.spark, "createDataFrame", stop)
        with pytest.raises(Exception):
            table.load(f"{scratch}/in")
    assert os.path.isdir(f"{scratch}/bronze/batch=1")
    land(scratch, "d.csv", "id\n4\n")
    assert table.load(f"{scratch}/in") == 3
    assert rows(table, "id", "fare", "extra") == [(1, 2.5, None), (2, None, 5), (3, None, 6), (4, None, None)]
