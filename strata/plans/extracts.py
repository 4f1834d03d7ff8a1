"""Database extracts: current-state tables, type-2 history and change feeds.

An extract table is a log of full snapshots of a source table, each row
stamped with ``_extracted_at``. Current state, history and change feeds are
derived from the log with keyed joins and aggregates, so work is spread by
key and no snapshot passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.catalog import read_table, table_path
from strata.operators.merge import (change_feed, history_from_snapshots, latest_per_key, merge_scd2,
                                    start_history, upsert)
from strata.operators.profile import table_profile
from strata.session import delete_at_exit, ensure_utc, work_path
from strata.sources.stored import StoredTable

EXTRACT_TIME = "_extracted_at"
META_COLUMNS = ["_extracted_at", "_source_system", "_source_table"]
CUSTOMER_KEY = ["CustomerID"]
CUSTOMER_COMPARE = ["PersonID", "StoreID", "TerritoryID", "AccountNumber"]
CUSTOMER_CHANGE_COMPARE = ["PersonID", "StoreID", "TerritoryID", "AccountNumber", "ModifiedDate"]
ORDER_KEY = ["SalesOrderID"]


def extract_times(extracts: DataFrame) -> list:
    """The distinct extract times in ascending order (one small value per extract)."""
    return [r[0] for r in extracts.select(EXTRACT_TIME).distinct().orderBy(EXTRACT_TIME).collect()]


def snapshot(extracts: DataFrame, at) -> DataFrame:
    """The distinct rows of one extract, without the metadata columns."""
    data_cols = [c for c in extracts.columns if c not in META_COLUMNS]
    return extracts.filter(F.col(EXTRACT_TIME) == F.lit(at)).select(*data_cols).distinct()


def current_state(extracts: DataFrame, keys: list[str]) -> DataFrame:
    """Each key's row from the latest extract containing it.

    Equal to applying every extract in time order as an upsert; computed in
    one aggregation with ``max_by`` so it does not depend on batching.
    """
    data_cols = [c for c in extracts.columns if c not in META_COLUMNS]
    rows = extracts.select(*data_cols, EXTRACT_TIME).distinct()
    return latest_per_key(rows, keys, [EXTRACT_TIME]).select(*data_cols)


def apply_extracts(table: StoredTable, extracts: DataFrame, keys: list[str]) -> DataFrame:
    """Bring a stored current-state table up to date with all extracts that it doesn't hold yet.

    The new extracts are reduced to one row per key and merged in one step,
    which gives the same as applying them one by one. Without a new extract
    the table isn't touched.
    """
    since = table.notes().get("extracted_until")
    fresh = extracts if since is None else extracts.filter(F.col(EXTRACT_TIME) > F.lit(since).cast("timestamp"))
    latest = fresh.agg(F.date_format(F.max(EXTRACT_TIME), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
    if latest is None:
        held = table.read()
        return fresh.drop(*META_COLUMNS) if held is None else held
    return table.replace(upsert(table.read(), current_state(fresh, keys), keys, check_unique=False), {"extracted_until": latest})


def merge_extract_history(table: StoredTable, extracts: DataFrame, at, keys: list[str], compare: list[str]) -> DataFrame:
    """Merge the extract of time ``at`` into a stored type-2 history, unless that was done before."""
    stamp = f"{at:%Y-%m-%d %H:%M:%S.%f}"
    if stamp > table.notes().get("extracted_until", ""):
        table.replace(merge_scd2(table.read(), snapshot(extracts, at), keys, compare, F.lit(at)), {"extracted_until": stamp})
    return table.read()


def replay_history(spark: SparkSession, extracts: DataFrame, keys: list[str], compare: list[str],
                   workspace: str | None = None) -> DataFrame:
    """Merge every extract in time order into a type-2 history table.

    After each merge the history is written to ``workspace`` and read back,
    so each step starts from stored data rather than a growing plan.
    """
    history = None
    for i, at in enumerate(extract_times(extracts)):
        source = snapshot(extracts, at)
        as_of = F.lit(at).cast("timestamp")
        history = start_history(source, as_of) if history is None else merge_scd2(history, source, keys, compare, as_of)
        if workspace:
            path = f"{workspace}/history_{i:05d}"
            history.write.mode("overwrite").parquet(path)
            history = spark.read.parquet(path)
    return history


# ------------------------------------------------------------------- jobs ----

def _extracts(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, name)


def _work_table(spark: SparkSession, name: str) -> StoredTable:
    path = work_path(spark, name)
    delete_at_exit(spark, path)
    return StoredTable(spark, path)


def customer_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the newest customer extract to the stored current state, which begins with the first one."""
    ex = _extracts(spark, tables_dir, "customer_extracts")
    times = extract_times(ex)
    table = _work_table(spark, "customer_current")
    for at in (times[0], times[-1]):
        table.replace(upsert(table.read(), snapshot(ex, at), CUSTOMER_KEY))
    return table.read()


def order_header_current_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored current state of every order header after all extracts."""
    return apply_extracts(_work_table(spark, "order_header_current"), _extracts(spark, tables_dir, "order_header_extracts"), ORDER_KEY)


def customer_scd2_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the second customer extract into the stored history that the first one started."""
    ex = _extracts(spark, tables_dir, "customer_extracts")
    table = _work_table(spark, "customer_history")
    for at in extract_times(ex)[:2]:
        merge_extract_history(table, ex, at, CUSTOMER_KEY, CUSTOMER_COMPARE)
    return table.read()


def customer_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ex = _extracts(spark, tables_dir, "customer_extracts")
    return replay_history(spark, ex, CUSTOMER_KEY, CUSTOMER_COMPARE, work_path(spark, "customer_history"))


def customer_history_oneshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    ex = _extracts(spark, tables_dir, "customer_extracts")
    data_cols = [c for c in ex.columns if c not in META_COLUMNS]
    return history_from_snapshots(ex.select(*data_cols, EXTRACT_TIME), CUSTOMER_KEY, CUSTOMER_COMPARE, EXTRACT_TIME)


def customer_change_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserted, updated and deleted customers between the last two extracts."""
    ex = _extracts(spark, tables_dir, "customer_extracts")
    times = extract_times(ex)
    old, new = (times[-2], times[-1]) if len(times) > 1 else (times[0], times[0])
    feed = change_feed(snapshot(ex, old), snapshot(ex, new), CUSTOMER_KEY, CUSTOMER_CHANGE_COMPARE)
    return feed.select("CustomerID", "_change_type", "PersonID", "StoreID", "TerritoryID", "AccountNumber",
                       "ModifiedDate")


LANDED_TABLES = ["meter_readings", "tariff_plans", "energy_customers", "order_messages", "trip_records",
                 "support_tickets", "subscribers", "customer_extracts", "order_header_extracts"]


def table_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_profile(spark, {n: table_path(tables_dir, n) for n in LANDED_TABLES})
