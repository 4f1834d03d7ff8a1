"""Keyed table maintenance: upsert, type-2 history and change feeds.

All operators return the new state as a DataFrame; ``StoredTable.replace``
stores it while the old state is still being read. Joins
are keyed equi-joins, so Spark hash-partitions both sides on the key and no
key's rows ever need to meet rows of another key.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRESENT_T = "__in_target"
PRESENT_S = "__in_source"


def _key_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Key equality with '=' semantics: NULL keys never match."""
    return reduce(lambda a, b: a & b, (left[k] == right[k] for k in keys))


def any_change(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    """TRUE when any column differs, NULL-safe (NULL equals NULL)."""
    if not columns:
        return F.lit(False)
    return reduce(lambda a, b: a | b, (~left[c].eqNullSafe(right[c]) for c in columns))


class DuplicateKeyError(ValueError):
    """The source holds two different rows for one key."""


def assert_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Reject a source that has two different rows for one key.

    Identical repeated rows are allowed (they are collapsed by the caller).
    The check is one aggregation; only a single offending key reaches the
    driver.
    """
    dup = (df.distinct().groupBy(*keys).count().filter(F.col("count") > 1)
           .select(*keys).limit(1).collect())
    if dup:
        raise DuplicateKeyError(f"source has conflicting rows for key {dup[0].asDict()}")


def upsert(target: DataFrame | None, source: DataFrame, keys: Sequence[str],
           update_columns: Sequence[str] | None = None, check_unique: bool = True) -> DataFrame:
    """Type-1 merge: matched keys take the source's values, new keys are inserted.

    Target rows whose key is not in the source stay as they are. Only the
    listed ``update_columns`` (default: every non-key column) are taken from
    the source on a match. A missing target yields the source. Identical
    repeated source rows count once; different rows for one key are rejected.
    """
    source = source.distinct()
    if check_unique:
        assert_unique_keys(source, keys)
    if target is None:
        return source
    columns = target.columns
    non_keys = [c for c in columns if c not in keys]
    updated = set(non_keys if update_columns is None else update_columns)
    t = target.withColumn(PRESENT_T, F.lit(True)).alias("t")
    s = source.select(*columns).withColumn(PRESENT_S, F.lit(True)).alias("s")
    joined = t.join(s, _key_match(t, s, keys), "full_outer")
    from_source = F.col(f"s.{PRESENT_S}").isNotNull()
    from_target = F.col(f"t.{PRESENT_T}").isNotNull()
    out = []
    for c in columns:
        if c in keys:
            out.append(F.when(from_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        elif c in updated:
            out.append(F.when(from_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.when(from_target, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
    return joined.select(*out)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   latest: bool = True) -> DataFrame:
    """One row per key: the row with the largest (or smallest) ``order`` tuple.

    Uses ``max_by``/``min_by`` aggregates, which combine partially on the map
    side, so a key holding a large share of all rows is reduced in every
    task before the shuffle instead of being sorted in one task.
    """
    payload = [c for c in df.columns if c not in keys]
    pick = F.max_by if latest else F.min_by
    ordering = F.struct(*[F.col(c) for c in order])
    chosen = pick(F.struct(*[F.col(c) for c in payload]), ordering).alias("__row")
    return df.groupBy(*keys).agg(chosen).select(*keys, *[F.col(f"__row.{c}").alias(c) for c in payload])


# ---------------------------------------------------------------- type 2 ----

IS_CURRENT = "is_current"
START = "effective_start_date"
END = "effective_end_date"


def start_history(source: DataFrame, as_of: Column) -> DataFrame:
    """A new history table: every source row current from ``as_of``."""
    return (source.distinct()
            .withColumn(START, as_of.cast("timestamp"))
            .withColumn(END, F.lit(None).cast("timestamp"))
            .withColumn(IS_CURRENT, F.lit(True)))


def merge_scd2(history: DataFrame | None, source: DataFrame, keys: Sequence[str],
               compare_columns: Sequence[str], as_of: Column) -> DataFrame:
    """Type-2 merge of a snapshot into a history table.

    Current rows whose key is in the source with a difference in a compared
    column (NULL-safe) are closed at ``as_of`` and the source version is added
    as current from ``as_of``. New keys are added as current. Keys absent
    from the source stay open; closed rows are never touched. Identical
    repeated source rows count once; different rows for one key are rejected.
    """
    assert_unique_keys(source, keys)
    if history is None:
        return start_history(source, as_of)
    base_cols = [c for c in history.columns if c not in (START, END, IS_CURRENT)]
    source = source.select(*base_cols).distinct()
    as_of = as_of.cast("timestamp")
    closed = history.filter(~F.col(IS_CURRENT))
    current = history.filter(F.col(IS_CURRENT)).withColumn(PRESENT_T, F.lit(True)).alias("h")
    s = source.withColumn(PRESENT_S, F.lit(True)).alias("s")
    j = current.join(s, _key_match(current, s, keys), "full_outer")
    in_h = F.col(f"h.{PRESENT_T}").isNotNull()
    in_s = F.col(f"s.{PRESENT_S}").isNotNull()
    changed = in_h & in_s & reduce(
        lambda a, b: a | b, (~F.col(f"h.{c}").eqNullSafe(F.col(f"s.{c}")) for c in compare_columns))
    hist_cols = [F.col(f"h.{c}").alias(c) for c in history.columns]
    src_cols = [F.col(f"s.{c}").alias(c) for c in base_cols]

    kept = j.filter(in_h & ~changed).select(*hist_cols)
    closing = j.filter(changed).select(
        *[F.col(f"h.{c}").alias(c) for c in base_cols],
        F.col(f"h.{START}").alias(START), as_of.alias(END), F.lit(False).alias(IS_CURRENT))
    opened = j.filter(changed | ~in_h).select(
        *src_cols, as_of.alias(START), F.lit(None).cast("timestamp").alias(END),
        F.lit(True).alias(IS_CURRENT))
    return closed.unionByName(kept).unionByName(closing).unionByName(opened)


def history_from_snapshots(snapshots: DataFrame, keys: Sequence[str], compare_columns: Sequence[str],
                           snapshot_time: str) -> DataFrame:
    """The type-2 history that merging every snapshot in time order produces.

    A key opens a version at its first snapshot and at every later snapshot
    where a compared column differs from the previous snapshot that held the
    key; each version ends where the next begins. Windows are partitioned by
    key and hold one row per snapshot, so partitions stay small however many
    rows a snapshot has.
    """
    from pyspark.sql.window import Window

    base = snapshots.distinct()
    w = Window.partitionBy(*keys).orderBy(snapshot_time)
    prev = F.lag(F.struct(*[F.col(c) for c in compare_columns])).over(w)
    now = F.struct(*[F.col(c) for c in compare_columns])
    versions = (base.withColumn("__prev", prev)
                .withColumn("__first", F.row_number().over(w) == 1)
                .filter(F.col("__first") | ~F.col("__prev").eqNullSafe(now)))
    wv = Window.partitionBy(*keys).orderBy(snapshot_time)
    return (versions.withColumn(START, F.col(snapshot_time).cast("timestamp"))
            .withColumn(END, F.lead(START).over(wv))
            .withColumn(IS_CURRENT, F.col(END).isNull())
            .drop("__prev", "__first", snapshot_time))


# ----------------------------------------------------------- change feed ----

CHANGE_TYPE = "_change_type"


def change_feed(old: DataFrame, new: DataFrame, keys: Sequence[str],
                compare_columns: Sequence[str] | None = None) -> DataFrame:
    """Rows inserted, updated and deleted between two keyed snapshots.

    Output columns: keys, ``_change_type`` ('insert', 'update', 'delete') and
    the other columns (new values, or old values for deletes). Unchanged keys
    give no row.
    """
    old = old.distinct()
    new = new.distinct()
    others = [c for c in new.columns if c not in keys]
    compare = others if compare_columns is None else list(compare_columns)
    o = old.withColumn(PRESENT_T, F.lit(True)).alias("o")
    n = new.withColumn(PRESENT_S, F.lit(True)).alias("n")
    j = o.join(n, _key_match(o, n, keys), "full_outer")
    in_o = F.col(f"o.{PRESENT_T}").isNotNull()
    in_n = F.col(f"n.{PRESENT_S}").isNotNull()
    differs = reduce(lambda a, b: a | b, (~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")) for c in compare)) \
        if compare else F.lit(False)
    change = (F.when(in_n & ~in_o, F.lit("insert"))
              .when(in_o & ~in_n, F.lit("delete"))
              .when(differs, F.lit("update")))
    def pick(c: str) -> Column:
        return F.when(in_n, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c)
    return (j.select(*[pick(k) for k in keys], change.alias(CHANGE_TYPE), *[pick(c) for c in others])
            .filter(F.col(CHANGE_TYPE).isNotNull()))


def apply_change_feed(old: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply a change feed to the old snapshot (deletes, then upserts)."""
    deletes = changes.filter(F.col(CHANGE_TYPE) == "delete").select(*keys)
    ups = changes.filter(F.col(CHANGE_TYPE) != "delete").drop(CHANGE_TYPE).select(*old.columns)
    remaining = old.distinct().join(deletes, list(keys), "left_anti")
    return upsert(remaining, ups, keys, check_unique=False)
