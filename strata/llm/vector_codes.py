"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are refined in rounds (k-means for every part). A vector keeps,
for each group of entries, a lower bound of its distance to the group and the
round in which it was measured. Since the codebooks of all rounds are kept, a
bound is carried forward by how far the entries really are from where they
were in that round, which is never more than the lengths of their single moves
added up. Only groups whose bound doesn't rule them out are measured again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.catalog import read_table
from strata.sources.sinks import materialize, release

PARTS = 4
ENTRIES = 256  # per part; its number takes two hex digits
ROUNDS = 4
GROUPS = 8  # groups of entries per part, one bound each
SCALE = 1024
LIMIT = 2**24  # largest scaled component; squared distances stay within 64 bits
FAR = 2**62


class Codebooks:
    """The entries of every part (parts x entries x width) after each round so far."""

    def __init__(self, first: np.ndarray):
        self.history = [first]
        self.groups = np.array_split(np.arange(first.shape[1]), min(GROUPS, first.shape[1]))
        self.group_of = np.repeat(np.arange(len(self.groups)), [len(g) for g in self.groups])

    @property
    def round(self) -> int:
        return len(self.history) - 1

    def displacement(self, part: int) -> np.ndarray:
        """(rounds x groups): how far any entry of the group is now from its place in that round."""
        moved = np.sqrt(((np.stack([h[part] for h in self.history]) - self.history[-1][part]).astype("f8") ** 2).sum(2))
        return np.stack([moved[:, g].max(1) for g in self.groups], 1)

    def refine(self, sums: list) -> None:
        """Move every used entry to the floored mean of its parts; rows of ``sums``: part, entry, count, sums."""
        entries = self.history[-1].copy()
        for part, entry, count, total in sums:
            entries[part, entry] = np.array(total, "i8") // count
        self.history.append(entries)

    def assign(self, part: int, x: np.ndarray, code: np.ndarray, bound: np.ndarray, stamp: np.ndarray) -> np.ndarray:
        """Update codes, bounds and stamps of the rows of ``x`` in place; returns the squared distances.

        ``bound[r, g]`` is a lower bound for all entries of group g other than
        the row's own. Comparisons leave room for rounding, so a group is only
        passed over when all of it is strictly farther away; ties are therefore
        always measured and go to the lower index.
        """
        book, moved = self.history[-1][part], self.displacement(part)
        top = max(np.abs(x).max(initial=0), np.abs(book).max(initial=0))
        kind = "f8" if 4 * int(top) ** 2 * x.shape[1] < 2**53 else "i8"  # exact either way
        x, book = x.astype(kind), book.astype(kind)
        old = code.copy()
        own = ((x - book[code]) ** 2).sum(1)
        best = own.copy()
        now = bound - np.take_along_axis(moved, stamp, 0)
        squares, lengths = (x ** 2).sum(1), (book ** 2).sum(1)
        for g, entries in enumerate(self.groups):
            rows = np.flatnonzero(now[:, g] <= np.sqrt(best) * (1 + 1e-9) + 1e-3)
            if not len(rows):
                continue
            distance = squares[rows, None] - 2 * (x[rows] @ book[entries].T) + lengths[entries]
            inside = np.flatnonzero(self.group_of[old[rows]] == g)
            distance[inside, old[rows[inside]] - entries[0]] = FAR
            place = distance.argmin(1)
            nearest = distance[np.arange(len(rows)), place]
            now[rows, g] = np.sqrt(nearest)
            place += entries[0]
            won = (nearest < best[rows]) | ((nearest == best[rows]) & (place < code[rows]))
            code[rows[won]], best[rows[won]] = place[won], nearest[won]
            bound[rows, g], stamp[rows, g] = np.minimum(now[rows, g], 2**31 - 1), self.round
        # The entry that a row has left counts again for the bound of its group.
        left = np.flatnonzero(code != old)
        g = self.group_of[old[left]]
        bound[left, g] = np.maximum(np.minimum(now[left, g], np.sqrt(own[left])), 0)
        stamp[left, g] = self.round
        return best.astype("i8")


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """Rows with a usable vector: id, label and ``x``, its components as integers."""
    usable = F.forall(vector_col, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    scaled = F.transform(vector_col, lambda v: F.floor(F.greatest(F.least(v.cast("double") * SCALE, F.lit(float(LIMIT))), F.lit(-float(LIMIT)))).cast("int"))
    return (vectors.filter((F.size(vector_col) > 0) & usable)
            .select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), scaled.alias("x")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(values: np.ndarray) -> pa.Array:
    flat = pa.array(np.ascontiguousarray(values, "i4").ravel())
    return pa.ListArray.from_arrays(np.arange(0, values.size + 1, values.shape[1], dtype="i4"), flat)


def _assigned(state: DataFrame, books: Codebooks) -> DataFrame:
    """The state after every part was given its nearest entry of the current codebooks."""
    parts, _, width = books.history[0].shape
    groups = len(books.groups)
    kinds = state.dtypes[:6]
    names = [name for name, _ in kinds]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(2), parts * width)
            code = _matrix(batch.column(3), parts).copy()
            bound, stamp = (_matrix(batch.column(i), parts * groups).copy() for i in (4, 5))
            error = np.zeros(len(x), "i8")
            for p in range(parts):
                its = slice(p * groups, (p + 1) * groups)
                error += books.assign(p, x[:, p * width:(p + 1) * width], code[:, p], bound[:, its], stamp[:, its])
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *[_lists(v) for v in (code, bound, stamp)], pa.array(error)],
                                             names=[*names, "error"])

    return state.select(*names).mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in kinds) + ", error long")


def _entry_sums(state: DataFrame, books: Codebooks) -> list:
    """Per part and used entry the number and sum of the parts assigned to it: at most parts x entries rows."""
    parts, entries, width = books.history[0].shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros((parts, entries), "i8"), np.zeros((parts, entries, width), "i8")
        for batch in batches:
            x, code = _matrix(batch.column(0), parts * width).astype("i8"), _matrix(batch.column(1), parts)
            for p in range(parts):
                order = np.argsort(code[:, p], kind="stable")
                found, start = np.unique(code[order, p], return_index=True)
                if len(found):
                    total[p, found] += np.add.reduceat(x[order, p * width:(p + 1) * width], start)
                    count[p, found] += np.diff([*start, len(order)])
        p, e = np.nonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(p.astype("i4")), pa.array(e.astype("i4")), pa.array(count[p, e]), pa.array(total[p, e].tolist(), pa.list_(pa.int64()))],
                                         names=["part", "entry", "n", "total"])

    partial = state.select("x", "codes").mapInArrow(run, "part int, entry int, n long, total array<long>")
    totals = F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(width)])
    return [tuple(r) for r in partial.groupBy("part", "entry").agg(F.sum("n"), totals).collect()]


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
             parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, Codebooks | None]:
    """Codes of all vectors (id, label, codes, error) and the codebooks that they refer to.

    The codebooks start as the parts of the vectors with the smallest ids
    (NULL ids last). Dropped are vectors that are NULL, empty, hold NULL, NaN or
    an infinity, or differ in length from the one with the smallest id. Zeros
    fill up a length that the parts don't divide. Components beyond
    +-LIMIT / SCALE count as that limit. Repeated rows get equal codes. Without
    any usable vector there are no codebooks and no rows.
    """
    whole = whole_vectors(vectors, id_col, vector_col, label_col)
    first = whole.orderBy(F.col("id").asc_nulls_last(), "x").limit(entries).select("x").collect()
    if not first:
        return whole.select("id", "label", F.array().cast("array<int>").alias("codes"), F.lit(0).cast("long").alias("error")), None
    length = len(first[0].x)
    width = -(-length // parts)
    fill = [0] * (parts * width - length)
    start = np.array([r.x + fill for r in first if len(r.x) == length], "i8")
    books = Codebooks(start.reshape(len(start), parts, width).swapaxes(0, 1))
    zeros = F.array_repeat(F.lit(0), parts * len(books.groups))
    state = materialize(whole.filter(F.size("x") == length).select(
        "id", "label", F.concat("x", F.array(*map(F.lit, fill)).cast("array<int>")).alias("x"),
        F.array_repeat(F.lit(0), parts).alias("codes"), zeros.alias("bounds"), zeros.alias("stamps")), "vector-codes")
    for _ in range(rounds):
        earlier, state = state, materialize(_assigned(state, books), "vector-codes")
        release(earlier)
        books.refine(_entry_sums(state, books))
    final = materialize(_assigned(state, books).select("id", "label", "codes", "error"), "vector-codes")
    release(state)
    return final, books


def vector_code_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every embedding, the error summed over equal labels, and a hash of the codebooks.

    ``label_error`` is NULL where the sum doesn't fit a long.
    """
    coded, books = compress(read_table(spark, tables_dir, "embeddings"))
    numbers = [] if books is None else books.history[-1].ravel().tolist()
    digest = hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()
    per_label = coded.groupBy(F.col("label").alias("same")).agg(F.try_sum("error").alias("label_error"))
    code = F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    return (coded.join(per_label, F.col("label").eqNullSafe(F.col("same")))
            .select(F.col("id").alias("vec_id"), code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
