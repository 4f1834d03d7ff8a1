"""Packing token pieces into sequences of a fixed length by length patterns."""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.text import documents, whole_text
from strata.llm.tokens import WordTable, text_blocks, vocabulary_path
from strata.sources.sinks import materialize

CAPACITY = 2048
# Lengths are fitted in steps of CAPACITY / STEPS tokens.
STEPS = 128


def cut_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """Token pieces of every whole text: id, piece, start, length, ids_crc32, part, nth.

    A document's tokens end with id 0; only longer ones are cut. ``part`` is
    the task and ``nth`` counts the task's pieces of one length, which together
    number all pieces of a length without a global sort. NULL and empty texts
    give one piece of length 1.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, seen, part = WordTable(vocabulary), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                ids, places = table.encode(batch.column(1)[block])
                rows, out = [], []
                for row, first, last in zip(range(block.start, block.stop), places.tolist(), places[1:].tolist()):
                    tokens = ids[first:last].tobytes() + bytes(4)
                    for piece, start in enumerate(range(0, len(tokens), 4 * capacity)):
                        cut = tokens[start:start + 4 * capacity]
                        length = len(cut) // 4
                        rows.append(row)
                        out.append((piece, start // 4, length, zlib.crc32(cut), part, seen[length]))
                        seen[length] += 1
                columns = [pa.array(c, t) for c, t in zip(zip(*out), [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()])]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *columns],
                                                 names=["id", "piece", "start", "length", "ids_crc32", "part", "nth"])

    kind = dict(docs.dtypes)[id_col]
    return docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, piece int, start long, length long, ids_crc32 long, part int, nth long")


def non_negative_fit(patterns: np.ndarray, wanted: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Non-negative least squares by active sets: x >= 0 with patterns @ x close to wanted."""
    x, active = np.zeros(patterns.shape[1]), np.zeros(patterns.shape[1], bool)
    for _ in range(rounds):
        slope = np.where(active, -np.inf, patterns.T @ (wanted - patterns @ x))
        if slope.max() <= 1e-6 * max(1.0, wanted.max()):
            break
        active[slope.argmax()] = True
        while True:
            at = np.flatnonzero(active)
            best = np.linalg.lstsq(patterns[:, at], wanted, rcond=None)[0]
            if (best > 0).all():
                x[:] = 0
                x[at] = best
                break
            low = best <= 0
            step = (x[at][low] / np.maximum(x[at][low] - best[low], 1e-12)).min()
            x[at] += step * (best - x[at])
            active[at[low & (x[at] <= 1e-9)]] = False
            x[~active] = 0
            if not active.any():
                break
    return x


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY, steps: int = STEPS) -> list[tuple[int, int, int, int, int]]:
    """Runs (length, first number, count, first sequence, offset) that place every piece.

    Patterns of one to three lengths that fill a sequence are fitted to the
    length histogram; the repeat counts are rounded down. What is left goes,
    longest first, into the tightest room that remains. The plan depends on
    the histogram alone, so its size is bounded by the capacity.
    """
    step = max(1, capacity // steps)
    top = -(-capacity // step)
    stock: dict[int, list[list[int]]] = {b: [] for b in range(1, top + 1)}
    for length in sorted(histogram, reverse=True):
        stock[-(-length // step)].append([length, 0, histogram[length]])
    amount = {b: sum(s[2] for s in stock[b]) for b in stock}
    filled = [p for k in (1, 2) for p in ((*c, top - sum(c)) for c in combinations_with_replacement(range(1, top), k))
              if p[-1] >= p[-2]] + [(top,)]
    matrix = np.zeros((top, len(filled)))
    for j, pattern in enumerate(filled):
        for b in pattern:
            matrix[b - 1, j] += 1
    wanted = np.array([amount[b] for b in range(1, top + 1)], float)
    repeats = np.floor(non_negative_fit(matrix, wanted) + 1e-6).astype(int)
    runs, sequences = [], 0
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> (first sequence, count)

    def take(b: int, n: int) -> list[tuple[int, int, int]]:
        """The next n pieces of a length step, as (length, first number, count)."""
        got = []
        while n:
            length, first, left = stock[b][0]
            k = min(n, left)
            got.append((length, first, k))
            stock[b][0][1:] = first + k, left - k
            if left == k:
                stock[b].pop(0)
            n -= k
        return got

    for j in np.argsort(-repeats):
        need = Counter(filled[j])
        n = min([int(repeats[j]), *(amount[b] // c for b, c in need.items())])
        if n <= 0:
            continue
        parts = [take(b, n) for b in filled[j]]
        for b, c in need.items():
            amount[b] -= n * c
        done = 0
        while done < n:  # a stretch in which every slot keeps its exact length
            k, used = min(p[0][2] for p in parts), 0
            for p in parts:
                length, first, left = p[0]
                runs.append((length, first, k, sequences + done, used))
                used += length
                p[0] = (length, first + k, left - k)
                if left == k:
                    p.pop(0)
            room.setdefault(capacity - used, []).append((sequences + done, k))
            done += k
        sequences += n
    free = sorted(room)
    for b in sorted(stock, reverse=True):
        for length, first, left in stock[b]:
            while left:
                at = bisect_left(free, length)
                if at == len(free):
                    k = -(-left // (capacity // length))
                    start, count, size = sequences, k, capacity
                    sequences += k
                else:
                    size = free[at]
                    start, count = room[size].pop()
                    if not room[size]:
                        free.pop(at)
                k = min(left, count)
                runs.append((length, first, k, start, capacity - size))
                first, left = first + k, left - k
                for rest, s, c in ((size - length, start, k), (size, start + k, count - k)):
                    if c and rest:
                        if not room.get(rest):
                            free.insert(bisect_left(free, rest), rest)
                        room.setdefault(rest, []).append((s, c))
    return runs


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to the stored pieces of ``cut_pieces``.

    Pieces of one length are interchangeable: each gets its number among them
    from the tasks' counts, and the number picks its run in the plan. An empty
    table gives an empty result.
    """
    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = materialize(counts.withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0))), "piece-counts")
    histogram = {r["length"]: r["n"] for r in first.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = np.array(sorted(plan_sequences(histogram, capacity)) or np.zeros((0, 5)), "i8").reshape(-1, 5)
    most = 1 << 48  # more pieces than one length can have
    keys = runs[:, 0] * most + runs[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            run = runs[np.searchsorted(keys, length * most + number, "right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "piece", "start", "length", "ids_crc32")),
                 pa.array(run[:, 3] + number - run[:, 1]), pa.array(run[:, 4])],
                names=["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    numbered = pieces.join(first.select("length", "part", "first"), ["length", "part"]).select(
        "id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("nth")).alias("number"))
    kind = dict(pieces.dtypes)["id"]
    return numbered.mapInArrow(
        place, f"id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Tokenize, cut and pack all documents."""
    return pack(materialize(cut_pieces(docs, vocabulary or vocabulary_path()), "token-pieces"))


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every token piece of every document."""
    return pack_documents(documents(spark, tables_dir, "doc_id", "text")).withColumnRenamed("id", "doc_id")
