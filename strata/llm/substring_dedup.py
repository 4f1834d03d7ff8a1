"""Removing passages that repeat in later documents, found with suffix order and a Burrows-Wheeler transform."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.llm.hashing import SubstringHash
from strata.llm.text import documents, whole_text
from strata.sources.sinks import materialize, release

LENGTH = 50  # bytes that must repeat
GRAM = 20  # bytes of an anchor; every LENGTH-byte string holds LENGTH - GRAM + 1 of them

BLOCK_BYTES = 2**16  # about as many bytes of short texts are hashed together
BLOCK_RUNS = 4_000  # about as many runs are put in suffix order at once; their text fits a processor's cache
MANY_RUNS = 10_000  # runs of one anchor above which their windows are compared one by one, in all tasks
SPREAD = 32  # parts over which the rows of one frequent window are dealt


def anchors(texts: pa.Array) -> np.ndarray:
    """Runs of neighbouring LENGTH-byte windows with one anchor, as rows: text (its place in ``texts``), anchor, first window, windows, run hash.

    A window's anchor is its gram of smallest hash, so equal windows have
    equal anchors wherever they stand. Many short texts are looked at
    together, as far as they fit a processor's cache.
    """
    ends = np.cumsum(np.r_[0, pc.binary_length(texts).to_numpy(zero_copy_only=False)])
    parts, low = [np.zeros((5, 0), "i8")], 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(ends, ends[low] + BLOCK_BYTES, "right")) - 1)
        data = np.frombuffer(b"".join(texts[low:high].to_pylist()), "u1")
        if len(data) >= LENGTH:
            found = _block_anchors(data, ends[low:high + 1] - ends[low])
            found[0] += low
            parts.append(found)
        low = high
    return np.concatenate(parts, axis=1)


def _block_anchors(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``anchors`` of texts that lie side by side in ``data``; text i is between ``ends[i]`` and ``ends[i + 1]``."""
    hashes, sizes = SubstringHash(data), np.diff(ends)
    at = np.arange(len(data)) - np.repeat(ends[:-1], sizes)
    grams = (hashes.every(GRAM) & ~np.uint64(63)) | (at[:len(data) - GRAM + 1] & 63).astype("u8")
    least, width, span = grams, 1, LENGTH - GRAM + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(grams) - span + 1], least[span - width:])
    whole = np.flatnonzero(at[:len(least)] + LENGTH <= np.repeat(sizes, sizes)[:len(least)])  # windows within one text
    if not len(whole):
        return np.zeros((5, 0), "i8")
    least = least[whole]
    head = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (whole[1:] != whole[:-1] + 1)])
    first, count = whole[head], np.diff(np.r_[head, len(least)])
    return np.array([np.searchsorted(ends, first, "right") - 1, (least[head] >> np.uint64(6)).astype("i8"), at[first], count,
                     hashes.of(first, first + count + LENGTH - 1).view("i8")])


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions sorted by the ``depth`` bytes (at least) that follow: eight at once, then by doubling."""
    rank, known = np.zeros(len(text), "u8"), 8
    for k in range(known):
        rank[:len(text) - k] |= text[k:].astype("u8") << np.uint64(56 - 8 * k)
    while True:
        order = np.argsort(rank)
        ordered = rank[order]
        place = np.empty(len(text), "u8")
        place[order] = np.cumsum(np.r_[True, ordered[1:] != ordered[:-1]])
        if known >= depth:
            return order
        rank = place << np.uint64(32)  # a block of text is far shorter than 2^32
        rank[:-known] |= place[known:]
        known *= 2


def short_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """True where a suffix shares fewer than ``depth`` bytes with the one before it in order.

    Breadth-first over string length: each interval of suffixes that start
    with one string is extended to the left by every byte that the
    Burrows-Wheeler transform shows in it. An interval's end, when met for the
    first time, has a common prefix of exactly the current length. Stopping
    at ``depth`` leaves the longer ones unmarked.
    """
    n = len(text)
    before = text[order - 1]
    by_byte = np.argsort(before, kind="stable")
    to_front = np.empty(n, "i4")  # place of the suffix that starts one byte earlier; a block of text is far shorter than 2^31
    to_front[by_byte] = np.arange(n, dtype="i4")
    lead = before[by_byte]
    new_byte, reached = lead[1:] != lead[:-1], np.empty(n, "i4")
    short = np.zeros(n + 1, bool)
    short[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(depth):
        width = high - low
        owner = np.repeat(np.arange(len(low), dtype="i4"), width)
        place = np.arange(width.sum()) + np.repeat(low - np.cumsum(width) + width, width)
        reached[:] = -1
        reached[to_front[place]] = owner
        # A new interval is a stretch of one owner within one leading byte.
        edge = np.flatnonzero(np.r_[True, (reached[1:] != reached[:-1]) | new_byte, True])
        low, high = edge[:-1], edge[1:]
        low, high = low[reached[low] >= 0], high[reached[low] >= 0]
        new = ~short[high]  # an end met before has a shorter common prefix, and so have all its extensions
        low, high = low[new], high[new]
        short[high] = True
        if not len(low):
            break
    return short[:n]


def may_share(runs: list[bytes], anchor: np.ndarray, first: np.ndarray) -> np.ndarray:
    """True for the runs that may hold a window of a run of another document.

    A window has LENGTH - GRAM bytes beside its anchor, so at least half as
    many on one side. Runs that share a window therefore share the anchor
    with that half before it or after it. Most runs of a frequent anchor
    share neither, and need no suffix order.
    """
    half = (LENGTH - GRAM) // 2
    text = np.frombuffer(b"\xff".join(runs) + b"\xff", "u1")
    sizes = np.array([len(r) for r in runs])
    ends = np.cumsum(sizes + 1) - 1
    hashes = SubstringHash(text)
    at = np.arange(len(text) - GRAM)
    owner = np.repeat(np.arange(len(runs)), sizes + 1)[:len(at)]
    found = np.flatnonzero((hashes.of(at, at + GRAM) >> np.uint64(6)).astype("i8") == anchor[owner])
    owner = owner[found]
    before = found - half >= ends[owner] - sizes[owner]
    after = found + GRAM + half <= ends[owner]
    start = np.r_[found[before] - half, found[after]]
    owner = np.r_[owner[before], owner[after]]
    near = hashes.of(start, start + GRAM + half)
    order = np.argsort(near)
    near, owner = near[order], owner[order]
    share = np.zeros(len(runs), bool)
    if len(near):
        new = np.r_[True, near[1:] != near[:-1]]
        heads, group = np.flatnonzero(new), np.cumsum(new) - 1
        docs = first[owner]
        share[owner[(np.minimum.reduceat(docs, heads) < np.maximum.reduceat(docs, heads))[group]]] = True
    return share


def covered_windows(runs: list[bytes], first: np.ndarray) -> np.ndarray:
    """Per run of text, a bit for each of its windows that also stands in a run of an earlier document."""
    text = np.frombuffer(b"\xff".join(runs) + b"\xff", "u1")
    sizes = np.array([len(r) for r in runs])
    starts = np.cumsum(sizes + 1) - sizes - 1
    windows = sizes - LENGTH + 1
    owner = np.repeat(np.arange(len(runs)), windows)
    offset = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    holder = np.full(len(text), -1)
    holder[starts[owner] + offset] = np.arange(len(owner))
    order = suffix_order(text, LENGTH)
    group = np.cumsum(short_prefixes(text, order, LENGTH))
    real = holder[order] >= 0
    window, group = holder[order][real], group[real]
    heads = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    earliest = np.minimum.reduceat(first[owner[window]], heads)[np.cumsum(np.r_[False, group[1:] != group[:-1]])]
    bits = np.zeros(len(runs), "i8")
    hit = earliest < first[owner[window]]
    np.bitwise_or.at(bits, owner[window][hit], np.int64(1) << offset[window][hit])
    return bits


def _held(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Anchors of every text in a batch of (id, text), each with its document's id."""
    text, anchor = anchors(batch.column(1))[:2]
    return anchor, batch.column(0).to_numpy()[text]


def _anchor_rows(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in _held(batch)], names=["anchor", "id"])

    return docs.select("id", F.col("text").cast("binary")).mapInArrow(run, "anchor long, id long")


def _extent(anchor: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Distinct anchors, each with its smallest and largest document id, as three rows."""
    order = np.argsort(anchor)
    anchor = anchor[order]
    heads = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    return np.array([anchor[heads], np.minimum.reduceat(low[order], heads), np.maximum.reduceat(high[order], heads)])


def _shared_anchors(docs: DataFrame) -> DataFrame:
    """Anchors that stand in more than one document: a.

    Tasks combine equal anchors before the shuffle, so a frequent one costs
    one entry per batch, and send them as packed arrays, one per bucket.
    There are four buckets to a shuffle partition, so that setting also
    bounds the size of a bucket.
    """
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchor, ids = _held(batch)
            if not len(anchor):
                continue
            found = _extent(anchor, ids, ids)
            bucket = found[0] % buckets
            order = np.argsort(bucket, kind="stable")
            found, bucket = found[:, order], bucket[order]
            heads = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
            parts = [found[:, a:b].tobytes() for a, b in zip(heads, [*heads[1:], len(bucket)])]
            yield pa.RecordBatch.from_arrays([pa.array(bucket[heads]), pa.array(parts, pa.binary())], names=["bucket", "part"])

    def meet(rows: pa.Table) -> pa.Table:
        parts = [np.frombuffer(part.as_buffer(), "i8").reshape(3, -1) for part in rows["part"]]
        anchor, low, high = _extent(*np.concatenate(parts, axis=1))
        return pa.table({"a": anchor[low < high]})

    return docs.select("id", F.col("text").cast("binary")).mapInArrow(send, "bucket long, part binary").groupBy("bucket").applyInArrow(meet, "a long")


def _run_rows(candidates: DataFrame) -> DataFrame:
    """Runs whose anchor is shared: uid, id, anchor, start, windows and run (hash)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = anchors(batch.column(2))
            # Each text lists all of its shared anchors, so an anchor in any of the lists is a shared one.
            row, anchor, start, windows, hashed = found[:, np.isin(found[1], batch.column(3).flatten().to_numpy())]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(row)) for c in (0, 1)), pa.array(anchor), pa.array(start), pa.array(windows.astype("i4")), pa.array(hashed)],
                names=["uid", "id", "anchor", "start", "windows", "run"])

    return candidates.select("uid", "id", F.col("text").cast("binary"), "anchors").mapInArrow(
        run, "uid long, id long, anchor long, start long, windows int, run long")


def _with_bytes(runs: DataFrame, texts: DataFrame) -> DataFrame:
    """The bytes of each run, cut from the text that it was found in: run, anchor, first, bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                data, places = batch.column(0)[i].as_py(), batch.column(1)[i].values
                start = places.field("start").to_numpy()
                end = start + places.field("windows").to_numpy() + LENGTH - 1
                yield pa.RecordBatch.from_arrays(
                    [*(places.field(c) for c in ("run", "anchor", "first")), pa.array([data[a:b] for a, b in zip(start.tolist(), end.tolist())], pa.binary())],
                    names=["run", "anchor", "first", "bytes"])

    places = materialize(runs.groupBy(F.col("uid").alias("__uid")).agg(F.collect_list(F.struct("start", "windows", "run", "anchor", "first")).alias("places")), "run-places")
    found = texts.join(places, texts["uid"] == places["__uid"]).select(F.col("text").cast("binary"), "places")
    stored = materialize(found.mapInArrow(run, "run long, anchor long, first long, bytes binary"), "run-bytes")
    release(places)
    return stored


def _cover_rows(runs: DataFrame) -> DataFrame:
    """Covered windows of each distinct run, all runs of one anchor together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def done(rows: pa.Table) -> pa.RecordBatch:
            rows = rows.filter(pa.array(may_share(rows["bytes"].to_pylist(), rows["anchor"].to_numpy(), rows["first"].to_numpy())))
            bits = covered_windows(rows["bytes"].to_pylist(), rows["first"].to_numpy()) if rows.num_rows else np.zeros(0, "i8")
            found = pa.table({"run": rows["run"], "bits": bits}).filter(pa.array(bits != 0))
            return pa.RecordBatch.from_arrays([c.combine_chunks() for c in found.columns], names=["run", "bits"])

        for batch in batches:  # sorted by anchor; what is held ends where an anchor ends
            anchor = batch.column(0).to_numpy()
            last = int(np.searchsorted(anchor, anchor[-1]))
            if sum(b.num_rows for b in held) + last > BLOCK_RUNS and (last or held[-1].column(0)[-1].as_py() != anchor[0]):
                held.append(batch.slice(0, last))
                yield done(pa.Table.from_batches(held))
                held, batch = [], batch.slice(last)
            held.append(batch)
        if held:
            yield done(pa.Table.from_batches(held))

    return (runs.repartition("anchor").sortWithinPartitions("anchor")
            .select("anchor", "run", "first", "bytes").mapInArrow(run, "run long, bits long"))


def _cover_single_windows(runs: DataFrame) -> DataFrame:
    """Covered windows of each distinct run, for anchors whose runs are too many for one task.

    Equal windows are combined before the shuffle, and the few that several
    documents hold are copied to every part of the runs.
    """
    at = F.explode(F.sequence(F.lit(0), F.octet_length("bytes") - LENGTH))
    windows = runs.select("run", "first", "bytes", at.alias("k")).select(
        "run", "first", "k", F.substring("bytes", F.col("k") + 1, F.lit(LENGTH)).alias("window"), F.pmod("run", F.lit(SPREAD)).cast("int").alias("part"))
    earliest = (windows.groupBy("window").agg(F.min("first").alias("earliest"), F.max("first").alias("latest"))
                .filter("earliest < latest").select("window", "earliest", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")))
    return (windows.join(earliest, ["window", "part"]).filter("earliest < first")
            .groupBy("run").agg(F.bit_or(F.expr("CAST(1 AS BIGINT) << k")).alias("bits")))


def _cut(texts: DataFrame, text_col: str) -> DataFrame:
    """Remove the covered bytes of each text. The last column, the places, is replaced by n_bytes_all, n_removed, n_spans and kept_bytes."""
    names = texts.columns[:-1]
    at_text = names.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, found in zip(batch.column(at_text).cast(pa.binary()), batch.column(len(names))):
                data = np.frombuffer(text.as_py() or b"", "u1")
                if not found.is_valid:
                    out.append((len(data), 0, 0, data.tobytes()))
                    continue
                edge = np.zeros(len(data) + 1, "i8")
                start, bits = found.values.field(0).to_numpy(), found.values.field(1).to_numpy()
                row, k = np.nonzero((bits[:, None] >> np.arange(LENGTH - GRAM + 1)) & 1)
                at = start[row] + k
                edge += np.bincount(at, minlength=len(edge)) - np.bincount(at + LENGTH, minlength=len(edge))
                gone = np.cumsum(edge[:-1]) > 0
                out.append((len(data), int(gone.sum()), int((np.diff(np.r_[False, gone].astype("i1")) == 1).sum()), data[~gone].tobytes()))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], *(pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 3 + [pa.binary()]))],
                    names=[*names, "n_bytes_all", "n_removed", "n_spans", "kept_bytes"])

    schema = StructType(texts.schema.fields[:-1])
    for name in ("n_bytes_all", "n_removed", "n_spans"):
        schema = schema.add(name, "long")
    return texts.mapInArrow(run, schema.add("kept_bytes", "binary"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each byte covered by a 50-byte string that also starts in a document with a smaller id.

    Only documents that share an anchor with another one are looked at
    closely. Runs travel as hashes; bytes are only fetched for those whose
    anchor has several different runs. Returns the input columns and
    n_bytes_all, n_removed, n_spans and kept_bytes, the remaining bytes: cuts
    may fall inside a character. NULL text counts as empty; a NULL id ranks
    after all others; rows that repeat one id do not cover each other.
    """
    rank = F.coalesce(F.col(id_col), F.lit(2**63 - 1)).cast("long")
    uid = F.xxhash64(rank, whole_text(text_col))  # rows with equal id and text lose the same bytes
    texts = docs.select(uid.alias("uid"), rank.alias("id"), whole_text(text_col).alias("text"))
    pairs = _anchor_rows(texts)
    shared = materialize(_shared_anchors(texts), "shared-anchors")
    lists = materialize(pairs.join(shared, pairs["anchor"] == shared["a"]).groupBy(F.col("id").alias("__id"))
                        .agg(F.collect_set("anchor").alias("anchors")), "document-anchors")
    release(shared)
    runs = materialize(_run_rows(texts.join(lists, texts["id"] == lists["__id"])), "anchored-runs")
    release(lists)
    # Any place of a run will do to fetch its bytes.
    distinct = materialize(runs.groupBy("run").agg(F.min("id").alias("first"), *[F.first(c).alias(c) for c in ("anchor", "uid", "start", "windows")]), "distinct-runs")
    several = materialize(distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "anchor-runs")
    mixed = _with_bytes(distinct.join(several, "anchor", "left_semi"), texts)
    # Each of these anchors stands for more than MANY_RUNS rows, so the list is short.
    many = F.broadcast(several.filter(F.col("n") > MANY_RUNS).select("anchor"))
    covered = _cover_rows(mixed.join(many, "anchor", "left_anti")).union(_cover_single_windows(mixed.join(many, "anchor", "left_semi")))
    found = materialize(covered.groupBy("run").agg(F.bit_or("bits").alias("bits")), "covered-windows")
    release(several, mixed)
    firsts = materialize(distinct.select("run", "first").join(found, "run", "left").withColumn("bits", F.coalesce("bits", F.lit(0))), "first-runs")
    release(distinct, found)
    every = F.expr("(CAST(1 AS BIGINT) << windows) - 1")
    covers = materialize(runs.select("uid", "id", "start", "windows", "run").join(firsts, "run")
                         .withColumn("bits", F.when(F.col("id") > F.col("first"), every).otherwise(F.col("bits"))).filter("bits != 0")
                         .groupBy(F.col("uid").alias("__uid")).agg(F.collect_set(F.struct("start", "bits")).alias("__found")), "covered-places")
    release(runs, firsts)
    return _cut(docs.join(covers, uid == covers["__uid"], "left").select(*[docs[c] for c in docs.columns], "__found"), text_col)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows with repeated passages cut out of their text; ``n_chars`` follows where present.

    Bytes of a character that a cut has split are left out. Documents of
    which nothing is left are dropped.
    """
    cut = remove_repeats(docs, id_col, text_col)
    text = F.expr("try_validate_utf8(CAST(kept_bytes AS STRING))")
    cut = cut.withColumn(text_col, F.coalesce(text, F.regexp_replace(F.expr("make_valid_utf8(CAST(kept_bytes AS STRING))"), "\uFFFD", "")))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length(text_col).cast(dict(docs.dtypes)["n_chars"]))
    return cut.filter((F.col("n_removed") == 0) | (F.trim(text_col) != "")).select(*docs.columns)


def substring_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document after removing repeated passages."""
    found = remove_repeats(documents(spark, tables_dir, "doc_id", "text"))
    return found.select("doc_id", F.col("n_bytes_all").alias("n_bytes"), "n_removed", "n_spans",
                        F.sha2("kept_bytes", 256).alias("kept_sha256"))
