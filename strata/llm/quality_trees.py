"""Quality score of a text: gradient-boosted trees over statistics of its characters, words and lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.catalog import read_table
from strata.llm.hashing import SubstringHash, mix
from strata.llm.text import documents, whole_text

MAX_LABELLED = 20_000  # labelled documents learned from, at most
BINS = 64  # histogram bins of each statistic
TREES, DEPTH, RATE = 80, 4, 0.15
PENALTY, MIN_ROWS = 1.0, 5  # weight of the zero score in a leaf; labelled texts that each side of a split must hold
SLICE_BYTES = 1_000_000  # texts measured together, unless a single one is longer

# Kinds of bytes whose share of a text is a statistic. Bytes outside ASCII are a kind of their own.
KINDS = {"space": b" \t\v\f\r", "line end": b"\n", "lower": bytes(range(97, 123)), "upper": bytes(range(65, 91)), "digit": b"0123456789",
         "sentence mark": b".,;:?'\"()-", "exclamation": b"!"}
_KIND = np.full(256, len(KINDS), "u1")
_KIND[128:] = len(KINDS) + 1
for _number, _members in enumerate(KINDS.values()):
    _KIND[list(_members)] = _number


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def _spans(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True; the last element must be False."""
    edges = np.diff(inside.astype("i1"), prepend=0)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def text_statistics(texts: list[bytes]) -> np.ndarray:
    """One row of statistics per text, over all of its bytes.

    Shares of each kind of byte; logarithm of the word count; mean length of
    words and lines; distinct words over the root of their number, which long
    texts don't raise by their length alone; shares of word pairs and lines that
    occurred before in the text, and of words equal to the one before.
    """
    n = len(texts)
    data = np.frombuffer(b"\n".join([*texts, b""]), "u1")
    ends = np.cumsum([len(t) + 1 for t in texts])
    owner = np.repeat(np.arange(n), np.diff(ends, prepend=0))
    kinds = len(KINDS) + 2
    counts = np.bincount(owner * kinds + _KIND[data], minlength=n * kinds).reshape(n, kinds)
    counts[:, 1] -= 1  # the line end put after every text
    hashes = SubstringHash(data)

    def seen_before(values: np.ndarray, of: np.ndarray) -> np.ndarray:
        _, first = np.unique(mix(values + of.astype("u8") * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
        return np.bincount(of, minlength=n) - np.bincount(of[first], minlength=n)

    start, end = _spans(_KIND[data] > 1)
    word, of = hashes.of(start, end), owner[start]
    words = np.bincount(of, minlength=n)
    same_text = of[1:] == of[:-1]
    pairs = mix(word[:-1] * np.uint64(3) + word[1:])[same_text]
    stutter = np.bincount(of[1:][same_text & (word[1:] == word[:-1])], minlength=n)
    line_start, line_end = _spans(data != 10)
    line_of = owner[line_start]
    lines = np.bincount(line_of, minlength=n)
    length = counts.sum(1)
    return np.column_stack([
        *_share(counts, length[:, None]).T, np.log1p(words), _share(counts[:, 2:].sum(1), words), _share(length, lines),
        _share(words - seen_before(word, of), np.sqrt(words)), _share(seen_before(pairs, of[1:][same_text]), words - 1), _share(stutter, words),
        _share(seen_before(hashes.of(line_start, line_end), line_of), lines),
    ]).astype("f4")


class BoostedTrees:
    """Complete binary trees in flat arrays: the children of node i are 2i + 1 (at most the threshold) and 2i + 2."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        """Fit to rows ``x`` with targets ``y`` (0 or 1). Without both targets every score is their smoothed share."""
        inner = 2**DEPTH - 1
        share = (y.sum() + 1) / (len(y) + 2)
        self.base = np.log(share / (1 - share))
        several = 0 < y.sum() < len(y)
        self.feature, self.threshold, self.leaf = np.zeros((0, inner), "i4"), np.zeros((0, inner), "f4"), np.zeros((0, inner + 1))
        if not several:
            return
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1], method="lower")) for column in x.T]
        binned = np.column_stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)])
        total = np.full(len(y), self.base)
        for _ in range(TREES):
            p = 1 / (1 + np.exp(-total))
            feature, threshold, leaf, place = self._tree(binned, cuts, y - p, p * (1 - p))
            total += leaf[place]
            self.feature, self.threshold, self.leaf = (np.vstack(pair) for pair in (
                (self.feature, feature), (self.threshold, threshold), (self.leaf, leaf)))

    @staticmethod
    def _tree(binned: np.ndarray, cuts: list, slope: np.ndarray, curve: np.ndarray):
        """One tree, level by level, from histograms of slope and curvature per node, statistic and bin."""
        inner, features = 2**DEPTH - 1, binned.shape[1]
        feature, threshold = np.zeros(inner, "i4"), np.full(inner, np.inf, "f4")
        node = np.zeros(len(binned), "i8")
        for level in range(DEPTH):
            nodes, first = 2**level, 2**level - 1
            cell = ((node - first)[:, None] * features + np.arange(features)) * BINS + binned
            sums = [np.bincount(cell.ravel(), np.repeat(w, features), nodes * features * BINS).reshape(nodes, features, BINS).cumsum(2)
                    for w in (slope, curve, np.ones(len(binned)))]
            gain = -np.square(sums[0][..., -1:]) / (sums[1][..., -1:] + PENALTY)
            for g, h in ((sums[0], sums[1]), (sums[0][..., -1:] - sums[0], sums[1][..., -1:] - sums[1])):
                gain = gain + np.square(g) / (h + PENALTY)
            gain[np.minimum(sums[2], sums[2][..., -1:] - sums[2]) < MIN_ROWS] = 0
            best = gain.reshape(nodes, -1).argmax(1)
            useful = gain.reshape(nodes, -1).max(1) > 1e-9
            split_feature, split_bin = best // BINS, np.where(useful, best % BINS, BINS)
            feature[first:first + nodes] = split_feature
            threshold[first:first + nodes] = [cuts[f][b] if ok else np.inf for f, b, ok in zip(split_feature, split_bin, useful)]
            at = node - first
            node = 2 * node + 1 + (binned[np.arange(len(node)), split_feature[at]] > split_bin[at])
        place = node - inner
        leaf = RATE * np.bincount(place, slope, inner + 1) / (np.bincount(place, curve, inner + 1) + PENALTY)
        return feature, threshold, leaf, place

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Chance of target 1 for each row; all rows walk down all trees at once."""
        trees, rows = np.arange(len(self.leaf)), np.arange(len(x))[:, None]
        node = np.zeros((len(x), len(trees)), "i8")
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[rows, self.feature[trees, node]] > self.threshold[trees, node])
        return 1 / (1 + np.exp(-self.base - self.leaf[trees, node - self.feature.shape[1]].sum(1)))


def _measured(texts: pa.Array) -> Iterator[np.ndarray]:
    """Statistics of a column of texts, a bounded number of bytes at a time."""
    held, size = [], 0
    for text in texts:
        text = text.as_py().encode()
        if held and size + len(text) > SLICE_BYTES:
            yield text_statistics(held)
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield text_statistics(held)


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> BoostedTrees:
    """Fit trees to labelled documents: at most MAX_LABELLED, chosen by a hash of the id.

    Labels other than 0 and 1 and NULL ids are ignored; an id with both
    labels counts as 1, and one with several texts by the first in text order.
    """
    known = labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("label_id")).agg(F.max(label_col).cast("int").alias("y"))
    picked = known.orderBy(F.xxhash64("label_id"), "label_id").limit(MAX_LABELLED)
    texts = (docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text")).join(F.broadcast(picked), F.col("id") == F.col("label_id"))
             .groupBy("id").agg(F.min("text").alias("text"), F.max("y").alias("y")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = np.concatenate(list(_measured(batch.column(1))))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(x.tolist(), pa.list_(pa.float32())), batch.column(2)], names=["id", "x", "y"])

    width = text_statistics([b""]).shape[1]
    rows = sorted(texts.mapInArrow(run, f"id {dict(texts.dtypes)['id']}, x array<float>, y int").collect())
    return BoostedTrees(np.array([r.x for r in rows], "f4").reshape(-1, width), np.array([r.y for r in rows], "f8"))


def score_quality(docs: DataFrame, trees: BoostedTrees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score of every whole text: id, score (0 to 1, higher is better).

    NULL text is empty, and an empty text is scored like any other. Rows map
    one to one; other input columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = np.concatenate([trees.scores(x) for x in _measured(batch.column(1))])
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["id", "score"])

    return docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text")).mapInArrow(run, f"id {dict(docs.dtypes)[id_col]}, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the ids, by checksum, is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def quality_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled documents that are not held out."""
    docs = documents(spark, tables_dir, "doc_id", "text")
    trees = train_quality(docs, read_table(spark, tables_dir, "labels").filter(~held_out()))
    return score_quality(docs, trees).select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score",
                                             (F.col("score") >= 0.5).cast("int").alias("predicted"))
