"""Language identification with a small byte convolutional network."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import documents, whole_text

WINDOW = 256  # bytes that the network sees at once
WIDTHS = (2, 3, 4)  # filter widths in bytes
FILTERS = 12  # filters of each width
# Training text: at most this many documents of each language, each by its first MAX_BYTES bytes.
MAX_DOCS, MAX_BYTES = 600, 1024
STEPS, BATCH, RATE = 500, 128, 0.01


class ByteNetwork:
    """Filters of several widths over bytes, the maximum of each filter over the window, then softmax.

    A filter of width w holds one weight per offset and byte value, which is a
    convolution over one-hot bytes; its response is a sum of w table entries.
    """

    def __init__(self, classes: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.classes = classes
        self.tables = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype("f4") for w in WIDTHS]
        self.bias = [np.zeros(FILTERS, "f4") for _ in WIDTHS]
        self.out = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(classes))).astype("f4")
        self.out_bias = np.zeros(len(classes), "f4")

    def _pool(self, x: np.ndarray, where: bool = False):
        """Maximum response of each filter; with ``where`` also the position it came from."""
        best, places = [], []
        for width, table, bias in zip(WIDTHS, self.tables, self.bias):
            n = x.shape[1] - width + 1
            response = table[0].take(x[:, :n], axis=0)
            for k in range(1, width):
                response += table[k].take(x[:, k:k + n], axis=0)
            if where:
                places.append(response.argmax(1))
            best.append(response.max(1) + bias)
        return np.concatenate(best, 1), places

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        pooled, _ = self._pool(x)
        return self._softmax(np.maximum(pooled, 0))

    def _softmax(self, hidden: np.ndarray) -> np.ndarray:
        z = hidden @ self.out + self.out_bias
        z = np.exp(z - z.max(1, keepdims=True))
        return z / z.sum(1, keepdims=True)

    def train(self, x: np.ndarray, y: np.ndarray, seed: int = 7) -> None:
        """Adam on the cross-entropy of random batches."""
        rng = np.random.default_rng(seed)
        weights = [*self.tables, *self.bias, self.out, self.out_bias]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for step in range(1, STEPS + 1):
            rows = rng.integers(0, len(x), BATCH)
            bx, by = x[rows], y[rows]
            pooled, places = self._pool(bx, where=True)
            hidden = np.maximum(pooled, 0)
            error = self._softmax(hidden)
            error[np.arange(len(by)), by] -= 1
            error /= len(by)
            back = (error @ self.out.T) * (pooled > 0)
            tables, biases = [], []
            for i, width in enumerate(WIDTHS):
                part = back[:, i * FILTERS:(i + 1) * FILTERS]
                slope = np.zeros_like(self.tables[i])
                for k in range(width):
                    seen = np.take_along_axis(bx, places[i] + k, 1)
                    np.add.at(slope[k], (seen, np.arange(FILTERS)), part)
                tables.append(slope)
                biases.append(part.sum(0))
            for w, g, m, v in zip(weights, [*tables, *biases, hidden.T @ error, error.sum(0)], first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)


def windows_of(data: bytes) -> np.ndarray:
    """The whole text as rows of WINDOW bytes; the last row is filled up with blanks."""
    short = -len(data) % WINDOW if data else WINDOW
    return np.frombuffer(data + b" " * short, "u1").reshape(-1, WINDOW)


def train_network(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  id_col: str = "doc_id") -> ByteNetwork | None:
    """Fit the network on a bounded sample of labelled texts.

    Of each language the MAX_DOCS documents that come first by a hash of id
    and text are used, so the sample does not depend on row order. Returns
    None when no row has a language and some text.
    """
    order = F.xxhash64(F.lit("sample"), F.col(id_col))
    picked = F.col(text_col).substr(1, MAX_BYTES)
    langs = [r[0] for r in labelled.select(lang_col).filter(F.col(lang_col).isNotNull()).distinct().orderBy(lang_col).collect()]
    blocks, targets = [], []
    for i, lang in enumerate(langs):
        rows = (labelled.filter((F.col(lang_col) == lang) & (F.length(text_col) > 0))
                .select(order.alias("o"), picked.alias("t")).orderBy("o", "t").limit(MAX_DOCS).collect())
        for r in rows:
            found = windows_of(r["t"].encode())
            blocks.append(found)
            targets.append(np.full(len(found), i))
    if not blocks:
        return None
    network = ByteNetwork(langs)
    network.train(np.concatenate(blocks), np.concatenate(targets))
    return network


def predict_language(docs: DataFrame, network: ByteNetwork | None, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Language of every whole text: id, lang_pred, score.

    The windows of a text are scored in batches and their probabilities
    averaged. Texts that are NULL or have no letter get ``und`` and 0, as do
    all texts when there was nothing to learn from. Rows map one to one;
    other input columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = [], []
            for i in range(batch.num_rows):
                text = batch.column(1)[i].as_py()
                if text is None or network is None:
                    langs.append("und")
                    scores.append(0.0)
                    continue
                x = windows_of(text.encode())
                mean = sum(network.probabilities(x[k:k + 64]).sum(0) for k in range(0, len(x), 64)) / len(x)
                langs.append(network.classes[int(mean.argmax())])
                scores.append(min(1.0, float(mean.max())))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             names=["id", "lang_pred", "score"])

    text = whole_text(text_col)
    kind = dict(docs.dtypes)[id_col]
    return docs.select(F.col(id_col).alias("id"), F.when(text.rlike(r"\p{L}"), text).alias("text")).mapInArrow(
        run, f"id {kind}, lang_pred string, score double")


def held_out(doc_id: str = "doc_id"):
    """A quarter of the ids, by checksum, is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    docs = documents(spark, tables_dir, "doc_id", "text", "lang")
    network = train_network(docs.filter(~held_out()))
    return predict_language(docs.select("doc_id", "text"), network).select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "lang_pred", "score")
