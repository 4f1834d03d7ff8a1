"""Encoding and decoding of whole texts with a public BPE vocabulary."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import documents, whole_text

# Distinct words that one task remembers at a time; beyond it the table starts afresh.
MAX_WORDS = 1_200_000

_ONE_BLANK = np.arange(256, dtype="u1")
_ONE_BLANK[[9, 10, 13]] = 32


def vocabulary_path(folder: str | None = None) -> str:
    """The word-end BPE vocabulary in ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTable:
    """Distinct words and their ids, each word encoded once.

    The vocabulary's pre-tokenizer never joins pieces across white space, so a
    text's ids are the ids of its words in order. Words are split on blank, tab and
    line breaks; rarer white space may stay inside a word, where the
    tokenizer handles them.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        with open(vocabulary, encoding="utf-8") as source:
            self.tokenizer = Tokenizer.from_str(source.read())
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.plain = Tokenizer(self.tokenizer.model)  # for lower-case ASCII words, which normalizing and splitting leave as they are
        size = self.tokenizer.get_vocab_size()
        self.ends_word = np.array([(self.tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(size)])
        self.ids: dict[str, bytes] = {}

    def _encode_parts(self, parts: set[str]) -> dict[str, bytes]:
        """Ids of each part. Plain ASCII words are encoded together, for each ends with its first word-end piece."""
        found = {}
        plain = [part for part in parts if part.isascii() and part.isalpha() and part.islower()]
        for start in range(0, len(plain), 20_000):
            some = plain[start:start + 20_000]
            ids = np.array(self.plain.encode_batch_fast([some], is_pretokenized=True, add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            found.update(zip(some, map(ids.tobytes().__getitem__, map(slice, [0, *ends], ends)), strict=True))
        other = list(parts.difference(found))
        for start in range(0, len(other), 10_000):
            some = other[start:start + 10_000]
            for part, result in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                found[part] = np.array(result.ids, "<u4").tobytes()
        return found

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words, one after the other, and each word's place in them.

        A word and its closing punctuation are encoded apart, for many words
        share either; the pre-tokenizer always cuts after a letter. Words that
        may hold one of the vocabulary's special tokens stay whole.
        """
        words = pc.ascii_rtrim(words.cast(pa.string()), " ")
        simple = pc.and_not(pc.string_is_ascii(words), pc.match_substring(words, "<|"))
        words = pc.if_else(simple, pc.ascii_lower(words), words)
        stems = pc.ascii_rtrim(words, punctuation)
        stems = pc.if_else(pc.and_(simple, pc.match_substring_regex(stems, "[a-z]$")), stems, words)
        data, places = _bytes_of(words)
        edges = np.append(np.column_stack([places[:-1], places[:-1] + pc.binary_length(stems).to_numpy()]).ravel(), places[-1])
        parts = _pieces_of(data, edges).dictionary_encode()
        distinct = parts.dictionary.cast(pa.string()).to_pylist()
        if len(self.ids) > MAX_WORDS:
            self.ids = {}
        self.ids.update(self._encode_parts(set(distinct).difference(self.ids)))
        found = [self.ids[part] for part in distinct]
        ids, ends = _look_up(np.frombuffer(b"".join(found), "<u4"), np.cumsum([0, *map(len, found)]) // 4, parts.indices.to_numpy())
        return ids, ends[::2]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one after the other, and each text's place in them (one more entry than texts)."""
        data, places = _bytes_of(texts)
        data = _ONE_BLANK[data]
        cut = np.append(False, data == 32)
        cut[places] = True
        edges = np.flatnonzero(cut)
        words = _pieces_of(data, edges).dictionary_encode()
        ids, ends = _look_up(*self._encode_words(words.dictionary), words.indices.to_numpy())
        return ids, ends[np.searchsorted(edges, places)]


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and each text's place in them."""
    _, places, data = texts.cast(pa.binary()).buffers()
    places = np.frombuffer(places, "i4")[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, "i4")
    return np.frombuffer(data or b"", "u1")[places[0]:places[-1]], places - places[0]


def _pieces_of(data: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The bytes between neighbouring edges."""
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype("i4")), pa.py_buffer(np.ascontiguousarray(data))])


def _look_up(values: np.ndarray, places: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of each entry in turn, where entry i owns values[places[i]:places[i + 1]], and each one's place in the result."""
    sizes = np.diff(places)[entries]
    ends = np.append(0, np.cumsum(sizes))
    return values[np.repeat(places[:-1][entries] - ends[:-1], sizes) + np.arange(ends[-1])], ends


def text_blocks(texts: pa.Array, limit: int = 16_000_000) -> Iterator[slice]:
    """Slices of about ``limit`` bytes, so that very long texts don't pile up in one step."""
    block = np.cumsum(pc.binary_length(texts).to_numpy()) // limit
    edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(texts)]
    yield from (slice(a, b) for a, b in zip(edges, edges[1:]) if a < b)


def encode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text: id, ids (binary, unsigned 32-bit little-endian).

    Each task keeps a table of the distinct words it has met, encodes each of
    them once and joins the ids back by position. NULL and empty texts have no
    ids. Rows map one to one, so repeated rows, NULL ids and an empty table
    need no special care; other input columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(vocabulary)
        for batch in batches:
            for part in text_blocks(batch.column(1)):
                ids, places = table.encode(batch.column(1)[part])
                yield pa.RecordBatch.from_arrays([batch.column(0)[part], _pieces_of(ids.view("u1"), 4 * places)], names=["id", "ids"])

    kind = dict(docs.dtypes)[id_col]
    return docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, ids binary")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``text``: each id's piece from the id-to-piece table, joined in the order of the ids.

    The table has one row per vocabulary entry, a fixed size, so every task
    holds it. The vocabulary's own decoder puts a blank between pieces.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTable(vocabulary).tokenizer
        pieces = np.array([tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())], object)
        for batch in batches:
            for row in range(batch.num_rows):
                ids = np.frombuffer(batch.column(1)[row].as_py(), "<u4")
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row:row + 1], batch.column(1)[row:row + 1], pa.array([" ".join(pieces[ids])])],
                    names=["id", "ids", "text"])

    return encoded.mapInArrow(run, f"id {dict(encoded.dtypes)['id']}, ids binary, text string")


def round_trip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode it again; report the length and a digest of either result."""
    vocabulary = vocabulary_path()
    both = decode(encode(documents(spark, tables_dir, "doc_id", "text"), vocabulary), vocabulary)
    return both.select(F.col("id").alias("doc_id"), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
