"""N-gram Jaccard join: groups of documents that are linked by similar sets of word shingles."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.hashing import SubstringHash, mix
from strata.llm.text import documents, whole_text
from strata.session import settings
from strata.sources.sinks import SMALL_BATCHES, materialize, release

WORDS = 5  # words in a shingle
PERCENT = 75  # least Jaccard similarity of a link
# Buckets in which tokens are counted, to tell common ones from rare ones. With
# too few, rare tokens look as common as those of a passage in some dozens of
# texts, and all texts with that passage are compared with each other.
BUCKET_BITS = 22
BUCKETS = 2**BUCKET_BITS
STRETCH = 2**12  # buckets whose counts are added up together
MARKS = 2**25  # bits in which the texts that are needed again are marked

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_IS_WORD = bytes(0 if i in b"\t\n\v\f\r " else 1 for i in range(256))
_PLACES = mix(np.arange(1, WORDS + 1, dtype="u8")) | np.uint64(1)


def shingles(text: bytes) -> np.ndarray:
    """Sorted hashes of the distinct shingles. Fewer than WORDS words count as one shingle, no words as none."""
    in_word = np.frombuffer((b" " + text + b" ").translate(_IS_WORD), "u1")
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    start, end = edges[::2], edges[1::2]
    if not len(start):
        return np.zeros(0, "u8")
    words = SubstringHash(np.frombuffer(text.translate(_LOWER), "u1")).of(start, end)
    size = min(WORDS, len(words))
    total = np.full(len(words) - size + 1, size, "u8")
    for k in range(size):
        total += words[k:len(words) - size + 1 + k] * _PLACES[k]
    total = np.sort(mix(total))
    return total[np.append(True, total[1:] != total[:-1])]


def _bucket(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(64 - BUCKET_BITS)).astype("i8")


def prefix_size(n: int) -> int:
    """Tokens, rarest first, of which every similar set has at least one."""
    return n - -(-PERCENT * n // 100) + 1


def _node(tokens: np.ndarray) -> int:
    """Identity of a shingle set."""
    return int.from_bytes(hashlib.blake2b(tokens.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sizes(docs: DataFrame) -> DataFrame:
    """Per document its set's identity and size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(batch.column(1)[i].as_py()) for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([_node(s) if len(s) else None for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64())],
                names=["id", "node", "n"])

    return docs.mapInArrow(run, "id long, node long, n long")


def _frequencies(docs: DataFrame) -> np.ndarray:
    """How many sets have tokens in each of BUCKETS buckets, up to 65,535; a table of fixed size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, "i4")
        for batch in batches:
            for text in batch.column(0):
                counts[_bucket(shingles(text.as_py()))] += 1
        parts = np.minimum(counts, 65_535).reshape(-1, STRETCH)
        some = np.flatnonzero(parts.any(axis=1))
        for at in np.array_split(some, 16):
            yield pa.RecordBatch.from_arrays([pa.array(at.astype("i4")), pa.array([parts[i].astype("u2").tobytes() for i in at], pa.binary())], names=["stretch", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        total = np.zeros(STRETCH, "i8")
        for part in rows["counts"]:
            total += np.frombuffer(part.as_buffer(), "u2")
        return pa.table({"stretch": rows["stretch"][:1], "counts": pa.array([np.minimum(total, 65_535).astype("u2").tobytes()], pa.binary())})

    table = np.zeros((BUCKETS // STRETCH, STRETCH), "u2")
    with settings(docs.sparkSession, SMALL_BATCHES):
        totals = docs.select("text").mapInArrow(run, "stretch int, counts binary").groupBy("stretch").applyInArrow(add, "stretch int, counts binary").toArrow()
    for stretch, counts in zip(totals["stretch"].to_pylist(), totals["counts"].to_pylist()):
        table[stretch] = np.frombuffer(counts, "u2")
    return table.reshape(-1)


def _prefixes(docs: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """The first tokens of every set that has any, rarest first: node, n, prefix. A task gives equal sets once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            rows = []
            for text in batch.column(0):
                tokens = shingles(text.as_py())
                node = _node(tokens)
                if len(tokens) and node not in seen:
                    seen.add(node)
                    rows.append((node, len(tokens), tokens[np.argsort(frequencies[_bucket(tokens)], kind="stable")[:prefix_size(len(tokens))]].view("i8")))
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int32()),
                                              pa.array([r[2] for r in rows], pa.list_(pa.int64()))], names=["node", "n", "prefix"])

    return docs.select("text").mapInArrow(run, "node long, n int, prefix array<long>")


def _mark(identity: Column) -> Column:
    return F.pmod(F.xxhash64(identity), F.lit(MARKS)) + 1


def _sets(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Whole sets of the texts with the given ids (stored, in column low), as sorted 64-bit integers: node, tokens.

    The ids are marked in a table of fixed size, by which each task passes over
    the other texts. So only sets that are needed are moved, and no texts.
    """
    marked = np.zeros((MARKS // 2**15, 2**12), "u1")
    for row in (ids.select(_mark(F.col("low")).alias("mark")).groupBy(F.bitmap_bucket_number("mark").alias("at"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position("mark")).alias("bits")).toLocalIterator()):
        marked[row["at"] - 1] = np.frombuffer(row["bits"], "u1")
    marked = marked.reshape(-1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mark = batch.column(0).to_numpy() - 1
            some = np.flatnonzero(marked[mark >> 3] >> (mark & 7).astype("u1") & 1)
            sets = [shingles(batch.column(2)[i].as_py()) for i in some.tolist()]
            yield pa.RecordBatch.from_arrays([batch.column(1).take(pa.array(some)), pa.array([_node(s) for s in sets], pa.int64()),
                                              pa.array([s.tobytes() for s in sets], pa.binary())], names=["id", "node", "tokens"])

    made = texts.select(_mark(F.col("id")).alias("mark"), "id", "text").mapInArrow(run, "id long, node long, tokens binary")
    return made.join(ids, F.col("id").eqNullSafe(F.col("low")), "left_semi").select("node", "tokens")


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The stored pairs with both sets: a, b, one, two."""
    left = sets.select(F.col("node").alias("a"), F.col("tokens").alias("one"))
    right = sets.select(F.col("node").alias("b"), F.col("tokens").alias("two")).join(pairs.select("b"), "b", "left_semi")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "one", "two")


def _close(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The stored pairs (a, b) that may reach the similarity, judged by 16 bits of each token.

    Fewer bits can only raise an overlap, so no similar pair is lost, and
    whole sets are moved for the few pairs that are left.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            few = [np.frombuffer(batch.column(1)[i].as_buffer(), "u2")[::4].tobytes() for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(few, pa.binary())], names=["node", "tokens"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(2**16, bool)
        for batch in batches:
            keep = []
            for i in range(batch.num_rows):
                one, two = (np.frombuffer(batch.column(c)[i].as_buffer(), "u2") for c in (2, 3))
                held[two] = True
                both = min(int(held[one].sum()), len(two))
                held[two] = False
                keep.append(100 * both >= PERCENT * (len(one) + len(two) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return _with_sets(pairs, sets.mapInArrow(cut, "node long, tokens binary")).mapInArrow(run, "a long, b long")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The stored pairs (a, b) whose whole sets reach the similarity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for i in range(batch.num_rows):
                one, two = (np.frombuffer(batch.column(c)[i].as_buffer(), "u8") for c in (2, 3))
                both = int((two[np.minimum(np.searchsorted(two, one), len(two) - 1)] == one).sum())
                keep.append(100 * both >= PERCENT * (len(one) + len(two) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return _with_sets(pairs, sets).mapInArrow(run, "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """Component of every linked node: node, component (its smallest node).

    Each round gives a node the smallest label among its neighbours and then
    that label's own label, so labels travel further every time. Labels are
    stored after every round, which also bounds what a lost executor costs.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        step = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("new"))
        jump = labels.select(F.col("node").alias("new"), F.col("component").alias("jumped"))
        after = materialize(step.join(jump, "new", "left").select(
            "node", F.least("new", F.coalesce("jumped", "new")).alias("component"), "old"), "labels")
        done = after.filter("component != old").isEmpty()
        release(labels)
        labels = after.select("node", "component")
        labels.work_folder = after.work_folder
        if done:
            return labels


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least 0.75.

    1. Equal sets become one node, so copies are never compared.
    2. A node is found by a few of its tokens, the rarest first; two similar
       nodes always share one. How many rarer tokens each has before it limits
       how similar they can be, so text that many documents have in common
       makes no candidates unless it is most of them.
    3. Each shared token links its nodes to the one that has the fewest rarer
       tokens, where they are similar. That is the text from which edited copies
       were made, if it is there. The linked nodes are the groups.
    4. Then nodes are compared with members of other groups.
    5. Pairs are compared by a few bits of their tokens first. Whole sets are
       moved for the pairs that this leaves.

    Returns one row per input row: id, n_shingles, component_id (smallest id
    reachable by links). NULL and wordless texts have no shingles and no
    links. Repeated rows share a node; a NULL id is linked like others but
    never names a component that has another id.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), whole_text(text_col).cast("binary").alias("text"))
    found = materialize(_sizes(texts), "shingle-sets")
    members = _members(texts)
    repeated = not found.groupBy("id").count().filter("count > 1").isEmpty()

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        ids = materialize(found.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("id").alias("low")).select("low").distinct(), "open-ids")
        picked = _sets(texts, ids)
        sets = materialize(picked.dropDuplicates(["node"]) if repeated else picked, "open-sets")
        close = materialize(_close(pairs, sets), "close-pairs")
        links = materialize(_linked(close, sets), name)
        release(ids, sets, close)
        return links

    near = members.filter("node != leader.node").filter(_may_be_similar("", "leader."))
    near = materialize(near.select(F.col("node").alias("a"), F.col("leader.node").alias("b")).distinct(), "leader-pairs")
    links = linked(near, "leader-links")
    between = _between_groups(members, connected(links))
    release(members, near)
    components = connected(links.union(linked(between, "group-links")))

    named = _with_component(found.filter("n > 0").groupBy("node").agg(F.min("id").alias("low")), components)
    lowest = named.groupBy("component").agg(F.min("low").alias("component_id"))
    answer = materialize(named.join(lowest, "component").select(F.col("node").alias("__node"), "component_id"), "components")
    return found.join(answer, found["node"] == answer["__node"], "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def _may_be_similar(a: str, b: str) -> Column:
    """Whether two sets may be similar if they share no rarer token than this one."""
    return (F.col(f"{a}reach") >= F.col(f"{b}n")) & (F.col(f"{b}reach") >= F.col(f"{a}n"))


def _members(texts: DataFrame) -> DataFrame:
    """Which nodes may be found by which tokens: token, node, n, reach, leader.

    ``reach`` is the size of the largest set to which the node can be similar
    if they share no rarer token. Tokens by which a node can't meet another are
    left out. ``leader`` is the node of the token with the largest reach.
    """
    reach = F.floor((100 * F.col("n") - (100 + PERCENT) * F.col("at")) / PERCENT).cast("int")
    tokens = (_prefixes(texts, _frequencies(texts)).select("node", "n", F.posexplode("prefix").alias("at", "token"))
              .select("token", "node", "n", reach.alias("reach")))
    same = Window.partitionBy("token")
    met = tokens.select("*", F.min("node").over(same).alias("x"), F.min("n").over(same).alias("least"), F.max("node").over(same).alias("y"),
                        F.max(F.struct("reach", "node", "n")).over(same).alias("leader"))
    return materialize(met.filter("x != y AND reach >= least AND leader.reach >= n").select("token", "node", "n", "reach", "leader")
                       .dropDuplicates(["token", "node"]), "token-members")


def _between_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of nodes in different groups that may still be similar, as a stored table.

    Nodes of the smaller group look for the larger one, which has one row per
    token. Its members are looked up only for the nodes that may fit one.
    """
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    placed = materialize(members.drop("leader").join(groups.join(sizes, "component"), "node", "left")
                         .select("token", "node", "n", "reach", F.struct(F.coalesce("size", F.lit(1)).alias("size"), F.coalesce("component", "node").alias("component")).alias("of")),
                         "members-by-group")
    asks = placed.select("token", *[F.col(c).alias(f"q_{c}") for c in ("node", "n", "reach", "of")])
    column = placed.groupBy("token", "of").agg(F.min("n").alias("n"), F.max("reach").alias("reach"))
    met = materialize(asks.join(column, "token").filter("q_of < of").filter(_may_be_similar("q_", "")).select("token", "of", "q_node", "q_n", "q_reach"), "met-groups")
    pairs = materialize(met.join(placed, ["token", "of"]).filter(_may_be_similar("q_", "")).select(F.col("q_node").alias("a"), F.col("node").alias("b")).distinct(), "group-pairs")
    release(placed, met)
    return pairs


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows without near-duplicates: the document that names its component stays."""
    found = similar_documents(docs, id_col, text_col).filter("id != component_id").select(F.col("id").alias("__id"))
    return docs.join(found, docs[id_col] == found["__id"], "left_anti")


def similarity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of every document under near-duplicate links."""
    return similar_documents(documents(spark, tables_dir, "doc_id", "text")).withColumnRenamed("id", "doc_id")
