"""Corpus operators against plain Python versions on small invented rows."""

import collections
import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import (exact_dedup, language, packing, quality, sharding, similarity, substring_dedup, tokens, url_filters,
                        warc)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, shared passages, empty, NULL, very long and repeated rows."""
    pick = random.Random(5)

    def prose(n):
        return " ".join("".join(pick.choices("abcdeéß", k=pick.randint(2, 7))) for _ in range(n))

    base, passage = prose(120), prose(14)
    texts = [base, base.upper(), base, base.replace(" ", "  ", 1), base + " " + prose(6), prose(8) + " " + base,
             None, "", "   \n\t", "one", "One", "Ünï cödé", prose(60) + passage + prose(60), passage + prose(70), prose(20000)]
    texts += [prose(90) for _ in range(10)] + [" ".join(["again and again"] * 40), "word$$$ *** " * 30]
    made = [(i, t, "en" if i % 2 else None, "src0", 0) for i, t in enumerate(texts)]
    return made + [made[3], (None, prose(55), None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)


def plain(text):
    return (text or "").translate(LOWER)


def test_exact_dedup(docs, rows):
    groups = collections.defaultdict(list)
    for i, text, *_ in rows:
        groups[plain(text)].append(-1 if i is None else i)
    for hash_of in (exact_dedup.content_hash, lambda text: exact_dedup.content_hash(text.substr(1, 1))):  # the second one collides
        got = exact_dedup.equal_texts(docs, hash_of=hash_of).collect()
        expected = collections.Counter((i, max(groups[plain(t)]), len(groups[plain(t)])) for i, t, *_ in rows if i is not None)
        assert collections.Counter((r.id, r.keep_id, r.group_size) for r in got if r.id is not None) == expected
        assert sum(r.kept for r in got) == len(groups)
    assert exact_dedup.drop_equal_texts(docs).count() == len(groups)


def test_quality_statistics_and_verdict(spark, docs, rows):
    labels = spark.createDataFrame([(i, 1, 0) for i in range(12, 25)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in quality.judge(docs, labels).collect()}
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        seen = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {k + d for k in range(len(words) - 2) if seen[tuple(words[k:k + 3])] > 1 for d in range(3)}
        assert (got[i].n_words, got[i].n_repeat_words) == (len(words), len(covered))
        assert got[i].base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
    assert all(got[i].kept for i in range(15, 25)) and not got[25].kept


def test_quality_tells_damaged_from_clean_text_in_a_large_vocabulary(spark):
    """Invented words: 2,000 clean texts, and 60 deliberately damaged ones that share a few broken words."""
    made = spark.range(2060).selectExpr(
        "id doc_id", "IF(id < 2000, 1, 0) quality", "0 toxic",
        """array_join(transform(sequence(1, IF(id < 2000, 1500, 100)), i -> IF(id < 2000,
           concat('w', pmod(xxhash64(id, i), 3000)), concat('w$$', pmod(xxhash64(id, i), 40)))), ' ') text""")
    labels = made.filter("doc_id % 2 = 0").select("doc_id", "quality", "toxic")
    got = quality.judge(made.select("doc_id", "text"), labels).filter("doc_id % 2 = 1").collect()
    assert len(got) == 1030 and not any(r.base_failed for r in got)
    assert all(r.kept == (r.doc_id < 2000) for r in got)
    kept = quality.keep_good(made.select("doc_id", "text"), labels)
    assert kept.columns == ["doc_id", "text"] and kept.count() == 2000


def test_similar_documents(docs, rows):
    sets = []
    for _, text, *_ in rows:
        words = WORD.findall(plain(text))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                old, new = component[a], component[b]
                component = [new if c == old else c for c in component]
    lowest = {c: min((rows[k][0] for k in range(len(rows)) if component[k] == c and rows[k][0] is not None), default=None) for c in component}
    got = collections.Counter((r.id, r.n_shingles, r.component_id) for r in similarity.similar_documents(docs).collect())
    expected = collections.Counter((rows[k][0], len(sets[k]), lowest[component[k]] if sets[k] else rows[k][0]) for k in range(len(rows)))
    assert got == expected


def test_repeated_passages(docs, rows):
    texts = [(2**63 - 1 if i is None else i, (t or "").encode()) for i, t, *_ in rows]
    first = {}
    for i, data in sorted(texts, key=lambda r: r[0]):
        for k in range(len(data) - 49):
            first.setdefault(data[k:k + 50], i)
    expected = collections.Counter()
    for i, data in texts:
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 49):
            if first[data[k:k + 50]] < i:
                gone[k:k + 50] = True
        expected[bytes(np.frombuffer(data, "u1")[~gone])] += 1
    got = collections.Counter(bytes(r.kept_bytes) for r in substring_dedup.remove_repeats(docs).collect())
    assert got == expected


def test_passage_in_very_many_surroundings_is_not_held_in_one_task(spark, monkeypatch):
    """Invented texts: 6,000 documents hold one passage, each between words of its own."""
    whole = substring_dedup.covered_windows

    def bounded(runs, first):
        assert len(runs) < 3_000
        return whole(runs, first)

    monkeypatch.setattr(substring_dedup, "covered_windows", bounded)
    monkeypatch.setattr(substring_dedup, "MANY_RUNS", 20, raising=False)
    passage = " the same sixty or so bytes stand in the middle of every document here "
    made = spark.range(6_000).selectExpr("id doc_id", "md5(CAST(id AS STRING)) head", "md5(CAST(-1 - id AS STRING)) tail")
    docs = made.selectExpr("doc_id", f"concat(head, '{passage}', tail) text", "head", "tail")
    got = substring_dedup.remove_repeats(docs).selectExpr("doc_id", "head", "tail", "text", "CAST(kept_bytes AS STRING) kept").collect()
    assert len(got) == 6_000

    # A letter beside the passage may be covered too, where an earlier document has the same one there.
    seen = {}
    for r in sorted(got, key=lambda r: r.doc_id):
        gone = [False] * len(r.text)
        for k in range(len(r.text) - 49):
            if seen.setdefault(r.text[k:k + 50], r.doc_id) < r.doc_id:
                gone[k:k + 50] = [True] * 50
        assert r.kept == "".join(c for c, g in zip(r.text, gone) if not g)


def test_tokens_match_the_tokenizer(docs, rows):
    path = tokens.vocabulary_path()
    whole = tokens.WordTable(path).tokenizer
    got = collections.Counter(bytes(r.ids) for r in tokens.decode(tokens.encode(docs, path), path).collect())
    assert got == collections.Counter(np.array(whole.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for _, t, *_ in rows)


def test_packing_fills_sequences_without_gaps(docs):
    got = packing.pack_documents(docs).toPandas().sort_values(["sequence_id", "offset"])
    ends = got.offset + got.length
    assert ((got.offset == 0) | (got.offset == ends.shift(1))).all() and ends.max() <= packing.CAPACITY
    assert got.sequence_id.nunique() <= -(-got.length.sum() // packing.CAPACITY) * 1.05 + 1


def test_shards_are_even_and_gapless(spark):
    made = spark.range(4000).selectExpr("id doc_id", "repeat('x', CAST(id % 97 AS INT)) text", "'en' lang",
                                        "IF(id % 3 = 0, 'big', CAST(id % 50 AS STRING)) source")
    got = sharding.shard_documents(made).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() < 1.02 * sizes.min()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in got.groupby("shard").slot)


def test_url_rules(spark):
    long, short = "<p>Größe</p>" * 200, "<p>a</p>"
    pages = spark.createDataFrame(
        [(1, "http://A.example.NET/en/7?x", long), (2, "https://b.net/x", long), (3, "http://c.org/fr/1#t", short), (4, None, short),
         (5, "example.org/fr/", None), (6, "http://net", long), (7, "http://x.com/q\r\n\r\nWARC/1.1", long + "\r\n\r\nWARC/1.1\r\n")],
        "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule) for r in url_filters.judge_urls(pages, url_filters.RULES).collect()}
    assert got[1] == ("a.example.net", "/en/7", "example.net/en/") and got[2] == ("b.net", "/x", "net/")
    assert got[3][2] == "org/fr/" and got[4] == got[5] == ("", "", None) and got[6] == ("net", "", None)


def test_clean_urls_beside_a_blocked_path_stay_allowed(spark):
    urls = []
    for blocked in (1, 2, 8, 37, 60, 80, 400):
        host = f"http://h{blocked}.example.com"
        urls += [f"{host}/de/{k}" for k in range(blocked)] + [f"{host}/en/{k}" for k in range(30)]
        urls += [f"http://mixed{blocked}.example.com/de/x"] * blocked + [f"http://mixed{blocked}.example.com/s{k}/x" for k in range(9)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_filters.judge_urls(pages, url_filters.RULES).collect()
    assert len(got) == len(urls)
    assert all(r.verdict == ("block" if "/de/" in urls[r.page_id] else "allow") for r in got)


def test_url_templates_tell_deep_paths_apart(spark):
    urls = [f"http://a.com/x/y/z/{kind}/{k}" for kind in ("news", "shop") for k in range(20)]
    got = url_filters.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), url_filters.RULES)
    assert {r.template for r in got.collect()} == {"/x/y/z/news/*", "/x/y/z/shop/*"}


def test_captures_come_back_from_archives(spark, scratch):
    long = "<p>Größe</p>" * 200
    pages = [(1, "http://a/", long), (2, "http://b/", long), (3, None, "<p>a</p>"), (4, "http://c/\r\nx", None),
             (5, "http://d/", long + "\r\n\r\nWARC/1.1\r\n"), (5, "http://d/", long + "\r\n\r\nWARC/1.1\r\n")]
    warc.write_captures(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/warc")
    got = warc.assemble_captures(warc.read_records(spark, f"{scratch}/warc")).collect()
    assert sorted((int(r.metadata.fields["page"]), r.main.type, bytes(r.main.payload).decode()) for r in got) == sorted(
        (i, "revisit" if i == 1 else "response", "" if i == 1 else html or "") for i, _, html in pages)
    assert all(r.main.payload_digest == hashlib.sha1((dict((p[0], p[2]) for p in pages)[int(r.metadata.fields["page"])] or "").encode()).hexdigest()
               for r in got)


def test_language_network_learns_and_handles_odd_rows(spark):
    pick = random.Random(3)
    made = [(i, " ".join(pick.choices(["the", "of", "and"] if i % 2 else ["der", "und", "ist"], k=40)), "en" if i % 2 else "de") for i in range(200)]
    network = language.train_network(spark.createDataFrame(made[:150], "doc_id long, text string, lang string"))
    odd = [(900, None, None), (901, "123 !", None), (902, "", "en")]
    got = {r.id: r.lang_pred for r in language.predict_language(
        spark.createDataFrame(made[150:] + odd, "doc_id long, text string, lang string"), network).collect()}
    assert all(got[i] == lang for i, _, lang in made[150:]) and {got[i] for i in (900, 901, 902)} == {"und"}


def test_empty_tables(docs):
    none = docs.limit(0)
    assert exact_dedup.equal_texts(none).count() == similarity.similar_documents(none).count() == 0
    assert substring_dedup.remove_repeats(none).count() == packing.pack_documents(none).count() == 0
    assert sharding.shard_documents(none).count() == 0


def test_word_table_equals_whole_text_encoding():
    """Invented words: closing punctuation, contractions, special tokens in and out of case, and letters outside ASCII."""
    table = tokens.WordTable(tokens.vocabulary_path())
    pick = random.Random(8)
    texts = ["It's 's 'street don't've %'s a's. 12ab3!", "<|endoftext|>. x<|startoftext|>y A<|ENDOFTEXT|>", "", " \n"]
    texts += ["".join(pick.choices("aAzZsS'’.,!%-12٣éÉΣİß \x0b\x85\n\t中̸́=<|>", k=pick.randint(1, 60))) for _ in range(3000)]
    whole = table.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    for some in (texts, texts[:50], []):
        ids, places = table.encode(pa.array(some, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(places, places[1:])] == [w.ids for w in whole[:len(some)]]
