"""Search, filter audit, large groups of near copies, archives and pages, against
plain-Python versions. All texts, pages and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedlens.llm import (filter_audit, lexical_search, main_text, secrets, set_join, signature_join,
                          similar_sets, warc)

CLASHES = ["queries", "node", "size", "words", "mask", "part", "hash", "rank", "url", "digest"]


def with_clashes(frame):
    """Extra columns whose names the operators use themselves."""
    return frame.select("*", *[F.lit("x").alias(c) for c in CLASHES if c not in frame.columns])


def near_copies(count):
    """Copies of one text of 80 words with one to three words replaced."""
    pick = random.Random(3)
    base = [f"w{i}" for i in range(80)]
    for i in range(count):
        words = list(base)
        for place in pick.sample(range(80), pick.randint(1, 3)):
            words[place] = f"x{pick.randrange(40)}"
        yield i, " ".join(words)


def components(texts, part, whole):
    sets = []
    for _, text in texts:
        w = (text or "").lower().split()
        sets.append(frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset())
    group = list(range(len(texts)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, j in itertools.combinations(range(len(texts)), 2):
        union = len(sets[i] | sets[j])
        if union and whole * len(sets[i] & sets[j]) >= part * union and top(i) != top(j):
            group[max(top(i), top(j))] = min(top(i), top(j))
    return {texts[i][0]: (len(sets[i]), texts[top(i)][0]) for i in range(len(texts))}


def found_components(frame):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in frame.collect()}


def test_large_groups_of_near_copies(spark, monkeypatch):
    """Exact components, and a group twice as large does not need four times the pairs."""
    compared = []
    confirm = similar_sets.SetGraph._confirm

    def counting(graph, pairs):
        compared[-1] += pairs.count()
        confirm(graph, pairs)

    monkeypatch.setattr(similar_sets.SetGraph, "_confirm", counting)
    for count in (300, 600):
        texts = list(near_copies(count))
        compared.append(0)
        docs = with_clashes(spark.createDataFrame(texts, "doc_id long, text string"))
        assert found_components(set_join.near_duplicates(docs)) == components(texts, 3, 4)
    assert compared[1] < 3 * compared[0] and compared[1] < 600 * 599 / 2 / 10


def test_many_compared_sets_leave_the_texts_where_they_are(spark, monkeypatch):
    """Sets are computed again without a shuffle of whole texts, however many are wanted."""
    monkeypatch.setattr(similar_sets, "BROADCAST_ROWS", 20)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        texts = list(near_copies(70))
        docs = spark.createDataFrame(texts, "doc_id long, text string")
        assert found_components(set_join.near_duplicates(docs)) == components(texts, 3, 4)
        nodes = spark.createDataFrame(
            [(similar_sets.fingerprint(found), i, len(found)) for i, text in texts
             for found in [similar_sets.shingles(text, 5)]],
            "node long, doc_id long, size long").dropDuplicates(["node"])
        graph = similar_sets.SetGraph(docs, nodes, 5, set_join.NEAR, lambda pairs: pairs)
        sets = graph._sets(nodes.select("node"))
        assert "Exchange hashpartitioning" not in sets._jdf.queryExecution().toString()
        assert {r["node"]: len(r["tokens"]) for r in sets.collect()} == {
            r["node"]: r["size"] for r in nodes.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_passages_of_different_texts_stay_out_of_the_lists(spark):
    """A passage that a few of many texts share is posted by none of them."""
    pick = random.Random(5)
    word = lambda: f"v{pick.randrange(10 ** 9)}"
    passage = "one passage that some texts quote word for word"
    texts = [(i, " ".join([*(word() for _ in range(60)), passage if i % 300 == 0 else word(),
                           *(word() for _ in range(60))])) for i in range(12000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(32, "doc_id")
    bits = set_join._counter_bits(len(texts))
    counted = set_join._sets(docs, 5, bits).where("part is not null").select("part", "counts")
    postings = set_join._postings(docs, set_join._frequencies(counted, bits), 5)
    assert postings.groupBy("token").count().where("count > 1").isEmpty()


def test_signature_join_matches_all_pairs(spark):
    texts = [*near_copies(150), (900, None), (901, ""), (902, "one two"), (903, "One  two"),
             (904, " ".join(f"long{i}" for i in range(9000))), (905, " ".join(f"long{i}" for i in range(8500)))]
    docs = with_clashes(spark.createDataFrame(texts, "doc_id long, text string"))
    found = signature_join.near_duplicates(docs)
    assert found_components(found) == components(texts, 17, 20)
    assert found.where("kept <> (doc_id = component_id)").isEmpty()
    assert signature_join.near_duplicates(docs.union(docs)).count() == 2 * len(texts)
    assert signature_join.near_duplicates(docs.limit(0)).count() == 0


def test_search_matches_scoring_all_documents(spark):
    pick = random.Random(4)
    texts = [(i, " ".join(f"t{int(pick.paretovariate(0.7))}" for _ in range(pick.randint(1, 60))))
             for i in range(400)]
    texts += [(500 + i, texts[3][1]) for i in range(15)]  # ties
    texts += [(600, None), (601, ""), (602, "T1, t2! " * 3000), (603, "É t1é ١ _t2_")]
    queries = [(i, " ".join(f"T{pick.randint(1, 30)}" for _ in range(6))) for i in range(70)]
    queries += [(70, texts[3][1]), (71, None), (72, "nowhere"), (73, "é")]
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub(
        "[A-Z]", lambda m: m[0].lower(), text or ""))
    docs = [(i, c) for i, t in texts if (c := Counter(split(t)))]
    length = sum(c.total() for _, c in docs)
    expected = set()
    for item, query in queries:
        scores = Counter()
        for term in set(split(query)):
            df = sum(term in c for _, c in docs)
            weight = math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * df + 1)))
            for i, c in docs:
                norm = 10 + 90 * c.total() * len(docs) // length
                scores[i] += weight * (10**9 * c[term] // (1000 * c[term] + 8 * norm))
        ranked = sorted((-s, i) for i, s in scores.items() if s)[:10]
        expected |= {(item, rank, i, -s) for rank, (s, i) in enumerate(ranked, 1)}
    frame = with_clashes(spark.createDataFrame(texts, "doc_id long, text string"))
    asked = spark.createDataFrame(queries, "item_id int, text string")
    assert {tuple(r) for r in lexical_search.search(frame, asked.union(asked)).collect()} == expected
    assert lexical_search.search(frame.limit(0), asked).count() == 0
    assert lexical_search.search(frame, asked.limit(0)).count() == 0


def test_filter_audit_matches_filtering_in_every_order(spark):
    pick = random.Random(5)
    rows = [(i, " ".join(pick.choice(["AB", "cd#", "ef", f"g{pick.randrange(90)}"][:pick.randint(2, 4)])
                         for _ in range(pick.randint(30, 90))), pick.choice(["a", "b", None])) for i in range(300)]
    rows += [(400 + i, rows[i % 7][1], "a") for i in range(60)] + [(500, None, "b"), (501, "", "")]
    marks = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 500, 3)]
    known, first, fails = {i: (q, t) for i, q, t in marks}, {}, {}
    for i, text, part in rows:
        words, text = (text or "").split(), text or ""
        first.setdefault(text, i)
        fails.setdefault(part or "", []).append((
            (len(words) < 50, 100 * len(set(words)) < 65 * len(words),
             100 * len(re.findall("[A-Z]", text)) > 5 * len(text), bool(re.search("[#$%&*|]", text)),
             first[text] < i), *known.get(i, (0, 0))))
    expected = set()
    for part, docs in fails.items():
        steps, total = [], Counter()
        for order in itertools.permutations(range(5)):
            left = docs
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if d[0][f]], [d for d in left if not d[0][f]]
                total[f] += len(gone)
                steps.append((f, part, "".join("ABCDE"[x] for x in order), step, len(left), len(gone),
                              sum(d[0][f] for d in docs) - len(gone),
                              sum(d[0][f] and sum(d[0]) == 1 for d in docs),
                              sum(d[1] for d in gone), sum(d[2] for d in gone)))
        expected |= {(*s[1:], total[s[0]]) for s in steps}
    frame = with_clashes(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    labelled = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(frame, labelled)
    assert {tuple(r) for r in found.collect()} == expected
    assert filter_audit.audit_filters(frame.limit(0), labelled).count() == 0


def test_every_archived_page_comes_back(spark, scratch_dir):
    """Version lines at the end of urls, repeated payloads and rows, and other columns."""
    pages = [(i, f"http://h/{i}" + "/WARC/1.0" * (i % 3 == 0), "x" * 200 if i % 4 == 0 else f"page {i}")
             for i in range(30)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    frame = frame.select("*", F.lit("x").alias("digest"), F.lit("x").alias("first"), F.lit("x").alias("id"))
    frame.union(frame.where("page_id = 1")).write.parquet(f"{scratch_dir}/pages.parquet")
    found = sorted(tuple(r) for r in warc.archived_pages(spark, scratch_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.coalesce("refers_to", F.lit(-1))).collect())
    expected = [(i, len(h), hashlib.sha256(h.encode()).hexdigest(),
                 *(("revisit", 0) if i and i % 4 == 0 else ("response", -1))) for i, _, h in pages]
    assert found == sorted([*expected, expected[1]])
    warc.write_warc(frame.limit(0), f"{scratch_dir}/none")
    assert warc.read_warc(spark, f"{scratch_dir}/none").count() == 0


@pytest.mark.parametrize("html, text", [
    ("<html><head><title>T</title><body><p>No end of head", "No end of head"),
    ("<p>a<svg/>b<svg><text>x</text></svg>", "ab"),
    ("<p>a<button>b<p>c", "ab c"),
    ("<p title=it's>x</p><p title=\"a > b\">y", "x y"),
    ("<article><p>One<section id=related-work><p>Two</section></article>", "One Two"),
    ("<article><p>One<div class=social-history>Two</div></article>", "One Two"),
    ("<article><p>One<div class='related-posts'>More</div><div class=share-buttons>Share</div></article>", "One"),
    ("<script>var x = '<p>'", ""),
])
def test_pages_as_browsers_read_them(html, text):
    assert " ".join(part.text for part in main_text.page_parts(html)) == text


def test_main_text_of_repeated_rows_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "http://h/x", "<p>a")] * 3, "page_id long, url string, html string")
    rows = rows.select("*", *[F.lit("x").alias(c) for c in ("row", "host", "node", "place", "text")])
    assert [r["text"] for r in main_text.extract_main_text(rows).collect()] == ["a"] * 3
    assert main_text.extract_main_text(rows.limit(0)).count() == 0


def test_random_strings_beside_known_secrets(spark):
    """Free candidates are found as by comparing every pair of spans, in long texts too."""
    pick = random.Random(6)
    ratio = secrets.train_markov(secrets.transitions([]), secrets.transitions(
        ["getElementsByClassName", "internationalisation"] * 50))
    key = lambda: "".join(pick.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=24))
    text = " ".join(pick.choice(["token=", "", "AKIA" + "Q7" * 8 + " ", "deadbeef" * 3 + "Zz9"]) + key()
                    for _ in range(2000))
    known = secrets.pattern_spans(text)
    free = [s for s in secrets.random_spans(text, ratio, [])
            if all(s[2] <= a or b <= s[0] for a, _, b in known)]
    assert free and secrets.random_spans(text, ratio, known) == free
    assert secrets.find_secrets(spark.createDataFrame([], "doc_id long, text string"), ratio).count() == 0
