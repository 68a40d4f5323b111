"""The corpus operators against plain-Python versions on small, odd rows.

All texts, pages and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from feedlens.llm import (bpe, exact_dedup, main_text, mixing, quality_model, quality_rules,
                          secrets, set_join, toxicity, warc)

LONG = " ".join(f"word{i}" for i in range(3000))
BASE = [f"w{i}" for i in range(60)]
#: (doc_id, text, source): nulls, empty and very long texts, repeats and near copies.
ROWS = [(1, "The  cat\tsat", "a"), (2, "The cat sat", None), (2, "The cat sat", None),
        (3, None, "a"), (4, "", "b"), (5, " \n", "b"), (None, "The cat sat", "a"),
        (6, LONG, "a"), (7, LONG + " end", "c"), (8, " ".join(BASE), "c"),
        (9, " ".join(BASE[:58]).upper(), "c"), (10, " ".join(BASE[:40]), "a"),
        (11, "a b c d e a b c x y\nsame\nsame\n\n#$|", "b")]


@pytest.fixture(scope="module")
def docs(spark):
    """The rows with extra columns whose names the operators use themselves."""
    frame = spark.createDataFrame(ROWS, "doc_id long, text string, source string")
    clashes = ["hash", "node", "size", "kept", "words", "place", "copies", "score", "row", "key"]
    return frame.select("*", *[F.lit("x").alias(c) for c in clashes])


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def rows_of(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def test_exact_duplicates(docs, empty):
    form = lambda t: re.sub(r"[\x20\x09-\x0d]+", " ", t or "")
    groups = {}
    for i, text, _ in ROWS:
        groups.setdefault(form(text), []).append(i)
    expected = [(i, min((x for x in groups[form(t)] if x is not None), default=None),
                 len(groups[form(t)]), hashlib.sha256(form(t).encode()).hexdigest())
                for i, t, _ in ROWS]
    found = exact_dedup.mark_exact_duplicates(docs)
    assert rows_of(found.drop("kept")) == sorted(expected, key=str)
    assert found.where("kept").count() == len(groups)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.mark_exact_duplicates(empty).count() == 0


def test_exact_duplicates_survive_colliding_hashes(docs):
    same = lambda text: F.lit("same hash for all").cast("binary")
    assert (rows_of(exact_dedup.mark_exact_duplicates(docs, hash_of=same))
            == rows_of(exact_dedup.mark_exact_duplicates(docs)))


def test_near_duplicates_match_all_pairs(docs, empty):
    sets = []
    for _, text, _ in ROWS:
        w = words((text or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(ROWS)))
    for i, j in itertools.combinations(range(len(ROWS)), 2):
        if sets[i] | sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            group = [group[i] if g == group[j] else g for g in group]
    smallest = lambda g: min((r[0] for r, x in zip(ROWS, group) if x == g and r[0] is not None),
                             default=None)
    expected = [(r[0], len(s), smallest(g)) for r, s, g in zip(ROWS, sets, group)]
    assert rows_of(set_join.near_duplicates(docs)) == sorted(expected, key=str)
    assert set_join.drop_near_duplicates(docs).columns == docs.columns
    assert set_join.near_duplicates(empty).count() == 0


def test_chain_of_near_copies_is_one_component(spark):
    """Neighbours share enough words, the two ends do not."""
    texts = [(i, " ".join(f"t{j}" for j in range(i * 10, i * 10 + 150))) for i in range(12)]
    found = set_join.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r["component_id"] for r in found.collect()} == {0}


def test_token_ids_match_the_library(docs, empty):
    tokenizers = pytest.importorskip("tokenizers")
    path = bpe.default_tokenizer_path()
    library = tokenizers.Tokenizer.from_file(path)
    ours = bpe.WordBpe(open(path, encoding="utf-8").read())
    odd = ["Hello  WORLD 123 it's", "ΟΔΟΣ İ é 日本語 \U0001f600", "a<|endoftext|>b", "x\x1cy\x85z",
           "aaaaaaaa---___", "", *[t for _, t, _ in ROWS if t]]
    for text in odd:
        ids = library.encode(text, add_special_tokens=False).ids
        assert ours.encode(text).tolist() == ids
        assert ours.decode(ours.encode(text)) == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_texts(docs, path).count() == len(ROWS)
    assert bpe.encode_texts(empty, path).count() == 0


def test_mix_follows_the_targets(spark, docs, empty):
    many = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("word "), (F.col("id") % 9 + 1).cast("int"))
        .alias("text"), F.when(F.col("id") % 3 > 0, "hot").when(F.col("id") % 2 == 0, "b").alias("source"))
    found = mixing.mix_sources(many)
    for r in found.groupBy("source", "source_size", "target").agg(F.sum("taken").alias("taken")).collect():
        assert abs(r["taken"] - r["target"]) <= 20 and r["target"] <= 2 * r["source_size"]
    assert found.where("taken > 2 * size").isEmpty()
    assert rows_of(found) == rows_of(mixing.mix_sources(many))
    assert {r["doc_id"]: r["size"] for r in mixing.mix_sources(docs).collect()} == {
        i: len(words(t)) for i, t, _ in ROWS}
    assert mixing.take_mix(many).count() == found.agg(F.sum("copies")).first()[0]
    assert mixing.mix_sources(empty).count() == 0


def test_quality_counts(docs, empty):
    def counts(text):
        w = words(text)
        windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        covered = {i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        return (len(w), sum(map(len, w)), sum((text or "").count(c) for c in "#*$%&|<>"),
                len(lines) - len(set(lines)), len(covered))
    weights = quality_rules.ngram_weights(docs, docs.where("doc_id > 5"))
    found = quality_rules.rate_documents(docs, weights)
    assert rows_of(found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                "n_repeat_words")) == sorted(
        [(i, *counts(t)) for i, t, _ in ROWS], key=str)
    assert quality_rules.rate_documents(empty, weights).count() == 0


def test_classifiers_on_held_out_rows(spark):
    """Rude words make a text toxic, symbols make it bad; groups play no part."""
    text = F.concat(F.lit("the muslim choir sang song "), F.col("id").cast("string"),
                    F.when(F.col("id") % 4 == 0, " you zorg").otherwise(" well"),
                    F.when(F.col("id") % 3 == 0, " ### $$$ ###").otherwise(" today."))
    rows = spark.range(1200).select(F.col("id").alias("doc_id"), text.alias("text"))
    marks = rows.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"),
                        (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    rated = quality_model.rate_quality(rows, marks).join(marks, "doc_id").where("held_out")
    assert rated.count() > 100 and rated.where("predicted <> quality").isEmpty()
    model = toxicity.train(rows, marks)
    assert model.score("the choir sang you zorg") > 0.5 > model.score("the choir sang well")
    assert model.score("the christian choir sang well") == pytest.approx(
        model.score("the jewish choir sang well"), abs=0.05)
    assert 0 <= model.score(None) == model.score("") <= 1
    assert toxicity.drop_toxic(rows, model).where("doc_id % 4 = 0").isEmpty()


def test_secret_spans(docs):
    ratio = secrets.train_markov(secrets.transitions([]), secrets.transitions(
        ["getElementsByClassName", "internationalisation"] * 50))
    key = "wJalrXUtnFEMIK7MDENGbPxRfiCYzz8"
    text = f"é token = 'abcdefghijklmnop' AKIA{'Q7' * 8} deadbeefdeadbeef secret=short {key}"
    known = secrets.pattern_spans(text)
    assert [text[s:e] for s, _, e in known] == [
        "token = 'abcdefghijklmnop", "AKIA" + "Q7" * 8, "deadbeefdeadbeef"]
    assert [text[s:e] for s, _, e in secrets.random_spans(text, ratio, known)] == [key]
    assert secrets.find_secrets(docs, ratio).count() == len(ROWS)


def test_archives_reject_record_starts_inside_payloads(spark, scratch_dir):
    inner = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    html = [inner * 3, "x" * 200, "x" * 200, None, "WARC/1.0\r\n" * 40, "ü" * 150, "\r\n\r\n", inner]
    pages = spark.createDataFrame([(i, f"http://h/{i}\r\nX: 1", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    warc.write_warc(pages.coalesce(1), f"{scratch_dir}/warc")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for split in ("128m", "150"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
            found = warc.read_warc(spark, f"{scratch_dir}/warc", with_payload=True).collect()
            stored = {int(r["record_id"][10:-1]): bytes(r["payload"]).decode() for r in found}
            assert stored == {i: "" if i == 2 else h or "" for i, h in enumerate(html)}
            assert all(hashlib.sha256(r["payload"]).hexdigest() == r["digest"] for r in found)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_main_text(spark):
    page = ("<body><nav>menu</nav><div class='notice'>Cookies!</div><div>{0}</div><article>"
            "<h1>T&amp;{1}</h1><p>a<b>b</b>\n c<script>var x='</p>'</script><p>d{1}</article>"
            "<div id=comments><p>reader</div><footer>f</footer>")
    rows = [(i, "http://h/x", page.format("Subscribe now", i)) for i in range(12)]
    rows += [(20, None, None), (21, "http://h/y", ""), (22, "x", "plain &lt;b&gt; <!-- no")]
    found = main_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r["page_id"]: r["text"] for r in found.collect()} == {
        **{i: f"T&{i} ab c d{i}" for i in range(12)}, 20: "", 21: "", 22: "plain <b>"}


def test_main_text_keeps_articles_in_named_wrappers():
    text = lambda html: " ".join(part.text for part in main_text.page_parts(html))
    menu, story = "<nav><a href=/>Home</a></nav>", "<p>A story of some length.</p>"
    for wrapper in ("form", "div class='content has-sidebar'", "div class=with-comments"):
        end = f"</{wrapper.split()[0]}>"
        for inner in (f"<article>{story}</article>", f"<div>{story}</div>"):
            page = f"<body><{wrapper}>{menu}{inner}<div id=comments>Nice!</div>{end}"
            assert text(page) == "A story of some length."
    assert text(f"<article>{story}</article><div id=comments><article class=comment>"
                "A reader's very long answer to the story.</article></div>") == (
        "A story of some length.")


def test_main_text_cuts_repeated_notices_inside_articles(spark):
    page = "<article><p>Story {0}<div><p>Read our other stories</div><section><p>End {0}</section>"
    rows = [(i, "http://h/x", page.format(i)) for i in range(12)]
    rows += [(i, "http://copies/x", page.format("again")) for i in range(20, 32)]
    found = main_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r["page_id"]: r["text"] for r in found.collect()} == {
        **{i: f"Story {i} End {i}" for i in range(12)},
        **{i: "Story again Read our other stories End again" for i in range(20, 32)}}
