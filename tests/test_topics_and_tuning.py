"""Topics of the archive, vocabulary coverage of the feed, and tuning of the model."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

from pyspark.sql import functions as F

from feedlens.operators import sentiment as model_ops
from feedlens.plans import sentiment, topics
from feedlens.plans.feed import keyword_filter_posts
from feedlens.sources.tables import archived_posts, corpus


def plain(html):
    return unescape(re.sub(r"<[^>]*>", " ", html)).lower()


def test_topics_cover_the_archive(spark, sf001, scratch_dir):
    found = {r["topic"]: r for r in topics.archive_topics(
        spark, sf001, topics=4, topics_table=f"{scratch_dir}/topics").collect()}
    posts = archived_posts(spark, sf001).select("src_partition", "src_offset", "content").collect()
    texts = [plain(r["content"]) for r in posts]
    assert set(found) - {-1} == {0, 1, 2, 3}
    assert sum(r["posts"] for r in found.values()) == len({r[:2] for r in posts})
    for row in found.values():
        assert len(set(row["terms"])) == len(row["terms"]) <= 10
        assert all(any(term in text for text in texts) for term in row["terms"])
    stored = spark.read.parquet(f"{scratch_dir}/topics").groupBy("topic").count().collect()
    assert {r["topic"]: r["count"] for r in stored} == {t: r["posts"] for t, r in found.items() if r["posts"]}


def test_topics_separate_different_words(spark, scratch_dir):
    """Made-up posts about two subjects, and two posts without a shared word."""
    garden, ships = "soil seed rain leaf root".split(), "sail mast wind hull deck".split()
    posts = [" ".join(words[i % 5:] + words[:i % 3 + 1]) for i in range(60) for words in (garden, ships)]
    rows = spark.createDataFrame([*enumerate([*posts, "<p>AI</p>", "unique"])], "src_offset long, content string")
    rows.selectExpr("*", "0 as src_partition").write.parquet(f"{scratch_dir}/archived_posts.parquet")
    found = {r["topic"]: r for r in topics.archive_topics(spark, scratch_dir, topics=2).collect()}
    assert found[-1]["posts"] == 2 and {found[0]["posts"], found[1]["posts"]} == {60}
    assert {frozenset(found[t]["terms"][:5]) for t in (0, 1)} == {frozenset(garden), frozenset(ships)}


def test_vocabulary_coverage_matches_plain_python(spark, sf0001):
    split = lambda text: [w for w in re.split(r"[ \t\n\r\f\v]", text.lower()) if w]
    known = {w for r in corpus(spark, sf0001).where("text is not null").collect() for w in split(r["text"])}
    words, hits, posts = Counter(), Counter(), Counter()
    rows = keyword_filter_posts(spark, sf0001).where("event_ts is not null").select(
        "content", F.date_format("event_ts", "yyyy-MM-dd").alias("day")).collect()
    for row in rows:
        text = re.sub(r"<[^>]*>", " ", row["content"])
        for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")):
            text = text.replace(entity, char)
        posts[row["day"]] += 1
        words[row["day"]] += len(split(text))
        hits[row["day"]] += sum(w in known for w in split(text))
    found = {str(r["day"]): tuple(r)[1:4] for r in topics.feed_vocabulary_coverage(spark, sf0001).collect()}
    assert found == {day: (posts[day], words[day], hits[day]) for day in posts}


def test_tuning_saves_the_best_model_apart(spark, sf0001, scratch_dir):
    path = f"{scratch_dir}/tuned"
    found = sentiment.sentiment_tune_model(spark, sf0001, (0.0, 0.1), model_path=path).collect()
    labelled = corpus(spark, sf0001).where("target is not null and text is not null").count()
    assert [r["n_rows"] for r in found] == [labelled] * 2
    best = max(found, key=lambda r: (r["accuracy"], r["reg_param"]))
    assert [r for r in found if r["best"]] == [best] and best["accuracy"] > 0.5
    assert model_ops.load_model(path).stages[2].getRegParam() == best["reg_param"]


def test_copies_of_a_text_share_a_fold(spark, scratch_dir):
    """Made-up texts whose words occur in no other text: only a copy could predict them."""
    rows = spark.range(400).selectExpr(
        "if(xxhash64(id div 4, 'label') % 2 = 0, 4, 0) as target", "concat('word', id div 4) as text",
        "id as ids", "'' as date", "'' as flag", "'' as user")
    rows.write.parquet(f"{scratch_dir}/sentiment_corpus.parquet")
    found = sentiment.sentiment_tune_model(spark, scratch_dir, (0.1,)).first()
    assert found["n_rows"] == 400 and found["accuracy"] < 0.75
