"""Page spread and archive search against plain Python over the same rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from math import log

import pytest

from feedlens.plans import links, search
from feedlens.plans.archive import latest_stored
from feedlens.plans.feed import parsed_posts
from feedlens.plans.topics import plain_words
from feedlens.sources.tables import archived_posts


def _pages(html):
    for tag in re.findall(r"<a [^>]*>", html):
        kind = re.search(r'\sclass="([^"]*)"', tag)
        page = re.search(r'\shref="([^"]*)"', tag)
        if page and page[1] and not (kind and "mention" in kind[1]):
            yield page[1].replace("&amp;", "&")


def _spread(posts):
    shares = defaultdict(set)
    for user, at, html in posts:
        if None not in (user, at, html):
            for page in _pages(html):
                shares[page].add((at, user, html))
    out = {}
    for page, found in shares.items():
        first = {}
        for at, user, _ in sorted(found, key=lambda s: (s[0], s[1].encode())):
            first.setdefault(user, at)
        times = sorted(first.values())
        start, user = min((at, u.encode()) for at, u, _ in found)
        out[page] = (len(found), len(first), start, max(found, key=lambda s: s[0])[0],
                     user.decode(), times[(len(times) + 1) // 2 - 1])
    return out


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_link_spread(spark, request, tables):
    base = request.getfixturevalue(tables)
    posts = parsed_posts(spark, base).select("user_id", "event_ts", "content").collect()
    got = {r[0]: tuple(r[1:]) for r in links.shared_link_spread(spark, base).collect()}
    assert got == _spread(posts)


def test_link_spread_of_made_up_posts(spark):
    link = '<a class="x" href="http://p/?a=1&amp;b=2">p</a>'
    rows = [("a", 7200, link * 2), ("a", 7200, link * 2), ("b", 7300, link), ("c", 90000, link),
            ("a", 99, '<a class="u-url mention" href="http://h/@b">b</a>'), ("b", 1, '<a href="cut>">'),
            (None, 1, link), ("c", None, link), ("c", 5, None), ("d", 99999, link), ("a", 99999, link)]
    posts = spark.createDataFrame(rows, "user_id string, at long, content string").selectExpr(
        "user_id", "timestamp_seconds(at) event_ts", "content")
    found = links.link_spread_of(posts)
    row, = found.selectExpr("page", "posts", "accounts", "first_user", "unix_seconds(half_reached)").collect()
    assert tuple(row) == ("http://p/?a=1&b=2", 5, 4, "a", 7300)
    assert links.link_spread_of(posts.limit(0)).count() == 0


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_archive_search(spark, request, tables):
    base = request.getfixturevalue(tables)
    records = latest_stored(archived_posts(spark, base))
    texts = {(r[0], r[1]): Counter(r[2] or []) for r in records.select(
        "src_partition", "src_offset", plain_words(records["content"])).collect()}
    mean = sum(t.total() for t in texts.values()) / len(texts)
    scores = Counter()
    for word in ("data", "science"):
        holding = sum(word in t for t in texts.values())
        for key, t in texts.items():
            if f := t[word]:
                scores[key] += (log(1 + (len(texts) - holding + 0.5) / (holding + 0.5)) * 2.2 * f
                                / (f + 1.2 * (0.25 + 0.75 * t.total() / mean)))
    got = search.archive_search(spark, base, "Data science, DATA!").orderBy("rank").collect()
    best = sorted(scores.values(), reverse=True)[:10]
    assert [r["rank"] for r in got] == list(range(1, len(best) + 1))
    assert [r["score"] for r in got] == pytest.approx(best)
    assert all(r["score"] == pytest.approx(scores[r["src_partition"], r["src_offset"]]) for r in got)
    assert search.archive_search(spark, base, "?!").count() == 0
    assert search.search_records(records.limit(0), "data", 10).count() == 0
