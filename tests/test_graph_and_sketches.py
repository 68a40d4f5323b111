"""Connected components against a union-find, and the approximate reports
against exact answers within their stated error."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from feedlens.functions.time import hour_start, utc_day
from feedlens.operators import posts as ops
from feedlens.operators.graph import connected_components
from feedlens.plans import feed


def _union_find(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


def test_components_match_union_find(spark):
    # Made-up graph: a long chain, a star, a cycle and isolated vertices.
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]
    star = [("s-hub", f"s{i}") for i in range(10)]
    cycle = [("y1", "y2"), ("y2", "y3"), ("y3", "y1")]
    edges = chain + star + cycle + [("y3", "y3")]
    vertices = {v for e in edges for v in e} | {"lonely", "alone"}
    want = _union_find(vertices, [e for e in edges if e[0] != e[1]])
    got = connected_components(
        spark, spark.createDataFrame([(v,) for v in vertices], "id string"),
        spark.createDataFrame(edges, "src string, dst string"))
    assert {r["id"]: r["component"] for r in got.collect()} == want


def test_hashtag_communities_match_union_find(spark, sf001):
    pairs = feed.hashtag_cooccurrence(spark, sf001).where(F.col("posts") >= 5).collect()
    tags = {r[0] for r in feed.record_tags(spark, sf001).select("tag").distinct().collect()}
    want = _union_find(tags, [(r["tag_a"], r["tag_b"]) for r in pairs])
    got = feed.hashtag_communities(spark, sf001).collect()
    assert {r["tag"]: r["community"] for r in got} == want
    sizes = Counter(want.values())
    assert all(r["size"] == sizes[r["community"]] for r in got)


def test_cooccurrence_pairs_against_python(spark, sf001):
    posts = feed.parsed_posts(spark, sf001).select("hashtags").collect()
    want = Counter()
    for (tags,) in posts:
        distinct = sorted({t.lower() for t in (tags or []) if t is not None})
        for i, a in enumerate(distinct):
            for b in distinct[i + 1:]:
                want[(a, b)] += 1
    got = {(r["tag_a"], r["tag_b"]): r["posts"]
           for r in feed.hashtag_cooccurrence(spark, sf001).collect()}
    assert got == dict(want)


def test_approx_top_hashtags_within_tolerance(spark, sf001):
    tags = [r[0] for r in feed.record_tags(spark, sf001).select("tag").collect()]
    exact = Counter(tags)
    total = len(tags)
    got = feed.approx_top_hashtags(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert abs(r["approx_posts"] - exact[r["tag"]]) <= 0.001 * total
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    listed = {r["tag"] for r in got}
    assert all(t in listed for t, n in exact.items() if n > tenth + 0.002 * total)


def test_approx_distinct_users_within_tolerance(spark, sf001):
    exact = (ops.keyword_posts(feed.parsed_posts(spark, sf001))
             .where(F.col("event_ts").isNotNull())
             .groupBy(hour_start(F.col("event_ts")).alias("window_start"))
             .agg(F.count_distinct("user_id").alias("exact")))
    joined = feed.approx_distinct_users_hourly(spark, sf001).join(exact, "window_start")
    assert joined.count() == exact.count()
    for r in joined.collect():
        assert abs(r["approx_users"] - r["exact"]) <= max(1, 0.15 * r["exact"])


def test_approx_quantiles_within_rank_tolerance(spark, sf001):
    lengths = (ops.keyword_posts(feed.parsed_posts(spark, sf001))
               .where(F.col("event_ts").isNotNull())
               .select(utc_day(F.col("event_ts")).alias("day"),
                       F.char_length("content").alias("n")).collect())
    by_day = {}
    for r in lengths:
        by_day.setdefault(r["day"], []).append(r["n"])
    for r in feed.approx_post_length_quantiles(spark, sf001).collect():
        values = by_day[r["day"]]
        assert r["records"] == len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert sum(x <= v for x in values) >= (q - 0.01) * len(values)
            assert sum(x >= v for x in values) >= (1 - q - 0.01) * len(values)


def test_keyword_share_alerts_against_python(spark, sf001):
    import statistics
    hourly = {r["window_start"]: r["keyword_share"]
              for r in feed.keyword_share_hourly(spark, sf001).collect()}
    got = {r["window_start"]: r for r in feed.keyword_share_alerts(spark, sf001).collect()}
    assert set(got) == set(hourly)
    import datetime as dt
    for ws, share in hourly.items():
        prev = [s for w, s in hourly.items()
                if ws - dt.timedelta(hours=24) <= w < ws]
        row = got[ws]
        if len(prev) >= 2:
            mean, std = statistics.mean(prev), statistics.stdev(prev)
            assert abs(row["trailing_mean"] - mean) < 1e-9
            assert abs(row["trailing_std"] - std) < 1e-9
            assert row["alert"] == (std > 0 and (share - mean) / std > 3.0)
        else:
            assert row["alert"] is False
