"""Reports stay exact when one account writes a third of all records and one
post is resent very many times (made-up records for the test)."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

from pyspark.sql import functions as F

from feedlens.operators import posts as ops
from feedlens.operators.posts import parse_records


def _records(spark):
    rows, offset = [], 0
    base = dt.datetime(2026, 3, 2, 0, 0, 0)
    for i in range(3000):
        user = 1 if i % 3 == 0 else 100 + i % 37
        content = f"post {i % 400} {'AI' if i % 2 else 'data'}"
        ts = (base + dt.timedelta(minutes=i % 400)).strftime("%Y-%m-%dT%H:%M:%S.%f") + "+00:00"
        msg = {"user_id": user, "content": content, "timestamp": ts,
               "favourites": i % 7, "reblogs": i % 3, "hashtags": ["x"]}
        rows.append((i % 4, offset, base + dt.timedelta(seconds=offset), json.dumps(msg).encode()))
        offset += 1
    # one post resent 500 times with growing counters
    for j in range(500):
        msg = {"user_id": 1, "content": "hot AI post", "timestamp": "2026-03-02T05:00:00Z",
               "favourites": j, "reblogs": 0, "hashtags": ["hot"]}
        rows.append((j % 4, offset, base + dt.timedelta(seconds=offset), json.dumps(msg).encode()))
        offset += 1
    return spark.createDataFrame(
        rows, "partition int, offset bigint, broker_ts timestamp, value binary").repartition(8)


def test_engagement_under_skew(spark):
    records = _records(spark)
    posts = parse_records(records)
    latest = ops.dedup_posts(posts, keep="last",
                             carry=("broker_ts", "offset", "partition", "favourites", "reblogs"))
    got = {r["user_id"]: (r["posts"], r["favourites"]) for r in latest.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("favourites").alias("favourites")).collect()}
    # brute force: freshest copy of each (user, time, content)
    best = {}
    for r in records.collect():
        m = json.loads(r["value"])
        key = (str(m["user_id"]), m["timestamp"], m["content"])
        if key not in best or (r["broker_ts"], r["offset"]) > best[key][0]:
            best[key] = ((r["broker_ts"], r["offset"]), m["favourites"])
    want = defaultdict(lambda: [0, 0])
    for (user, _, _), (_, fav) in best.items():
        want[user][0] += 1
        want[user][1] += fav
    assert got == {u: tuple(v) for u, v in want.items()}
    assert got["1"][0] == len([k for k in best if k[0] == "1"])
