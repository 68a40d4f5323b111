"""Record decoding and validation against a plain-Python decoder."""

from __future__ import annotations

import datetime as dt
import json

import duckdb
import pytest
from pyspark.sql import functions as F

from feedlens.operators.posts import parse_records
from feedlens.plans import feed
from plain_decoding import post_fields, validation_reason

FIELDS = ("user_id", "content", "ts_text", "event_ts", "favourites", "reblogs", "hashtags")


def _as_utc(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=dt.timezone.utc)
    return v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_record_decodes_like_plain_python(spark, sf001, folder):
    base = sf001.rsplit("/", 1)[0] + "/" + folder
    rows = duckdb.sql(
        f"SELECT \"partition\", \"offset\", value FROM '{base}/feed_messages.parquet'"
    ).fetchall()
    want = {(p, o): post_fields(v) for p, o, v in rows}
    want_reason = {(p, o): validation_reason(v) for p, o, v in rows}
    got = {(r["partition"], r["offset"]): r.asDict()
           for r in feed.parse_post_messages(spark, base).collect()}
    got_reason = {(r["partition"], r["offset"]): r["reason"]
                  for r in feed.with_validation(feed.feed_records(spark, base)).collect()}
    assert len(got) == len(want)
    bad = [(k, f) for k, e in want.items() for f in FIELDS
           if _as_utc(got[k][f]) != e[f]]
    assert not bad, bad[:5]
    assert got_reason == want_reason


def _records(spark, values):
    """Topic records from raw values (bytes or None), offsets 0..n-1."""
    rows = [(0, i, dt.datetime(2026, 3, 2, 12, 0, 0), v) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "partition int, offset bigint, broker_ts timestamp, value binary")


def _enc(obj) -> bytes:
    return json.dumps(obj).encode("utf-8")


# Made-up post messages for the test, one per edge case.
EDGE = [
    b"not json",
    b'{"user_id": 1091, "content": "x", "timestamp": "2026-03-02T10:30:00.123456+02:00",'
    b' "favourites": "x", "reblogs": 2, "hashtags": ["a"]}',
    _enc({"user_id": "1091", "content": "ai lower", "timestamp": "bad",
          "favourites": 1, "reblogs": 0, "hashtags": None}),
    b"\xef\xbb\xbf{}",
    b"[]",
    b"null",
    None,
    b'{"user_id": 5, "content": "OpenAI", "timestamp": "2026-03-02T10:30:00Z",'
    b' "favourites": 1, "reblogs": 0, "hashtags": [], "lang": "en"}',
    b'{"content": "caf\\u00e9 AI", "timestamp": "2026-03-02T10:30:00", "favourites": 1,'
    b' "reblogs": 1}',
    b'{"user_id": 1, "content": "x", "timestamp": "2026-03-02T10:30:00Z"',
    b'\xff\xfe{"user_id": 1}',
]


def test_edge_records(spark):
    rows = {r["offset"]: r for r in parse_records(_records(spark, EDGE)).collect()}
    assert all(rows[0][f] is None for f in FIELDS)
    assert rows[1]["user_id"] == "1091" and rows[1]["favourites"] is None
    assert rows[1]["reblogs"] == 2
    assert rows[1]["event_ts"] == dt.datetime(2026, 3, 2, 8, 30, 0, 123456)
    assert rows[2]["event_ts"] is None and rows[2]["hashtags"] is None
    for i in (3, 4, 5, 6, 9, 10):
        assert all(rows[i][f] is None for f in FIELDS), i
    assert rows[7]["hashtags"] == [] and rows[7]["user_id"] == "5"
    assert rows[8]["content"] == "café AI" and rows[8]["event_ts"] is None
    assert rows[8]["user_id"] is None


def test_edge_reasons(spark):
    checked = feed.with_validation(_records(spark, EDGE))
    reasons = {r["offset"]: r["reason"] for r in checked.collect()}
    assert reasons == {0: "not_json", 1: "bad_count", 2: "bad_timestamp", 3: "not_json",
                       4: "not_json", 5: "not_json", 6: "null_value", 7: "ok",
                       8: "bad_timestamp", 9: "not_json", 10: "not_utf8"}
    q = {r["offset"]: r for r in feed.quarantine_of(_records(spark, EDGE)).collect()}
    assert 7 not in q and q[10]["value_text"] is None and q[0]["value_text"] == "not json"


def test_keyword_is_case_sensitive_substring(spark):
    # Made-up contents for the test.
    contents = ["ai lower", "Ai", "MAIN street", "FAIR", "OpenAI", "#<span>AI</span>",
                "ＡＩ full width", None]
    values = [_enc({"user_id": 1, "content": c, "timestamp": "2026-03-02T10:30:00Z",
                    "favourites": 0, "reblogs": 0, "hashtags": []}) for c in contents]
    kept = {r["content"] for r in parse_records(_records(spark, values))
            .where(F.coalesce(F.col("content").contains("AI"), F.lit(False))).collect()}
    assert kept == {"MAIN street", "FAIR", "OpenAI", "#<span>AI</span>"}
