"""Plain-Python versions of the post decoding rules, used as test oracles.

They decode one record at a time with the standard library and are only meant
for small test tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$")


def decode_object(value: bytes | None):
    if value is None:
        return None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def event_instant(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    body = text[:-1] + "+00:00" if text.endswith("Z") else text
    m = re.match(r"^(.*T\d{2}:\d{2}:\d{2})(\.\d+)?([+-]\d{2}:\d{2})$", body)
    frac = (m.group(2) or ".0")[1:7].ljust(6, "0")
    try:
        return dt.datetime.fromisoformat(f"{m.group(1)}.{frac}{m.group(3)}").astimezone(
            dt.timezone.utc)
    except ValueError:
        return None


def is_int(x):
    return isinstance(x, int) and not isinstance(x, bool)


def post_fields(value):
    o = decode_object(value)
    if o is None:
        return dict(user_id=None, content=None, ts_text=None, event_ts=None,
                    favourites=None, reblogs=None, hashtags=None)
    uid = o.get("user_id")
    if isinstance(uid, bool) or not isinstance(uid, (int, float, str)):
        uid = None
    elif not isinstance(uid, str):
        uid = str(uid)
    ts = o.get("timestamp") if isinstance(o.get("timestamp"), str) else None
    tags = o.get("hashtags")
    if not (isinstance(tags, list) and all(t is None or isinstance(t, str) for t in tags)):
        tags = None

    def count(name):
        x = o.get(name)
        return x if is_int(x) and -2**63 <= x < 2**63 else None

    return dict(
        user_id=uid,
        content=o.get("content") if isinstance(o.get("content"), str) else None,
        ts_text=ts, event_ts=event_instant(ts),
        favourites=count("favourites"), reblogs=count("reblogs"), hashtags=tags)


def validation_reason(value):
    if value is None:
        return "null_value"
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8"
    try:
        o = json.loads(text)
    except ValueError:
        return "not_json"
    if not isinstance(o, dict):
        return "not_json"
    if not isinstance(o.get("content"), str):
        return "missing_content"
    if event_instant(o.get("timestamp")) is None:
        return "bad_timestamp"
    uid = o.get("user_id")
    if isinstance(uid, bool) or not isinstance(uid, (int, float, str)):
        return "bad_user"
    if not (is_int(o.get("favourites")) and is_int(o.get("reblogs"))):
        return "bad_count"
    return "ok"
