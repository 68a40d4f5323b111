"""The reports by name, for tests that walk over all of them."""

from __future__ import annotations

from feedlens.plans import (archive, commits, corpus, feed, links, live, search, sentiment,
                            statuses, topics)

ALIASES = {
    "avg_post_length_by_user": feed.avg_post_length,
}


def report(name: str):
    if name in ALIASES:
        return ALIASES[name]
    for module in (feed, live, corpus, statuses, archive, commits, sentiment, topics,
                   links, search):
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
