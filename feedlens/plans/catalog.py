"""The reports by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedlens.plans import (archive, commits, corpus, feed, links, live, search, sentiment,
                            statuses, topics)

Report = Callable[[SparkSession, str], DataFrame]


def reports() -> dict[str, Report]:
    """Every report of a base folder, by name."""
    out: dict[str, Report] = {}
    for module in (feed, corpus, statuses, archive, commits, sentiment, topics, links, search):
        for name in getattr(module, "REPORTS", ()):
            out[name] = getattr(module, name)
    out.update({
        "avg_post_length_by_user": feed.avg_post_length,
        "live_hourly_keyword_counts": live.live_hourly_keyword_counts,
        "live_avg_post_length": live.live_avg_post_length,
        "live_snapshot_history": live.live_snapshot_history,
        "closed_hourly_counts": live.closed_hourly_counts,
        "archive_keyword_posts": live.archive_keyword_posts,
        "live_sentiment_scoring": live.live_sentiment_scoring,
        "full_stack_replay": live.full_stack_replay,
    })
    return out
