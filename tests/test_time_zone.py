"""Results do not depend on the session time zone: UTC buckets, wall-clock
corpus dates and ISO texts are computed without it."""

from __future__ import annotations

import pytest

from feedlens.plans.oracle_sql import oracle_sql
from oracle import compare
from registry import report

ZONED = ["hourly_keyword_counts", "daily_feed_activity", "message_validation_report",
         "late_arrival_stats", "publish_changed_statuses", "parse_corpus_dates",
         "daily_post_counts", "user_hour_heatmap_live", "timeline_daily_summary",
         "archive_export_by_day"]


@pytest.mark.parametrize("name", ZONED)
def test_same_result_in_another_session_zone(spark, sf001, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        problems = compare(report(name)(spark, sf001), sf001, oracle_sql()[name])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert not problems, "\n".join(problems)
