"""Physical-plan properties the reports rely on to scale: the JSON is parsed
once, aggregations are partial before their shuffle, per-group top-k is cut
before its shuffle, scans read only the needed columns, and the term counts
need a single shuffle."""

from __future__ import annotations

from feedlens.plans import corpus, feed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _full(df) -> str:
    return df._jdf.queryExecution().toString()


def test_json_parsed_once_per_record(spark, sf001):
    for report in (feed.dedup_resent_posts, feed.keyword_filter_posts,
                   feed.user_engagement_summary, feed.hashtag_filter_posts,
                   feed.quarantine_bad_messages):
        plan = _plan(report(spark, sf001))
        assert plan.count("parseJson") == 1, report.__name__


def test_partial_aggregation_before_shuffle(spark, sf001):
    plan = _plan(feed.avg_post_length(spark, sf001))
    assert "partial_avg" in plan
    plan = _plan(feed.user_engagement_summary(spark, sf001))
    assert "partial_max" in plan and "partial_count" in plan


def test_daily_top_k_is_cut_before_its_shuffle(spark, sf001):
    plan = _plan(feed.trending_hashtags_daily(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_term_counts_need_one_shuffle(spark, sf001):
    plan = _plan(corpus.corpus_term_counts(spark, sf001))
    # (a round-robin exchange may spread a single-split test file first)
    assert plan.count("Exchange hashpartitioning") == 1


def test_scans_read_only_needed_columns(spark, sf001):
    full = _full(feed.hourly_keyword_counts(spark, sf001))
    assert "ReadSchema: struct<value:binary>" in full
    full = _full(corpus.top_users(spark, sf001))
    assert "ReadSchema: struct<date:string,user:string>" in full


def test_top_user_set_is_broadcast(spark, sf001):
    assert "BroadcastExchange" in _plan(corpus.user_hour_heatmap(spark, sf001))
    assert "BroadcastExchange" in _plan(feed.user_hour_heatmap_live(spark, sf001))


def test_bot_accounts_are_broadcast_to_the_records(spark, sf001):
    plan = _plan(feed.bot_share_daily(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert plan.count("SortMergeJoin") == 0
