"""DuckDB SQL stating what the topic reports return, used to test them.

The tables are views under their own names. ``POSTS`` decodes the records
with DuckDB's JSON functions (a second, independent implementation of the
decoding rules); timestamps come out as UTC wall time.
"""

POSTS = r"""
WITH raw AS (
  SELECT "partition", "offset", broker_ts, value,
         CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS txt
  FROM feed_messages),
docs AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt)
                  AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS doc
  FROM raw),
fields AS (
  SELECT "partition", "offset", broker_ts,
    CASE WHEN json_type(doc, '$.user_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
         THEN json_extract_string(doc, '$.user_id') END AS user_id,
    CASE WHEN json_type(doc, '$.content') = 'VARCHAR'
         THEN json_extract_string(doc, '$.content') END AS content,
    CASE WHEN json_type(doc, '$.timestamp') = 'VARCHAR'
         THEN json_extract_string(doc, '$.timestamp') END AS ts_text,
    CASE WHEN json_type(doc, '$.favourites') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(json_extract(doc, '$.favourites') AS BIGINT) END AS favourites,
    CASE WHEN json_type(doc, '$.reblogs') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(json_extract(doc, '$.reblogs') AS BIGINT) END AS reblogs,
    CASE WHEN json_type(doc, '$.hashtags') = 'ARRAY'
          AND coalesce(list_bool_and(list_transform(json_extract(doc, '$.hashtags[*]'),
                                                    lambda x: json_type(x) IN ('VARCHAR', 'NULL'))), true)
         THEN json_extract_string(doc, '$.hashtags[*]') END AS hashtags
  FROM docs),
posts AS (
  SELECT *,
    CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
         THEN try_cast(ts_text AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS event_ts,
    broker_ts AT TIME ZONE 'UTC' AS broker_utc,
    coalesce(contains(content, 'AI'), false) AS is_kw
  FROM fields)
"""

PARSE_POST_MESSAGES = POSTS + """
SELECT "partition", "offset", broker_utc AS broker_ts, user_id, content, ts_text, event_ts,
       favourites, reblogs, hashtags
FROM posts
"""

KEYWORD_FILTER_POSTS = POSTS + """
SELECT "partition", "offset", user_id, content, event_ts, favourites, reblogs, hashtags
FROM posts WHERE is_kw
"""

HASHTAG_FILTER_POSTS = POSTS + """
SELECT "partition", "offset", user_id, content, event_ts, hashtags
FROM posts
WHERE coalesce(list_bool_or(list_transform(hashtags, lambda t: lower(t) = lower('DataScience'))), false)
"""

DEDUP_RESENT_POSTS = POSTS + """
SELECT user_id, event_ts AS posted_at, content,
       arg_min_null("partition", (broker_utc, "partition", "offset")) AS src_partition,
       arg_min_null("offset", (broker_utc, "partition", "offset")) AS src_offset,
       min(broker_utc) AS broker_ts,
       arg_min_null(favourites, (broker_utc, "partition", "offset")) AS favourites,
       arg_min_null(reblogs, (broker_utc, "partition", "offset")) AS reblogs,
       arg_min_null(hashtags, (broker_utc, "partition", "offset")) AS hashtags
FROM posts
WHERE user_id IS NOT NULL AND event_ts IS NOT NULL AND content IS NOT NULL
GROUP BY user_id, event_ts, content
"""

HOURLY_KEYWORD_COUNTS = POSTS + """
SELECT date_trunc('hour', event_ts) AS window_start,
       date_trunc('hour', event_ts) + INTERVAL 1 HOUR AS window_end,
       count(*) AS count
FROM posts WHERE is_kw AND event_ts IS NOT NULL
GROUP BY 1, 2
"""

AVG_POST_LENGTH = POSTS + """
SELECT user_id, avg(length(content)) AS avg_post_length
FROM posts WHERE is_kw AND user_id IS NOT NULL
GROUP BY user_id
"""

CLOSED_HOURLY_COUNTS = POSTS + """
SELECT date_trunc('hour', event_ts) AS window_start,
       date_trunc('hour', event_ts) + INTERVAL 1 HOUR AS window_end,
       count(*) AS count
FROM posts WHERE is_kw AND event_ts IS NOT NULL
GROUP BY 1, 2
HAVING date_trunc('hour', event_ts) + INTERVAL 1 HOUR
       <= (SELECT max(event_ts) FROM posts WHERE is_kw) - INTERVAL 1 HOUR
"""

HOURLY_COUNTS_DEDUPLICATED = POSTS + """
SELECT date_trunc('hour', event_ts) AS window_start,
       date_trunc('hour', event_ts) + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT (user_id, event_ts, content)) AS posts
FROM posts
WHERE is_kw AND user_id IS NOT NULL AND event_ts IS NOT NULL AND content IS NOT NULL
GROUP BY 1, 2
"""

LATE_ARRIVAL_STATS = POSTS + """
SELECT date_trunc('hour', event_ts) AS window_start,
       count(*) AS records,
       count(*) FILTER (WHERE broker_utc > date_trunc('hour', event_ts) + INTERVAL 2 HOUR)
         AS late_records,
       max((epoch_us(broker_utc) - epoch_us(event_ts)) / 1e6) AS max_delay_seconds
FROM posts WHERE event_ts IS NOT NULL
GROUP BY 1
"""

KEYWORD_SHARE_HOURLY = POSTS + """
SELECT date_trunc('hour', event_ts) AS window_start, count(*) AS records,
       count(*) FILTER (WHERE is_kw) AS keyword_records,
       (count(*) FILTER (WHERE is_kw)) / count(*) AS keyword_share
FROM posts WHERE event_ts IS NOT NULL
GROUP BY 1
"""

KEYWORD_SHARE_ALERTS = POSTS + """,
hourly AS (
  SELECT date_trunc('hour', event_ts) AS window_start, count(*) AS records,
         (count(*) FILTER (WHERE is_kw)) / count(*) AS keyword_share,
         epoch(date_trunc('hour', event_ts)) // 3600 AS h
  FROM posts WHERE event_ts IS NOT NULL GROUP BY 1),
stats AS (
  SELECT *,
    avg(keyword_share) OVER (ORDER BY h RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING)
      AS trailing_mean,
    stddev_samp(keyword_share) OVER (ORDER BY h RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING)
      AS trailing_std
  FROM hourly)
SELECT window_start, records, keyword_share, trailing_mean, trailing_std,
       CASE WHEN trailing_std > 0 THEN (keyword_share - trailing_mean) / trailing_std END
         AS z_score,
       coalesce(CASE WHEN trailing_std > 0
                     THEN (keyword_share - trailing_mean) / trailing_std > 3.0 END, false)
         AS alert
FROM stats
"""

DAILY_FEED_ACTIVITY = POSTS + """
SELECT CAST(event_ts AS DATE) AS day, count(*) AS records,
       count(*) FILTER (WHERE is_kw) AS keyword_records,
       count(DISTINCT user_id) AS active_users
FROM posts WHERE event_ts IS NOT NULL
GROUP BY 1
"""

BOT_SHARE_DAILY = POSTS + """,
bots AS (SELECT DISTINCT account.id AS user_id FROM timeline_statuses WHERE account.bot)
SELECT CAST(event_ts AS DATE) AS day, count(*) AS records,
       count(b.user_id) AS bot_records, count(b.user_id) / count(*) AS bot_share
FROM posts p LEFT JOIN bots b ON p.user_id = b.user_id
WHERE event_ts IS NOT NULL
GROUP BY 1
"""

_REASON = r"""
WITH raw AS (
  SELECT "partition", "offset", broker_ts, value,
         CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS txt
  FROM feed_messages),
docs AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt)
                  AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS doc
  FROM raw),
checked AS (
  SELECT "partition", "offset", broker_ts, txt,
    CASE
      WHEN value IS NULL THEN 'null_value'
      WHEN txt IS NULL THEN 'not_utf8'
      WHEN doc IS NULL THEN 'not_json'
      WHEN coalesce(json_type(doc, '$.content'), '') <> 'VARCHAR' THEN 'missing_content'
      WHEN coalesce(json_type(doc, '$.timestamp'), '') <> 'VARCHAR'
        OR NOT regexp_full_match(json_extract_string(doc, '$.timestamp'),
               '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
        OR try_cast(json_extract_string(doc, '$.timestamp') AS TIMESTAMPTZ) IS NULL
        THEN 'bad_timestamp'
      WHEN coalesce(json_type(doc, '$.user_id'), '')
           NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN 'bad_user'
      WHEN coalesce(json_type(doc, '$.favourites'), '') NOT IN ('BIGINT', 'UBIGINT')
        OR coalesce(json_type(doc, '$.reblogs'), '') NOT IN ('BIGINT', 'UBIGINT')
        THEN 'bad_count'
      ELSE 'ok' END AS reason
  FROM docs)
"""

QUARANTINE_BAD_MESSAGES = _REASON + """
SELECT "partition", "offset", reason, txt AS value_text
FROM checked WHERE reason <> 'ok'
"""

MESSAGE_VALIDATION_REPORT = _REASON + """
SELECT CAST(broker_ts AT TIME ZONE 'UTC' AS DATE) AS day, reason, count(*) AS records
FROM checked GROUP BY 1, 2
"""

_LATEST_COPIES = """,
latest AS (
  SELECT user_id, event_ts, content,
         arg_max_null(favourites, (broker_utc, "offset", "partition")) AS favourites,
         arg_max_null(reblogs, (broker_utc, "offset", "partition")) AS reblogs
  FROM posts
  WHERE user_id IS NOT NULL AND event_ts IS NOT NULL AND content IS NOT NULL
  GROUP BY user_id, event_ts, content)
"""

USER_ENGAGEMENT_SUMMARY = POSTS + _LATEST_COPIES + """
SELECT user_id, count(*) AS posts,
       count(*) FILTER (WHERE contains(content, 'AI')) AS keyword_posts,
       CAST(coalesce(sum(favourites), 0) AS BIGINT) AS favourites,
       CAST(coalesce(sum(reblogs), 0) AS BIGINT) AS reblogs,
       avg(length(content)) AS avg_length
FROM latest GROUP BY user_id
"""

TOP_POSTS_BY_ENGAGEMENT = POSTS + _LATEST_COPIES + """
SELECT CAST(row_number() OVER (ORDER BY engagement DESC, user_id, event_ts, content) AS INTEGER)
         AS rank,
       user_id, event_ts AS posted_at, content, favourites, reblogs, engagement
FROM (SELECT *, coalesce(favourites, 0) + coalesce(reblogs, 0) AS engagement
      FROM latest WHERE contains(content, 'AI'))
ORDER BY engagement DESC, user_id, event_ts, content
LIMIT 10
"""

USER_HOUR_HEATMAP_LIVE = POSTS + """,
kw AS (SELECT user_id, CAST(hour(event_ts) AS INTEGER) AS hour
       FROM posts WHERE is_kw AND event_ts IS NOT NULL AND user_id IS NOT NULL),
top AS (SELECT user_id FROM kw GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 10)
SELECT user_id, hour, count(*) AS count
FROM kw WHERE user_id IN (SELECT user_id FROM top)
GROUP BY user_id, hour
"""

_TAGS = """,
tagged AS (
  SELECT "partition", "offset", event_ts,
         unnest(list_distinct(list_transform(list_filter(hashtags, lambda t: t IS NOT NULL),
                                             lambda t: lower(t)))) AS tag
  FROM posts WHERE hashtags IS NOT NULL)
"""

HASHTAG_HOURLY_TRENDS = POSTS + _TAGS + """
SELECT date_trunc('hour', event_ts) AS window_start, tag, count(*) AS posts
FROM tagged WHERE event_ts IS NOT NULL
GROUP BY 1, 2
"""

TRENDING_HASHTAGS_DAILY = POSTS + _TAGS + """,
daily AS (SELECT CAST(event_ts AS DATE) AS day, tag, count(*) AS posts
          FROM tagged WHERE event_ts IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY posts DESC, tag)
                            AS INTEGER) AS rank, tag, posts FROM daily)
SELECT day, rank, tag, posts FROM ranked WHERE rank <= 5
"""

HASHTAG_COOCCURRENCE = POSTS + _TAGS + """
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts
FROM tagged a JOIN tagged b
  ON a."partition" = b."partition" AND a."offset" = b."offset" AND a.tag < b.tag
GROUP BY 1, 2
"""

HASHTAG_COMMUNITIES = "WITH RECURSIVE" + POSTS.replace("WITH raw AS", " raw AS", 1) + _TAGS + """,
pairs AS (
  SELECT a.tag AS x, b.tag AS y
  FROM tagged a JOIN tagged b
    ON a."partition" = b."partition" AND a."offset" = b."offset" AND a.tag < b.tag
  GROUP BY 1, 2 HAVING count(*) >= 5),
edges AS (SELECT x, y FROM pairs UNION SELECT y, x FROM pairs),
reach(v, r) AS (
  SELECT tag, tag FROM (SELECT DISTINCT tag FROM tagged)
  UNION
  SELECT reach.v, edges.y FROM reach JOIN edges ON reach.r = edges.x),
labels AS (SELECT v AS tag, min(r) AS community FROM reach GROUP BY v)
SELECT tag, community, count(*) OVER (PARTITION BY community) AS size FROM labels
"""

ARCHIVE_KEYWORD_POSTS = POSTS + """
SELECT "partition" AS src_partition, "offset" AS src_offset, user_id, content,
       event_ts AS posted_at, favourites, reblogs, hashtags
FROM posts WHERE is_kw
"""

SQL = {
    "parse_post_messages": PARSE_POST_MESSAGES,
    "keyword_filter_posts": KEYWORD_FILTER_POSTS,
    "hashtag_filter_posts": HASHTAG_FILTER_POSTS,
    "dedup_resent_posts": DEDUP_RESENT_POSTS,
    "hourly_keyword_counts": HOURLY_KEYWORD_COUNTS,
    "live_hourly_keyword_counts": HOURLY_KEYWORD_COUNTS,
    "avg_post_length_by_user": AVG_POST_LENGTH,
    "live_avg_post_length": AVG_POST_LENGTH,
    "closed_hourly_counts": CLOSED_HOURLY_COUNTS,
    "hourly_counts_deduplicated": HOURLY_COUNTS_DEDUPLICATED,
    "late_arrival_stats": LATE_ARRIVAL_STATS,
    "keyword_share_hourly": KEYWORD_SHARE_HOURLY,
    "keyword_share_alerts": KEYWORD_SHARE_ALERTS,
    "daily_feed_activity": DAILY_FEED_ACTIVITY,
    "bot_share_daily": BOT_SHARE_DAILY,
    "quarantine_bad_messages": QUARANTINE_BAD_MESSAGES,
    "message_validation_report": MESSAGE_VALIDATION_REPORT,
    "user_engagement_summary": USER_ENGAGEMENT_SUMMARY,
    "top_posts_by_engagement": TOP_POSTS_BY_ENGAGEMENT,
    "user_hour_heatmap_live": USER_HOUR_HEATMAP_LIVE,
    "hashtag_hourly_trends": HASHTAG_HOURLY_TRENDS,
    "trending_hashtags_daily": TRENDING_HASHTAGS_DAILY,
    "hashtag_cooccurrence": HASHTAG_COOCCURRENCE,
    "hashtag_communities": HASHTAG_COMMUNITIES,
    "archive_keyword_posts": ARCHIVE_KEYWORD_POSTS,
}
