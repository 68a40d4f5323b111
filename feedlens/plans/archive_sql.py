"""DuckDB SQL stating what the archive and commit-log reports return."""

from feedlens.plans.feed_sql import POSTS

# Rows of one record that tie on written_at and epoch_id are ordered by their
# values, a present value above a missing one.
_LATEST = """
latest AS (
  SELECT src_partition, src_offset,
         arg_max_null(epoch_id, (written_at, epoch_id, user_id IS NOT NULL, user_id, content,
                        posted_at IS NOT NULL, posted_at, favourites IS NOT NULL, favourites,
                        reblogs IS NOT NULL, reblogs)) AS epoch_id,
         arg_max_null(user_id, (written_at, epoch_id, user_id IS NOT NULL, user_id, content,
                        posted_at IS NOT NULL, posted_at, favourites IS NOT NULL, favourites,
                        reblogs IS NOT NULL, reblogs)) AS user_id,
         arg_max_null(content, (written_at, epoch_id, user_id IS NOT NULL, user_id, content,
                        posted_at IS NOT NULL, posted_at, favourites IS NOT NULL, favourites,
                        reblogs IS NOT NULL, reblogs)) AS content,
         arg_max_null(posted_at, (written_at, epoch_id, user_id IS NOT NULL, user_id, content,
                        posted_at IS NOT NULL, posted_at, favourites IS NOT NULL, favourites,
                        reblogs IS NOT NULL, reblogs)) AT TIME ZONE 'UTC' AS posted_at,
         arg_max_null(favourites, (written_at, epoch_id, user_id IS NOT NULL, user_id, content,
                        posted_at IS NOT NULL, posted_at, favourites IS NOT NULL, favourites,
                        reblogs IS NOT NULL, reblogs)) AS favourites,
         arg_max_null(reblogs, (written_at, epoch_id, user_id IS NOT NULL, user_id, content,
                        posted_at IS NOT NULL, posted_at, favourites IS NOT NULL, favourites,
                        reblogs IS NOT NULL, reblogs)) AS reblogs,
         arg_max_null(hashtags, (written_at, epoch_id, user_id IS NOT NULL, user_id, content,
                        posted_at IS NOT NULL, posted_at, favourites IS NOT NULL, favourites,
                        reblogs IS NOT NULL, reblogs)) AS hashtags
  FROM archived_posts GROUP BY src_partition, src_offset)
"""

ARCHIVE_EXPORT_BY_DAY = "WITH " + _LATEST + """
SELECT src_partition, src_offset, epoch_id, user_id, content, posted_at, favourites, reblogs,
       hashtags, CAST(posted_at AS DATE) AS day
FROM latest
"""

ARCHIVE_MERGE_PRIOR = POSTS + "," + _LATEST + """
SELECT src_partition, src_offset, user_id, content, posted_at, favourites, reblogs, hashtags
FROM latest
UNION ALL
SELECT "partition", "offset", user_id, content, event_ts, favourites, reblogs, hashtags
FROM posts p
WHERE is_kw AND NOT EXISTS (SELECT 1 FROM archived_posts a
                            WHERE a.src_partition = p."partition" AND a.src_offset = p."offset")
"""

ARCHIVE_RESUME_AFTER_STOP = POSTS + """,
resume AS (
  SELECT t."partition",
         coalesce((SELECT max(end_offset) FROM stream_commits c
                   WHERE c.query_name = 'keyword_archive' AND c.status = 'committed'
                     AND c.src_partition = t."partition"), min(t."offset")) AS resume_offset
  FROM feed_messages t GROUP BY t."partition")
SELECT p."partition" AS src_partition, p."offset" AS src_offset, user_id, content,
       event_ts AS posted_at, favourites, reblogs, hashtags
FROM posts p JOIN resume r ON p."partition" = r."partition"
WHERE is_kw AND p."offset" >= r.resume_offset
  AND NOT EXISTS (SELECT 1 FROM archived_posts a
                  WHERE a.src_partition = p."partition" AND a.src_offset = p."offset")
"""

ARCHIVE_DUPLICATE_REPORT = """
SELECT src_partition, src_offset, count(*) AS copies,
       count(DISTINCT (src_offset, src_partition, epoch_id, user_id, content, posted_at,
                       favourites, reblogs, hashtags, written_at)) AS versions,
       list_sort(list_distinct(list(epoch_id))) AS epochs
FROM archived_posts GROUP BY src_partition, src_offset HAVING count(*) > 1
"""

_ENTRIES = """
entries AS (
  SELECT query_name, src_partition, epoch_id, start_offset, end_offset, status,
         count(*) AS logged
  FROM stream_commits GROUP BY ALL)
"""

STREAM_COMMIT_GAPS = "WITH " + _ENTRIES + """,
epochs AS (
  SELECT query_name, src_partition, epoch_id,
         count(DISTINCT (start_offset, end_offset)) AS ranges,
         min(start_offset) AS start, max(end_offset) AS "end"
  FROM entries GROUP BY ALL),
chained AS (
  SELECT *, lag("end") OVER (PARTITION BY query_name, src_partition ORDER BY epoch_id)
              AS expected
  FROM epochs)
SELECT query_name, src_partition, epoch_id, 'replayed' AS kind,
       CAST(NULL AS BIGINT) AS expected_offset, CAST(NULL AS BIGINT) AS actual_offset
FROM entries WHERE logged > 1
UNION ALL
SELECT query_name, src_partition, epoch_id, 'conflict', NULL, NULL FROM epochs WHERE ranges > 1
UNION ALL
SELECT query_name, src_partition, epoch_id,
       CASE WHEN start > expected THEN 'gap' ELSE 'overlap' END, expected, start
FROM chained WHERE expected IS NOT NULL AND start <> expected
"""

RESTART_PLAN = "WITH " + _ENTRIES + """,
plan AS (
  SELECT query_name, src_partition,
         coalesce(max(end_offset) FILTER (WHERE status = 'committed'), min(start_offset))
           AS resume_offset,
         coalesce(max(epoch_id) FILTER (WHERE status = 'committed') + 1, min(epoch_id))
           AS next_epoch
  FROM entries GROUP BY ALL)
SELECT p.query_name, p.src_partition, p.resume_offset, p.next_epoch,
       (SELECT min(start_offset) FROM entries e WHERE e.query_name = p.query_name
          AND e.src_partition = p.src_partition AND e.epoch_id = p.next_epoch
          AND e.status = 'started') AS replay_start,
       (SELECT max(end_offset) FROM entries e WHERE e.query_name = p.query_name
          AND e.src_partition = p.src_partition AND e.epoch_id = p.next_epoch
          AND e.status = 'started') AS replay_end
FROM plan p
"""

CONSUMER_LAG_BY_PARTITION = """
WITH topic AS (
  SELECT "partition", max("offset") + 1 AS latest_offset, count(*) AS records,
         max(broker_ts) AS newest
  FROM feed_messages GROUP BY "partition"),
queries AS (SELECT DISTINCT query_name FROM stream_commits),
committed AS (
  SELECT query_name, src_partition, max(end_offset) AS committed_offset
  FROM stream_commits WHERE status = 'committed' GROUP BY ALL)
SELECT q.query_name, t."partition", t.latest_offset, c.committed_offset,
       coalesce(t.latest_offset - c.committed_offset, t.records) AS lag_records,
       (epoch_us(t.newest) - epoch_us(f.broker_ts)) / 1e6 AS lag_seconds
FROM topic t CROSS JOIN queries q
LEFT JOIN committed c ON c.query_name = q.query_name AND c.src_partition = t."partition"
LEFT JOIN feed_messages f ON f."partition" = t."partition"
                         AND f."offset" = c.committed_offset - 1
"""

ARCHIVE_COMPLETENESS_AUDIT = POSTS + """,
epochs AS (
  SELECT src_partition, epoch_id, bool_or(status = 'committed') AS committed
  FROM stream_commits WHERE query_name = 'keyword_archive' GROUP BY ALL),
ranges AS (
  SELECT DISTINCT src_partition, epoch_id, start_offset, end_offset
  FROM stream_commits WHERE query_name = 'keyword_archive'),
topic AS (SELECT DISTINCT "partition" AS src_partition, "offset" AS src_offset, is_kw FROM posts),
held AS (SELECT DISTINCT src_partition, src_offset FROM archived_posts),
read AS (
  SELECT DISTINCT r.src_partition, r.epoch_id, t.src_offset, h.src_offset IS NULL AS lost
  FROM ranges r JOIN topic t ON t.src_partition = r.src_partition AND t.is_kw
       AND t.src_offset >= r.start_offset AND t.src_offset < r.end_offset
  LEFT JOIN held h ON h.src_partition = t.src_partition AND h.src_offset = t.src_offset),
stored AS (
  SELECT a.src_partition, a.epoch_id, a.src_offset, count(*) AS copies,
         any_value(t.is_kw) AS is_kw,
         EXISTS (SELECT 1 FROM ranges r WHERE r.src_partition = a.src_partition
                 AND r.epoch_id = a.epoch_id AND a.src_offset >= r.start_offset
                 AND a.src_offset < r.end_offset) AS inside
  FROM archived_posts a LEFT JOIN topic t USING (src_partition, src_offset)
  GROUP BY a.src_partition, a.epoch_id, a.src_offset)
SELECT e.src_partition, e.epoch_id, e.committed,
       (SELECT count(*) FROM read r WHERE r.src_partition = e.src_partition
        AND r.epoch_id = e.epoch_id) AS expected,
       (SELECT count(*) FROM read r WHERE r.src_partition = e.src_partition
        AND r.epoch_id = e.epoch_id AND r.lost) AS missing,
       count(s.src_offset) AS stored,
       coalesce(sum(s.copies), 0)::BIGINT - count(s.src_offset) AS repeated,
       count(*) FILTER (WHERE s.src_offset IS NOT NULL
                        AND (NOT s.inside OR NOT coalesce(s.is_kw, true))) AS stray
FROM epochs e LEFT JOIN stored s USING (src_partition, epoch_id)
GROUP BY e.src_partition, e.epoch_id, e.committed
"""

CONSUMER_LAG_BY_TIME = POSTS + """,
reached AS (
  SELECT c.query_name, max(p.event_ts) - INTERVAL 1 HOUR AS watermark
  FROM stream_commits c JOIN posts p ON p."partition" = c.src_partition AND p.is_kw
       AND p."offset" >= c.start_offset AND p."offset" < c.end_offset
  WHERE c.status = 'committed' GROUP BY ALL),
newest AS (SELECT max(event_ts) AS t FROM posts),
hours AS (SELECT DISTINCT date_trunc('hour', event_ts) + INTERVAL 1 HOUR AS window_end
          FROM posts WHERE is_kw AND event_ts IS NOT NULL)
SELECT q.query_name, r.watermark, n.t AS newest_event_time,
       (epoch_us(n.t) - epoch_us(r.watermark)) / 1e6 AS lag_seconds,
       (SELECT count(*) FROM hours h WHERE h.window_end <= n.t - INTERVAL 1 HOUR
        AND coalesce(h.window_end > r.watermark, true)) AS stalled_windows
FROM (SELECT DISTINCT query_name FROM stream_commits) q
LEFT JOIN reached r USING (query_name) CROSS JOIN newest n
"""

SQL = {
    "archive_export_by_day": ARCHIVE_EXPORT_BY_DAY,
    "archive_merge_prior": ARCHIVE_MERGE_PRIOR,
    "archive_resume_after_stop": ARCHIVE_RESUME_AFTER_STOP,
    "archive_duplicate_report": ARCHIVE_DUPLICATE_REPORT,
    "stream_commit_gaps": STREAM_COMMIT_GAPS,
    "restart_plan": RESTART_PLAN,
    "consumer_lag_by_partition": CONSUMER_LAG_BY_PARTITION,
    "archive_completeness_audit": ARCHIVE_COMPLETENESS_AUDIT,
    "consumer_lag_by_time": CONSUMER_LAG_BY_TIME,
}
