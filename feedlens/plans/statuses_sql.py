"""DuckDB SQL stating what the timeline-status reports return, used to test them."""

_ISO = """
  strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
  || CASE WHEN epoch_us(created_at) % 1000000 <> 0
          THEN '.' || lpad(CAST(epoch_us(created_at) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
  || '+00:00'
"""

_POLLS = f"""
WITH polls AS (
  SELECT status_id, polled_at,
         arg_max_null(account.id, (favourites_count, reblogs_count, content)) AS account_id,
         arg_max_null(account.acct, (favourites_count, reblogs_count, content)) AS acct,
         arg_max_null(created_at, (favourites_count, reblogs_count, content)) AS created_at,
         arg_max_null(edited_at, (favourites_count, reblogs_count, content)) AS edited_at,
         arg_max_null(replies_count, (favourites_count, reblogs_count, content)) AS replies_count,
         arg_max_null(list_transform(tags, lambda t: t.name), (favourites_count, reblogs_count, content))
           AS tag_names,
         max((favourites_count, reblogs_count, content)) AS top
  FROM timeline_statuses GROUP BY status_id, polled_at),
flat AS (
  SELECT status_id, polled_at, account_id, acct, created_at, edited_at, replies_count,
         tag_names, top[1] AS favourites_count, top[2] AS reblogs_count, top[3] AS content
  FROM polls)
"""

PUBLISH_CHANGED_STATUSES = _POLLS + f""",
marked AS (
  SELECT *, lag((content, favourites_count, reblogs_count, tag_names))
              OVER (PARTITION BY status_id ORDER BY polled_at) AS prev
  FROM flat)
SELECT status_id, polled_at AT TIME ZONE 'UTC' AS polled_at, account_id AS user_id, content,
       {_ISO} AS timestamp, favourites_count AS favourites, reblogs_count AS reblogs,
       tag_names AS hashtags
FROM marked
WHERE prev IS NULL OR prev <> (content, favourites_count, reblogs_count, tag_names)
"""

LATEST_STATUS_STATE = _POLLS + """
SELECT status_id,
       arg_max_null(account_id, (polled_at, favourites_count, reblogs_count, content)) AS account_id,
       arg_max_null(acct, (polled_at, favourites_count, reblogs_count, content)) AS acct,
       arg_max_null(created_at, (polled_at, favourites_count, reblogs_count, content))
         AT TIME ZONE 'UTC' AS created_at,
       arg_max_null(edited_at, (polled_at, favourites_count, reblogs_count, content))
         AT TIME ZONE 'UTC' AS edited_at,
       arg_max_null(content, (polled_at, favourites_count, reblogs_count, content)) AS content,
       arg_max_null(favourites_count, (polled_at, favourites_count, reblogs_count, content))
         AS favourites_count,
       arg_max_null(reblogs_count, (polled_at, favourites_count, reblogs_count, content))
         AS reblogs_count,
       arg_max_null(replies_count, (polled_at, favourites_count, reblogs_count, content))
         AS replies_count,
       arg_max_null(tag_names, (polled_at, favourites_count, reblogs_count, content)) AS tag_names,
       min(polled_at) AT TIME ZONE 'UTC' AS first_polled_at,
       max(polled_at) AT TIME ZONE 'UTC' AS last_polled_at,
       count(*) AS polls
FROM flat GROUP BY status_id
"""

STATUS_ENGAGEMENT_GROWTH = """
WITH s AS (
  SELECT status_id, min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at,
         count(DISTINCT polled_at) AS polls FROM timeline_statuses GROUP BY status_id)
SELECT s.status_id, first_polled_at AT TIME ZONE 'UTC' AS first_polled_at,
       last_polled_at AT TIME ZONE 'UTC' AS last_polled_at,
       (SELECT max(favourites_count) FROM timeline_statuses t
         WHERE t.status_id = s.status_id AND t.polled_at = s.last_polled_at)
       - (SELECT min(favourites_count) FROM timeline_statuses t
           WHERE t.status_id = s.status_id AND t.polled_at = s.first_polled_at) AS fav_gain,
       (SELECT max(reblogs_count) FROM timeline_statuses t
         WHERE t.status_id = s.status_id AND t.polled_at = s.last_polled_at)
       - (SELECT min(reblogs_count) FROM timeline_statuses t
           WHERE t.status_id = s.status_id AND t.polled_at = s.first_polled_at) AS reblog_gain,
       (epoch_us(last_polled_at) - epoch_us(first_polled_at)) / 6e7 AS minutes_tracked
FROM s WHERE polls >= 2
"""

STATUS_EDIT_HISTORY = _POLLS + """,
versions AS (
  SELECT status_id, content, min(polled_at) AS first_polled_at,
         max(polled_at) AS last_polled_at, max(edited_at) AS edited_at
  FROM flat GROUP BY status_id, content),
counted AS (
  SELECT *, count(*) OVER (PARTITION BY status_id) AS versions FROM versions)
SELECT status_id,
       CAST(row_number() OVER (PARTITION BY status_id ORDER BY first_polled_at, content)
            AS INTEGER) AS version,
       content, first_polled_at AT TIME ZONE 'UTC' AS first_polled_at,
       last_polled_at AT TIME ZONE 'UTC' AS last_polled_at,
       edited_at AT TIME ZONE 'UTC' AS edited_at
FROM counted WHERE versions >= 2
"""

TIMELINE_DAILY_SUMMARY = """
WITH per_status AS (
  SELECT status_id, min(created_at) AS created_at, max(account.id) AS account_id,
         bool_or(coalesce(account.bot, false)) AS bot,
         bool_or(edited_at IS NOT NULL) AS edited, bool_or(sensitive) AS sensitive
  FROM timeline_statuses GROUP BY status_id)
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS statuses,
       count(DISTINCT account_id) AS accounts,
       count(*) FILTER (WHERE bot) AS bot_statuses,
       count(*) FILTER (WHERE edited) AS edited_statuses,
       count(*) FILTER (WHERE sensitive) AS sensitive_statuses
FROM per_status GROUP BY 1
"""

SQL = {
    "publish_changed_statuses": PUBLISH_CHANGED_STATUSES,
    "latest_status_state": LATEST_STATUS_STATE,
    "status_engagement_growth": STATUS_ENGAGEMENT_GROWTH,
    "status_edit_history": STATUS_EDIT_HISTORY,
    "timeline_daily_summary": TIMELINE_DAILY_SUMMARY,
}
