"""DuckDB SQL stating what the corpus reports return, used to test them.

``DATED`` applies the corpus date rule: delete each space followed by three
capitals, then read weekday, month, day, time and year.
"""

_PATTERN = (r"(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
            r"(\d{1,2}) (\d{2}):(\d{2}):(\d{2}) (\d{4})")

PARSED = rf"""
WITH cleaned AS (
  SELECT *, regexp_replace(date, ' [A-Z]{{3}}', '', 'g') AS d FROM sentiment_corpus),
parsed AS (
  SELECT * EXCLUDE (d),
    CASE WHEN regexp_full_match(d, '{_PATTERN}') THEN try(make_timestamp(
      CAST(regexp_extract(d, '{_PATTERN}', 7) AS BIGINT),
      (instr('JanFebMarAprMayJunJulAugSepOctNovDec', regexp_extract(d, '{_PATTERN}', 2)) + 2) // 3,
      CAST(regexp_extract(d, '{_PATTERN}', 3) AS BIGINT),
      CAST(regexp_extract(d, '{_PATTERN}', 4) AS BIGINT),
      CAST(regexp_extract(d, '{_PATTERN}', 5) AS BIGINT),
      CAST(regexp_extract(d, '{_PATTERN}', 6) AS DOUBLE))) END AS posted_at
  FROM cleaned)
"""

DATED = PARSED + """,
dated AS (SELECT * FROM parsed WHERE posted_at IS NOT NULL)
"""

_HASHTAG = r"#[\p{L}\p{N}_]+"

_TOKENS = r"""
  CASE WHEN text IS NULL THEN NULL
       WHEN lower(text) <> '' AND regexp_replace(lower(text), '[ \t\n\r\f\x0B]+$', '') = ''
         THEN CAST([] AS VARCHAR[])
       ELSE regexp_split_to_array(regexp_replace(lower(text), '[ \t\n\r\f\x0B]+$', ''),
                                  '[ \t\n\r\f\x0B]') END
"""

CORPUS_ROW_COUNT = "SELECT count(*) AS rows FROM sentiment_corpus"

SENTIMENT_DISTRIBUTION = """
SELECT target, CASE target WHEN 0 THEN 'Negative' WHEN 4 THEN 'Positive' END AS sentiment,
       count(*) AS count
FROM sentiment_corpus WHERE target IS NOT NULL GROUP BY target
"""

PARSE_CORPUS_DATES = PARSED + "SELECT ids, date, posted_at FROM parsed"

DAILY_POST_COUNTS = DATED + """
SELECT CAST(posted_at AS DATE) AS post_date, count(*) AS count FROM dated GROUP BY 1
"""

TOP_HASHTAGS = DATED + f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, hashtag) AS INTEGER) AS rank,
       hashtag, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(text, '{_HASHTAG}')) AS hashtag
      FROM dated WHERE text IS NOT NULL)
GROUP BY hashtag ORDER BY count DESC, hashtag LIMIT 10
"""

_TOP = DATED + """,
top AS (SELECT "user", count(*) AS count FROM dated WHERE "user" IS NOT NULL
        GROUP BY "user" ORDER BY count DESC, "user" LIMIT 10)
"""

TOP_USERS = _TOP + """
SELECT CAST(row_number() OVER (ORDER BY count DESC, "user") AS INTEGER) AS rank, "user", count
FROM top
"""

USER_HOUR_HEATMAP = _TOP + """
SELECT "user", CAST(hour(posted_at) AS INTEGER) AS hour, count(*) AS count
FROM dated WHERE "user" IN (SELECT "user" FROM top) GROUP BY 1, 2
"""

USER_HOUR_PIVOT = _TOP + "SELECT \"user\", " + ", ".join(
    f"count(*) FILTER (WHERE hour(posted_at) = {h}) AS h{h:02d}" for h in range(24)
) + """
FROM dated WHERE "user" IN (SELECT "user" FROM top) GROUP BY "user"
"""

DAILY_SENTIMENT_TREND = DATED + """
SELECT CAST(posted_at AS DATE) AS post_date,
       count(*) FILTER (WHERE target = 0) AS negative,
       count(*) FILTER (WHERE target = 4) AS positive,
       CASE WHEN count(*) FILTER (WHERE target IN (0, 4)) > 0
            THEN (count(*) FILTER (WHERE target = 4)) / (count(*) FILTER (WHERE target IN (0, 4)))
       END AS positive_share
FROM dated GROUP BY 1
"""

CORPUS_HASHTAG_SENTIMENT = f"""
SELECT hashtag, count(*) FILTER (WHERE target = 0) AS negative,
       count(*) FILTER (WHERE target = 4) AS positive, count(*) AS total
FROM (SELECT target, unnest(regexp_extract_all(text, '{_HASHTAG}')) AS hashtag
      FROM sentiment_corpus WHERE text IS NOT NULL)
GROUP BY hashtag
"""

TOKENIZE_CORPUS = f"SELECT ids, text, {_TOKENS} AS words FROM sentiment_corpus"

CORPUS_TERM_COUNTS = f"""
SELECT ids, text, term, count(*) AS tf
FROM (SELECT ids, text, unnest({_TOKENS}) AS term
      FROM (SELECT DISTINCT ids, text FROM sentiment_corpus WHERE text IS NOT NULL))
GROUP BY ids, text, term
"""

CORPUS_VOCABULARY = f"""
SELECT term, count(*) AS tf, count(DISTINCT rid) AS df
FROM (SELECT rid, unnest(words) AS term
      FROM (SELECT row_number() OVER () AS rid, {_TOKENS} AS words
            FROM sentiment_corpus WHERE text IS NOT NULL))
GROUP BY term
"""

VOCABULARY_TOPK = f"""
SELECT CAST(row_number() OVER (ORDER BY tf DESC, term) - 1 AS INTEGER) AS term_index, term, tf
FROM (SELECT term, count(*) AS tf
      FROM (SELECT unnest({_TOKENS}) AS term FROM sentiment_corpus WHERE text IS NOT NULL)
      GROUP BY term)
ORDER BY tf DESC, term LIMIT 262144
"""

CORPUS_DUPLICATE_REPORT = """
SELECT ids, count(*) AS rows,
       count(DISTINCT (target, ids, date, flag, "user", text)) AS distinct_rows,
       count(DISTINCT text) + max(CASE WHEN text IS NULL THEN 1 ELSE 0 END) AS distinct_texts
FROM sentiment_corpus GROUP BY ids HAVING count(*) >= 2
"""

SQL = {
    "corpus_row_count": CORPUS_ROW_COUNT,
    "sentiment_distribution": SENTIMENT_DISTRIBUTION,
    "parse_corpus_dates": PARSE_CORPUS_DATES,
    "daily_post_counts": DAILY_POST_COUNTS,
    "top_hashtags": TOP_HASHTAGS,
    "top_users": TOP_USERS,
    "user_hour_heatmap": USER_HOUR_HEATMAP,
    "user_hour_pivot": USER_HOUR_PIVOT,
    "daily_sentiment_trend": DAILY_SENTIMENT_TREND,
    "corpus_hashtag_sentiment": CORPUS_HASHTAG_SENTIMENT,
    "tokenize_corpus": TOKENIZE_CORPUS,
    "corpus_term_counts": CORPUS_TERM_COUNTS,
    "corpus_vocabulary": CORPUS_VOCABULARY,
    "vocabulary_topk": VOCABULARY_TOPK,
    "corpus_duplicate_report": CORPUS_DUPLICATE_REPORT,
}
