-- The 200 most frequent words of the monitored posts, weighted by the most frequent.
WITH tracked AS (
  SELECT DISTINCT lower(replace(twitter_handle_9, ' ', '')) AS author FROM social_media
  WHERE twitter_handle_9 IS NOT NULL AND rtrim(twitter_handle_9) <> ''
), lp AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1),
mon AS (
  SELECT posted_at AS datetime, post_id AS tweetID, replace(text, '&amp;', '&') AS text, user_name AS userName
  FROM lp
  WHERE lower(user_name) IN (SELECT author FROM tracked)
    AND posted_at >= TIMESTAMPTZ '2022-01-01 00:00:00+00'
    AND regexp_matches(lower(text), '(^|[^\p{L}\p{M}\p{Nd}\p{Pc}])(electric vehicles|electric vehicle|electric car|range anxiety|charge point|ev charging)($|[^\p{L}\p{M}\p{Nd}\p{Pc}])')
  QUALIFY row_number() OVER (PARTITION BY lower(user_name) ORDER BY posted_at DESC, post_id DESC) <= 301
),
src AS (SELECT tweetID AS post_id, text FROM mon), tok AS (
  SELECT post_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{M}\p{Nd}\p{Pc}][\p{L}\p{M}\p{Nd}\p{Pc}'']*')) AS term FROM src
),
tf AS (
  SELECT term, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT post_id) AS BIGINT) AS posts
  FROM tok WHERE NOT list_contains(['the', 'of', 'and', 'to', 'in', 'a', 'is', 'for', 'on', 'that', 'with', 'we', 'it', 'this', 'at', 'be', 'are', 'our', 'from', 'by', 'as', 'have', 'will', 'not', 'you', 'all', 'https', 't', 'co', 'amp'], term) GROUP BY term
),
top AS (SELECT term, n FROM tf ORDER BY n DESC, term ASC LIMIT 200)
SELECT term, n, n / max(n) OVER () AS weight FROM top
