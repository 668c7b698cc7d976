-- Per tracked author and phrase: matching posts since 2022, no cap.
WITH tracked AS (
  SELECT DISTINCT lower(replace(twitter_handle_9, ' ', '')) AS author FROM social_media
  WHERE twitter_handle_9 IS NOT NULL AND rtrim(twitter_handle_9) <> ''
), lp AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1),
t AS (
  SELECT lower(user_name) AS author, post_id, posted_at, lower(text) AS lt FROM lp
  WHERE lower(user_name) IN (SELECT author FROM tracked) AND posted_at >= TIMESTAMPTZ '2022-01-01 00:00:00+00'
),
ph AS (SELECT unnest(['electric vehicles', 'electric vehicle', 'electric car', 'range anxiety', 'charge point', 'EV charging']) AS phrase)
SELECT author, phrase, CAST(count(DISTINCT post_id) AS BIGINT) AS posts, min(posted_at) AS first_at, max(posted_at) AS last_at
FROM t JOIN ph ON regexp_matches(t.lt, '(^|[^\p{L}\p{M}\p{Nd}\p{Pc}])' || lower(phrase) || '($|[^\p{L}\p{M}\p{Nd}\p{Pc}])')
GROUP BY author, phrase
