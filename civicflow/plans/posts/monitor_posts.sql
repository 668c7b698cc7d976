-- Matching posts by tracked authors since 2022, newest 301 per author.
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
)
SELECT * FROM mon
