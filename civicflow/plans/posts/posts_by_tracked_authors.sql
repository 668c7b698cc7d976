-- Every post of a tracked author once, from its latest landing.
WITH tracked AS (
  SELECT DISTINCT lower(replace(twitter_handle_9, ' ', '')) AS author FROM social_media
  WHERE twitter_handle_9 IS NOT NULL AND rtrim(twitter_handle_9) <> ''
), lp AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1)
SELECT post_id, posted_at, user_name, text, lang, fetched_at FROM lp
WHERE lower(user_name) IN (SELECT author FROM tracked)
