-- Posts in which an author mentions a tracked handle.
WITH tracked AS (
  SELECT DISTINCT lower(replace(twitter_handle_9, ' ', '')) AS author FROM social_media
  WHERE twitter_handle_9 IS NOT NULL AND rtrim(twitter_handle_9) <> ''
), lp AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1),
m AS (
  SELECT lower(user_name) AS author, post_id,
         unnest(list_distinct(list_transform(regexp_extract_all(text, '(^|[^\p{L}\p{Nd}_])@([A-Za-z0-9_]+)', 2), lambda x: lower(x)))) AS mentioned
  FROM lp
)
SELECT author, mentioned, CAST(count(DISTINCT post_id) AS BIGINT) AS posts FROM m
WHERE mentioned IN (SELECT author FROM tracked)
GROUP BY author, mentioned
