-- Monthly activity of tracked authors.
WITH tracked AS (
  SELECT DISTINCT lower(replace(twitter_handle_9, ' ', '')) AS author FROM social_media
  WHERE twitter_handle_9 IS NOT NULL AND rtrim(twitter_handle_9) <> ''
),
lp AS (
  SELECT *, min(fetched_at) OVER (PARTITION BY post_id) AS first_fetched FROM posts
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
)
SELECT lower(user_name) AS author,
       CAST(date_trunc('month', CAST(timezone('UTC', posted_at) AS DATE)) AS DATE) AS month,
       CAST(count(DISTINCT post_id) AS BIGINT) AS posts,
       CAST(count(DISTINCT post_id) FILTER (WHERE regexp_matches(lower(text), '(^|[^\p{L}\p{M}\p{Nd}\p{Pc}])(electric vehicles|electric vehicle|electric car|range anxiety|charge point|ev charging)($|[^\p{L}\p{M}\p{Nd}\p{Pc}])')) AS BIGINT) AS matching,
       CAST(max(floor((epoch_us(first_fetched) - epoch_us(posted_at)) / 3600000000)) AS BIGINT) AS max_delay_hours
FROM lp WHERE lower(user_name) IN (SELECT author FROM tracked)
GROUP BY 1, 2
