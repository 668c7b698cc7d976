-- Per author: landed rows, distinct rows, distinct posts.
WITH d AS (SELECT user_name, post_id, count(*) AS n FROM posts GROUP BY ALL HAVING true),
r AS (SELECT user_name, count(*) AS rows, count(DISTINCT post_id) AS distinct_posts FROM posts GROUP BY user_name),
dr AS (SELECT user_name, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM posts) GROUP BY user_name)
SELECT r.user_name, CAST(r.rows AS BIGINT) AS rows, CAST(dr.distinct_rows AS BIGINT) AS distinct_rows,
       CAST(r.distinct_posts AS BIGINT) AS distinct_posts
FROM r JOIN dr ON r.user_name = dr.user_name
