-- Word frequencies over every distinct post.
WITH lp AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1), tok AS (
  SELECT post_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{M}\p{Nd}\p{Pc}][\p{L}\p{M}\p{Nd}\p{Pc}'']*')) AS term FROM lp
),
tf AS (
  SELECT term, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT post_id) AS BIGINT) AS posts
  FROM tok WHERE NOT list_contains(['the', 'of', 'and', 'to', 'in', 'a', 'is', 'for', 'on', 'that', 'with', 'we', 'it', 'this', 'at', 'be', 'are', 'our', 'from', 'by', 'as', 'have', 'will', 'not', 'you', 'all', 'https', 't', 'co', 'amp'], term) GROUP BY term
)
SELECT term, n, posts FROM tf
