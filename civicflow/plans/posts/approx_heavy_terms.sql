-- Terms making up at least 0.1% of all word occurrences over distinct posts (exact counts).
WITH lp AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1),
tok AS (SELECT post_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{M}\p{Nd}\p{Pc}][\p{L}\p{M}\p{Nd}\p{Pc}'']*')) AS term FROM lp),
tf AS (SELECT term, count(*) AS n FROM tok WHERE NOT list_contains(['the', 'of', 'and', 'to', 'in', 'a', 'is', 'for', 'on', 'that', 'with', 'we', 'it', 'this', 'at', 'be', 'are', 'our', 'from', 'by', 'as', 'have', 'will', 'not', 'you', 'all', 'https', 't', 'co', 'amp'], term) GROUP BY term),
tot AS (SELECT sum(n) AS total FROM tf)
SELECT term, CAST(n AS BIGINT) AS n_est FROM tf, tot WHERE n * 1000 >= total
