-- Daily posts per watched phrase, each post from its latest landing, all authors.
WITH lp AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1),
ph AS (SELECT unnest(['electric vehicles', 'electric vehicle', 'electric car', 'range anxiety', 'charge point', 'EV charging']) AS phrase)
SELECT phrase, CAST(timezone('UTC', posted_at) AS DATE) AS day, CAST(count(DISTINCT post_id) AS BIGINT) AS posts
FROM lp JOIN ph ON regexp_matches(lower(lp.text), '(^|[^\p{L}\p{M}\p{Nd}\p{Pc}])' || lower(phrase) || '($|[^\p{L}\p{M}\p{Nd}\p{Pc}])')
GROUP BY 1, 2
