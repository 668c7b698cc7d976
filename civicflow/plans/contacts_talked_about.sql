-- Contacts named in posts, by a comparison of every name with every post.
WITH named AS (
  SELECT id AS contact_id,
         trim(regexp_replace(coalesce(first_name || ' ' || last_name, display_name), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g')) AS name
  FROM contacts WHERE is_deleted = 0
),
latest AS (
  SELECT *, lower(trim(regexp_replace(text, '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g'))) AS body FROM posts
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
),
found AS (
  SELECT n.name AS phrase, p.* FROM (SELECT DISTINCT lower(name) AS name FROM named WHERE name <> '') n
  JOIN latest p ON CASE WHEN contains(p.body, n.name)
    THEN regexp_matches(p.body, '(^|[^\p{L}\p{Nd}_])' || regexp_escape(n.name) || '($|[^\p{L}\p{Nd}_])') ELSE false END
)
SELECT DISTINCT contact_id, name, c.* EXCLUDE (phrase)
FROM named JOIN (
  SELECT phrase, count(*) AS posts, count(DISTINCT lower(user_name)) AS authors,
         count(*) FILTER (regexp_matches(lower(text), '(^|[^\p{L}\p{Nd}_])(electric vehicles|electric vehicle|electric car|range anxiety|charge point|ev charging)($|[^\p{L}\p{Nd}_])')) AS matching,
         max(posted_at) AS last_named_at
  FROM found GROUP BY phrase
) c ON c.phrase = lower(name)
