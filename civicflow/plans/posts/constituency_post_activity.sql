-- Watched-phrase posts by tracked authors per constituency.
WITH owners AS (
  SELECT DISTINCT lower(replace(twitter_handle_9, ' ', '')) AS author, entity_id FROM social_media
  WHERE twitter_handle_9 IS NOT NULL AND replace(twitter_handle_9, ' ', '') <> ''
),
lp AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1),
mp AS (
  SELECT post_id, lower(user_name) AS author FROM lp
  WHERE posted_at >= TIMESTAMPTZ '2022-01-01 00:00:00+00' AND regexp_matches(lower(text), '(^|[^\p{L}\p{M}\p{Nd}\p{Pc}])(electric vehicles|electric vehicle|electric car|range anxiety|charge point|ev charging)($|[^\p{L}\p{M}\p{Nd}\p{Pc}])')
),
places AS (SELECT DISTINCT contact_id_a AS entity_id, contact_id_b FROM relationships WHERE relationship_type_id = 16 AND is_active = 1),
att AS (SELECT mp.post_id, mp.author, pl.contact_id_b FROM mp JOIN owners o ON o.author = mp.author JOIN places pl ON pl.entity_id = o.entity_id),
c AS (SELECT contact_id_b, count(DISTINCT post_id) AS posts, count(DISTINCT author) AS authors FROM att GROUP BY contact_id_b)
SELECT c.contact_id_b, k.display_name AS name, CAST(c.posts AS BIGINT) AS posts, CAST(c.authors AS BIGINT) AS authors
FROM c LEFT JOIN contacts k ON k.id = c.contact_id_b
