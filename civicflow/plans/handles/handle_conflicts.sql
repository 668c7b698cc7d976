-- Handles claimed by two or more contacts once normalised.
WITH p AS (
  SELECT DISTINCT lower(regexp_replace(regexp_replace(twitter_handle_9, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g'), '^@', '')) AS handle, entity_id
  FROM social_media
),
q AS (SELECT * FROM p WHERE handle IS NOT NULL AND handle <> ''),
c AS (SELECT handle, count(*) AS n FROM q GROUP BY handle HAVING count(*) >= 2)
SELECT q.handle, q.entity_id, CAST(c.n AS BIGINT) AS n_contacts FROM q JOIN c ON q.handle = c.handle
