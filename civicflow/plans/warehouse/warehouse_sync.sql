-- Rows and distinct rows of each published table.
WITH handles AS (
  SELECT id, entity_id, replace(twitter_handle_9, ' ', '') AS twitter_handle_9, facebook_10
  FROM social_media WHERE twitter_handle_9 IS NOT NULL AND rtrim(twitter_handle_9) <> ''
),
raw AS (
  SELECT DISTINCT c.id, c.contact_type, c.contact_sub_type, c.display_name, s.twitter_handle_9
  FROM contacts c JOIN social_media s ON s.entity_id = c.id
  WHERE s.twitter_handle_9 IS NOT NULL AND rtrim(s.twitter_handle_9) <> ''
),
owners AS (
  SELECT id, contact_type, replace(contact_sub_type, ' ', '') AS t, display_name, replace(twitter_handle_9, ' ', '') AS h FROM raw
),
info AS (SELECT e.tag_id, t.name, t.description FROM entity_tags e JOIN tags t ON t.id = e.tag_id)
SELECT 'twitter_handles' AS table_name, (SELECT count(*) FROM handles) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM handles)) AS distinct_rows
UNION ALL SELECT 'contact_info_twitter', (SELECT count(*) FROM owners), (SELECT count(*) FROM (SELECT DISTINCT * FROM owners))
UNION ALL SELECT 'tag_info', (SELECT count(*) FROM info), (SELECT count(*) FROM (SELECT DISTINCT * FROM info))
