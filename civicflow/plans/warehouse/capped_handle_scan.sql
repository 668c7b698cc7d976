-- The first 10000 warehouse handle rows by entity_id, then id.
SELECT entity_id, twitter_handle_9 FROM (
  SELECT id, entity_id, replace(twitter_handle_9, ' ', '') AS twitter_handle_9
  FROM social_media
  WHERE twitter_handle_9 IS NOT NULL AND rtrim(twitter_handle_9) <> ''
  ORDER BY entity_id, id
  LIMIT 10000
)
