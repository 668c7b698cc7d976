-- Handle rows with a non-empty handle, spaces removed.
SELECT id, entity_id, replace(twitter_handle_9, ' ', '') AS twitter_handle_9, facebook_10
FROM social_media
WHERE twitter_handle_9 IS NOT NULL AND rtrim(twitter_handle_9) <> ''
