-- Contacts with a handle; distinct first, then spaces removed.
WITH d AS (
  SELECT DISTINCT c.id, c.contact_type, c.contact_sub_type, c.display_name, s.twitter_handle_9
  FROM contacts c JOIN social_media s ON s.entity_id = c.id
  WHERE s.twitter_handle_9 IS NOT NULL AND rtrim(s.twitter_handle_9) <> ''
)
SELECT id, contact_type, replace(contact_sub_type, ' ', '') AS contact_sub_type, display_name,
       replace(twitter_handle_9, ' ', '') AS twitter_handle_9
FROM d
