-- Lower-house members with their profile-page slugs.
SELECT id, first_name, last_name, first_name || '-' || last_name AS slug
FROM (SELECT * FROM contacts
  WHERE is_deleted = 0 AND lower(rtrim(contact_sub_type)) = 'member_of_uk_parliament' AND suffix_id = 9)
