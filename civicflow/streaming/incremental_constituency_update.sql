-- Seen-contact state after all addresses: every contact with an eligible address.
SELECT DISTINCT contact_id FROM addresses
WHERE postal_code IS NOT NULL AND NOT starts_with(upper(postal_code), 'SW1')
