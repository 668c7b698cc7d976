-- Tag assignments with the tag's name and description.
SELECT e.tag_id, t.name, t.description FROM entity_tags e JOIN tags t ON t.id = e.tag_id
