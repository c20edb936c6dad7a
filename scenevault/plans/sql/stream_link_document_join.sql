SELECT link_id, path, url, d.last_modified, doc IS NOT NULL AS usable, id
FROM cached_links JOIN item_documents d USING (url) LEFT JOIN usable_documents USING (url)
