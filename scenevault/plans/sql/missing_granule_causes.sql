SELECT id AS granule_id, collection_id, title,
       CASE WHEN s3_url IS NULL THEN 'no_link'
            WHEN span_end < origin_date
                 OR time_start > span_end::DATE + INTERVAL 86399 SECOND THEN 'no_day'
            WHEN (s3_url IN (SELECT url FROM cached_links)
                  OR https_url IN (SELECT url FROM cached_links)) IS NOT TRUE THEN 'not_cached'
            WHEN (s3_url IN (SELECT url FROM cached_links JOIN usable_documents USING (url))
                  OR https_url IN (SELECT url FROM cached_links JOIN usable_documents USING (url))
                 ) IS NOT TRUE THEN 'no_document'
            ELSE 'not_archived' END AS cause
FROM known_granules g
WHERE NOT EXISTS (FROM archive_scenes a WHERE a.collection_id = g.collection_id AND a.id = g.title)
