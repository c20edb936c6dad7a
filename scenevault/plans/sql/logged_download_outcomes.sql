WITH answers AS (
    SELECT DISTINCT url, attempt, coalesce(http_status, 0) AS status,
           status IN (0, 408, 429) OR status >= 500 AS passing
    FROM document_replies WHERE attempt <= 3
    QUALIFY rank() OVER (PARTITION BY url ORDER BY passing, IF(passing, -attempt, attempt)) = 1)
SELECT link_id, url, status, coalesce(attempt, 0) AS n_requests,
       CASE WHEN passing THEN 'unavailable' WHEN status IN (401, 403, 407) THEN 'refused'
            WHEN status IS DISTINCT FROM 200 THEN 'not_found'
            WHEN coalesce(body, '') = '' THEN 'empty'
            WHEN doc IS NULL THEN 'unreadable' ELSE 'fetched' END AS outcome
FROM cached_links LEFT JOIN answers USING (url) LEFT JOIN item_documents USING (url)
LEFT JOIN usable_documents USING (url)
