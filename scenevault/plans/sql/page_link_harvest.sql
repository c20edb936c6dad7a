WITH links AS (
    SELECT *, [h FOR h IN hrefs IF h LIKE 'https%' AND h LIKE '%stac.json'][1] AS url FROM page_entries),
lists AS (
    SELECT harvest_id, list(url ORDER BY page_no, entry_no) AS urls
    FROM links WHERE url IS NOT NULL GROUP BY harvest_id)
SELECT harvest_id, collection_concept_id, query_day, coalesce(urls, []) AS urls
FROM harvest_verdicts JOIN distinct_pages USING (harvest_id) LEFT JOIN lists USING (harvest_id)
WHERE page_no = 1 AND verdict IN ('ok', 'miscount')
