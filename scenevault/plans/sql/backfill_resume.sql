WITH links AS (
    SELECT collection_id, month_start, url
    FROM folder_files JOIN cached_links USING (path) WHERE is_found
    UNION ALL
    SELECT collection_id, month_start, s3_url
    FROM listings WHERE path NOT IN (SELECT path FROM store_objects)),
items AS (
    SELECT collection_id, month_start, count(*) AS n
    FROM links JOIN usable_documents USING (url) GROUP BY ALL)
SELECT collection_id, month_start, n_missing::INTEGER AS days_cached,
       CASE WHEN finished THEN 'skipped' WHEN n_extra > 0 THEN 'incomplete'
            WHEN n IS NULL THEN 'empty' ELSE 'written' END AS outcome,
       IF(outcome = 'written', n, 0) AS items_written
FROM planned_months LEFT JOIN items USING (collection_id, month_start)
WHERE month_start <= DATE '2025-07-01'
