WITH files AS (
    SELECT path, split_part(path, '/', 2) AS collection_id,
           try_cast(split_part(path, '/', 3) AS INTEGER) AS year,
           try_cast(split_part(path, '/', 4) AS INTEGER) AS month
    FROM store_objects WHERE regexp_matches(path, '^links/[^/]+/[0-9]{4}/(0[1-9]|1[0-2])/'))
SELECT path, count(url) OVER (PARTITION BY path ORDER BY link_id) AS pos,
       collection_id, year, month, url,
       CASE WHEN url IS NOT NULL
            THEN count(url) OVER (PARTITION BY collection_id, year, month ORDER BY path, link_id)
       END AS month_pos
FROM files LEFT JOIN cached_links USING (path)
