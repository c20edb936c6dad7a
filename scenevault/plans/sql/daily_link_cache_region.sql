WITH lists AS (
    SELECT path, list(s3_url ORDER BY time_start, id) AS urls
    FROM listings JOIN footprints USING (id)
    WHERE s3_url IS NOT NULL AND ymin <= 50 AND ymax >= 40
      AND IF(wraps, xmin <= -90 OR xmax >= -100, xmin <= -90 AND xmax >= -100)
    GROUP BY path)
SELECT collection_id, day, coalesce(urls, []) AS urls FROM cached_days LEFT JOIN lists USING (path)
