SELECT path,
       IF(id IS NULL, 0, row_number() OVER (PARTITION BY path ORDER BY time_start, id)) AS pos,
       https_url AS url
FROM cached_days LEFT JOIN (SELECT * FROM listings WHERE https_url IS NOT NULL) USING (path)
