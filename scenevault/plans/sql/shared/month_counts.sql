-- Each collection in each month that the catalogue or the archive has.
WITH months AS (
    SELECT year, month, count(DISTINCT side) = 2 AS on_both, bool_or(side = 1) AS in_catalog
    FROM (SELECT year(month_start)::INTEGER AS year, month(month_start)::INTEGER AS month, 1 AS side
          FROM month_hits
          UNION ALL
          SELECT file_year, file_month, 2 FROM month_rows JOIN scene_collections USING (collection_id))
    GROUP BY ALL)
SELECT m.*, c.collection_id, c.origin_date, try(make_date(year, month, 1)) AS month_start,
       coalesce(hits, 0) AS n_catalog, coalesce(n_rows, 0) AS n_archive,
       IF(on_both, n_catalog - n_archive, 0) AS difference
FROM months m CROSS JOIN scene_collections c
LEFT JOIN month_hits h
  ON h.collection_id = c.collection_id AND (year(h.month_start), month(h.month_start)) = (year, month)
LEFT JOIN month_rows r
  ON r.collection_id = c.collection_id AND (file_year, file_month) = (year, month)
