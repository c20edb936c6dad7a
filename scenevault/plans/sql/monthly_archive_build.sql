SELECT collection_id, year AS file_year, month AS file_month,
       row_number() OVER (PARTITION BY collection_id, year, month
                          ORDER BY curve_index NULLS LAST, path, link_id) AS pos,
       url, id, datetime
FROM month_links JOIN usable_documents USING (url) LEFT JOIN tile_places USING (tile)
