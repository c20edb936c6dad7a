SELECT link_id, collection_id, year, month, coalesce(t.curve_index, 268435456) AS curve_index,
       row_number() OVER (PARTITION BY collection_id, year, month
                          ORDER BY t.curve_index NULLS LAST, path, link_id) AS pos,
       (pos + 999) // 1000 AS batch_no
FROM month_links LEFT JOIN tile_places t USING (tile)
