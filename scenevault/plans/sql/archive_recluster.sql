SELECT collection_id, file_year, file_month,
       row_number() OVER (PARTITION BY collection_id, file_year, file_month
                          ORDER BY t.curve_index NULLS LAST, id NULLS LAST, datetime NULLS LAST) AS pos,
       id, datetime, coalesce(t.curve_index, 268435456) AS curve_index
FROM scene_rows LEFT JOIN tile_places t USING (tile)
