SELECT collection_id, cell_x, cell_y, count(DISTINCT id) AS n_scenes,
       count(DISTINCT datetime::DATE) AS n_days, max(datetime) AS last_datetime
FROM covered_cells WHERE id IS NOT NULL GROUP BY ALL
