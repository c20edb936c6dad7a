SELECT collection_id, id, datetime, cell_x::INTEGER AS cell_x,
       unnest(generate_series(least(floor(ymin), 89)::INTEGER,
                              least(floor(ymax), 89)::INTEGER))::INTEGER AS cell_y
FROM (SELECT * FROM scene_rows WHERE has_box), generate_series(-180, 179) AS xs(cell_x)
WHERE CASE WHEN xmin > xmax THEN cell_x >= least(floor(xmin), 179) OR cell_x <= xmax
           ELSE cell_x >= least(floor(xmin), 179) AND cell_x <= xmax END
