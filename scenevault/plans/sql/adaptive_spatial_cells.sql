WITH RECURSIVE counts AS (
    SELECT collection_id, depth::INTEGER AS depth,
           least(floor((xmin + 180) / 360 * 2 ** depth), 2 ** depth - 1)::INTEGER AS cell_x,
           least(floor((ymin + 90) / 180 * 2 ** depth), 2 ** depth - 1)::INTEGER AS cell_y,
           count(*) AS n_rows
    FROM scene_rows, generate_series(0, 14) AS depths(depth) WHERE has_box GROUP BY ALL),
tree AS (
    SELECT *, n_rows / 64 AS most FROM counts WHERE depth = 0
    UNION ALL
    SELECT c.*, most FROM tree t JOIN counts c
      ON (c.collection_id, c.depth - 1, c.cell_x // 2, c.cell_y // 2)
       = (t.collection_id, t.depth, t.cell_x, t.cell_y)
    WHERE t.n_rows > most)
SELECT * EXCLUDE (most) FROM tree WHERE n_rows <= most OR depth = 14
