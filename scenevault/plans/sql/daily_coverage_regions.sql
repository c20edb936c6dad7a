WITH RECURSIVE cells AS (
    SELECT DISTINCT collection_id, datetime::DATE AS day, cell_x, cell_y,
           (cell_y + 90) * 360 + cell_x + 180 AS cell
    FROM covered_cells WHERE datetime IS NOT NULL),
neighbours AS (
    SELECT collection_id, day, a.cell, b.cell AS other
    FROM cells a JOIN cells b USING (collection_id, day)
    WHERE abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) IN (0, 1, 359)),
reach AS (
    SELECT collection_id, day, cell AS origin, cell FROM cells
    UNION
    SELECT collection_id, day, origin, other FROM reach JOIN neighbours USING (collection_id, day, cell))
SELECT collection_id, day, cell_x, cell_y, min(origin) AS region_id, count(*) AS region_cells
FROM cells JOIN reach USING (collection_id, day, cell) GROUP BY ALL
