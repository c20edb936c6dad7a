WITH gaps AS (
    SELECT tile, day, lead(day) OVER (PARTITION BY tile ORDER BY day) - day AS gap
    FROM (SELECT DISTINCT tile, datetime::DATE AS day FROM scene_rows
          WHERE datetime IS NOT NULL AND cloud_cover BETWEEN 0 AND 20))
SELECT tile, count(day) AS n_clear_days, avg(gap) AS mean_gap_days,
       max(gap)::INTEGER AS max_gap_days,
       first(day ORDER BY gap DESC, day) FILTER (gap IS NOT NULL) AS max_gap_start
FROM (SELECT DISTINCT tile FROM scene_rows WHERE tile IS NOT NULL) LEFT JOIN gaps USING (tile)
GROUP BY tile
