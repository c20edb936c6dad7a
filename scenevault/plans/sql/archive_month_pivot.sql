SELECT file_year AS year, file_month AS month,
       count(*) FILTER (collection_id = 'OPTA30_2.0') AS n_a,
       count(*) FILTER (collection_id = 'OPTB30_2.0') AS n_b, n_a + n_b AS total
FROM archive_scenes GROUP BY 1, 2 ORDER BY 1, 2
