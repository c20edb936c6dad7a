SELECT collection_id, id, file_year, file_month, file_path, datetime,
       count(*) OVER scene AS n_copies, count(DISTINCT (file_year, file_month)) OVER scene AS n_months
FROM archive_scenes WHERE id IS NOT NULL
WINDOW scene AS (PARTITION BY collection_id, id)
QUALIFY row_number() OVER (scene ORDER BY file_year, file_month, file_path, datetime NULLS LAST) = 1
