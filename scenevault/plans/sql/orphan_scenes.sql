SELECT collection_id, id, count(*) AS n_rows, list_sort(list(DISTINCT file_path)) AS file_paths,
       max(datetime) AS last_datetime
FROM archive_scenes a
WHERE id IS NOT NULL
  AND NOT EXISTS (FROM known_granules g WHERE g.collection_id = a.collection_id AND g.title = a.id)
GROUP BY ALL
