WITH files AS (
    SELECT collection_id, file_path, count(*) AS n, min(datetime) AS low, max(datetime) AS high
    FROM archive_scenes GROUP BY ALL)
SELECT search_id, count(file_path) AS n_files,
       coalesce(list_sort(list(file_path) FILTER (low <= till AND high >= since)), []) AS kept_files,
       coalesce(sum(n) FILTER (low <= till AND high >= since), 0)::BIGINT AS rows_to_read
FROM good_searches LEFT JOIN files ON wanted IS NULL OR wanted = collection_id GROUP BY search_id
