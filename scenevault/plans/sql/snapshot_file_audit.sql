WITH marked AS (
    SELECT *, snapshot_id IN (SELECT arg_max(snapshot_id, (created_at, snapshot_id))
                              FROM table_snapshots WHERE committed GROUP BY collection_id) AS is_latest
    FROM table_snapshots)
SELECT snapshot_id, path, collection_id, 'missing' AS problem, is_latest
FROM (SELECT *, unnest(file_paths) AS path FROM marked) ANTI JOIN store_objects USING (path)
WHERE path IS NOT NULL
UNION
SELECT snapshot_id, path, collection_id, 'unpublished', true
FROM marked JOIN store_objects ON starts_with(path, 'v2/' || collection_id || '/year=')
WHERE is_latest AND ends_with(path, '.parquet') AND NOT list_contains(file_paths, path)
