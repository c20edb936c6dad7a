WITH versions AS (
    SELECT *, list_distinct(file_paths) AS files, row_number() OVER w AS version_no,
           coalesce(list_distinct(lag(file_paths) OVER w), []) AS earlier
    FROM table_snapshots WHERE committed
    WINDOW w AS (PARTITION BY collection_id ORDER BY created_at, snapshot_id))
SELECT snapshot_id, collection_id, created_at, version_no::INTEGER AS version_no,
       len(files)::INTEGER AS n_files,
       (len(files) - len(list_intersect(files, earlier)))::INTEGER AS n_added,
       (len(earlier) - len(list_intersect(files, earlier)))::INTEGER AS n_removed,
       (SELECT count(*) FROM archive_scenes WHERE list_contains(files, file_path)) AS n_rows
FROM versions
