SELECT snapshot_id, s.collection_id, file_path, id, datetime, cloud_cover
FROM (SELECT * FROM table_snapshots WHERE committed
      QUALIFY row_number() OVER (PARTITION BY collection_id
                                 ORDER BY created_at DESC, snapshot_id DESC) = 1) s
JOIN archive_scenes ON list_contains(file_paths, file_path)
