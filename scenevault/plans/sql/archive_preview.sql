SELECT collection_id,
       (row_number() OVER (PARTITION BY collection_id
                           ORDER BY id NULLS LAST, file_path, datetime NULLS LAST))::INTEGER AS pos,
       id, file_path, datetime
FROM archive_scenes QUALIFY pos <= 10
