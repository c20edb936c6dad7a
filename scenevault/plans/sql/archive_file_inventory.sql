SELECT path, collection_id,
       try_cast(regexp_extract(path, '/year=([0-9]+)/', 1) AS INTEGER) AS file_year,
       try_cast(regexp_extract(path, '/month=([0-9]+)/', 1) AS INTEGER) AS file_month,
       (row_number() OVER (PARTITION BY collection_id ORDER BY path))::INTEGER AS file_no,
       coalesce(path = format('v2/{0}/year={1}/month={2}/{0}-{1}-{2}.parquet',
                              collection_id, file_year, file_month), false) AS is_standard,
       last_modified, (SELECT count(*) FROM archive_scenes WHERE file_path = path) AS n_rows
FROM store_objects JOIN scene_collections ON starts_with(path, 'v2/' || collection_id || '/year=')
WHERE ends_with(path, '.parquet')
