WITH checked AS (
    SELECT *, 'links/' || collection_id || strftime(day, '/%Y/%m/%Y-%m-%d.json') AS file,
           CASE WHEN coalesce(short_name, '') = '' THEN 'missing_collection'
                WHEN coalesce(date_text, '') = '' THEN 'missing_date'
                WHEN collection_id IS NULL THEN 'invalid_collection'
                WHEN day IS NULL THEN 'invalid_date'
                WHEN len(bounding_box) > 0 AND len(bounding_box) <> 4 THEN 'invalid_box'
                WHEN protocol NOT IN ('s3', 'https') THEN 'invalid_protocol' END AS problem
    FROM calls WHERE entry_point = 'cache_day')
SELECT request_id, problem AS error FROM checked WHERE problem IS NOT NULL
UNION ALL BY NAME
SELECT request_id, file AS path, coalesce(protocol, 's3') AS protocol,
       skip_existing IS NOT FALSE AS skip_existing,
       IF(skip_existing IS NOT FALSE AND file IN (SELECT path FROM store_objects),
          'skip', 'run') AS action
FROM checked WHERE problem IS NULL
