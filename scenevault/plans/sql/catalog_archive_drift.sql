WITH newest AS (
    SELECT collection_id, title AS id, g.id AS granule_id, time_start,
           CASE WHEN regexp_full_match(cloud_cover, decimal_text) THEN cloud_cover::DOUBLE END AS cloud
    FROM known_granules g CROSS JOIN formats
    QUALIFY row_number() OVER (PARTITION BY collection_id, title ORDER BY updated DESC, g.id DESC) = 1)
SELECT DISTINCT collection_id, id, file_path, granule_id,
       CASE WHEN cloud_cover BETWEEN 0 AND 100 THEN cloud_cover END AS archive_cloud,
       CASE WHEN cloud BETWEEN 0 AND 100 THEN cloud END AS catalog_cloud,
       coalesce(archive_cloud <> catalog_cloud, false) AS cloud_differs,
       coalesce(datetime <> time_start, true) AS time_differs
FROM archive_scenes JOIN newest USING (collection_id, id) WHERE cloud_differs OR time_differs
