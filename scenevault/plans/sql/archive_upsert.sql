WITH winners AS (
    SELECT collection_id, year AS file_year, month AS file_month, id, url, datetime, cloud_cover
    FROM month_links JOIN usable_documents USING (url) WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY collection_id, year, month, id
                               ORDER BY last_modified DESC, url) = 1)
SELECT collection_id, file_year, file_month, id,
       IF(url IS NULL, a.datetime, w.datetime) AS datetime,
       IF(url IS NULL, a.cloud_cover, w.cloud_cover) AS cloud_cover,
       CASE WHEN file_path IS NULL THEN 'inserted'
            WHEN url IS NULL OR (a.datetime IS NOT DISTINCT FROM w.datetime
                                 AND a.cloud_cover IS NOT DISTINCT FROM w.cloud_cover) THEN 'kept'
            ELSE 'updated' END AS action
FROM archive_scenes a FULL JOIN winners w USING (collection_id, file_year, file_month, id)
