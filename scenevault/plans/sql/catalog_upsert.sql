WITH winners AS (
    SELECT * FROM page_entries WHERE id IS NOT NULL AND updated IS NOT NULL AND time_start IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY updated DESC, harvest_id DESC, page_no DESC, entry_no DESC) = 1),
changes AS (
    SELECT id, IF(g.updated IS NULL, 'inserted', 'updated') AS action,
           w.title, w.collection_concept_id, w.time_start, w.updated, w.cloud_cover
    FROM winners w LEFT JOIN granules g USING (id) WHERE g.updated IS NULL OR w.updated > g.updated)
SELECT * FROM changes
UNION ALL
SELECT id, 'kept', title, collection_concept_id, time_start, updated, cloud_cover
FROM granules ANTI JOIN changes USING (id)
