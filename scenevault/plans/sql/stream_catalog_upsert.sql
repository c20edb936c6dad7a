SELECT id, harvest_id, title, time_start, updated, cloud_cover
FROM page_entries WHERE id IS NOT NULL AND updated IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY updated DESC, harvest_id DESC, page_no DESC, entry_no DESC) = 1
