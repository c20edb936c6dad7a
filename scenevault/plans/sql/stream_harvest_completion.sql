WITH runs AS (
    SELECT harvest_id, page_no, closing, count(*) OVER w AS n_pages,
           sum(len(entries)) OVER w AS n_entries, max(fetched_at) OVER w AS completed_at
    FROM distinct_pages WHERE entries IS NOT NULL AND page_no >= 1
    WINDOW w AS (PARTITION BY harvest_id ORDER BY page_no))
SELECT harvest_id, page_no AS n_pages, n_entries::BIGINT AS n_entries, completed_at
FROM runs WHERE closing AND runs.n_pages = page_no
QUALIFY row_number() OVER (PARTITION BY harvest_id ORDER BY page_no) = 1
