SELECT harvest_id, count(*) AS n_pages, coalesce(sum(len(entries)), 0)::BIGINT AS n_entries,
       first(hits ORDER BY page_no) AS announced,
       CASE WHEN count(entries) < n_pages THEN 'bad_page'
            WHEN list(page_no ORDER BY page_no) <> generate_series(1, n_pages) THEN 'gap'
            WHEN NOT last(closing ORDER BY page_no) THEN 'unfinished'
            WHEN announced <> n_entries THEN 'miscount' ELSE 'ok' END AS verdict
FROM distinct_pages GROUP BY harvest_id
