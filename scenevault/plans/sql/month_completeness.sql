SELECT collection_id, month_start, count(*) FILTER (expected) AS n_expected,
       count(*) FILTER (NOT is_found) AS n_missing, count(*) FILTER (NOT expected) AS n_extra,
       count(*) FILTER (is_found AND n IS NULL) AS n_empty,
       coalesce(sum(n) FILTER (is_found), 0)::BIGINT AS n_links, n_missing + n_extra = 0 AS complete
FROM folder_files LEFT JOIN (SELECT path, count(*) AS n FROM cached_links GROUP BY path) USING (path)
WHERE month_start <= DATE '2025-08-01' GROUP BY 1, 2
