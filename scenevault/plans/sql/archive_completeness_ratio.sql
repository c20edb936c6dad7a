SELECT collection_id, month_start, n_catalog, n_archive, n_archive / nullif(n_catalog, 0) AS ratio,
       100 * n_archive >= 99 * n_catalog AS meets_target
FROM month_counts WHERE in_catalog AND month_start >= date_trunc('month', origin_date)
