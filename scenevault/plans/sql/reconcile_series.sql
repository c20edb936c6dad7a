SELECT month_start, collection_id, unnest(['catalog', 'archive', 'difference']) AS source,
       unnest([n_catalog, n_archive, difference]) AS n
FROM month_counts WHERE month_start IS NOT NULL
