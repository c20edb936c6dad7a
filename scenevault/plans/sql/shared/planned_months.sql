SELECT collection_id, month_start, count(*) FILTER (NOT is_found) AS n_missing,
       count(*) FILTER (NOT expected) AS n_extra,
       'v2/' || collection_id || strftime(month_start, '/year=%Y/month=%-m/') || collection_id
           || strftime(month_start, '-%Y-%-m.parquet') IN (SELECT path FROM store_objects) AS finished
FROM folder_files GROUP BY collection_id, month_start
