WITH checked AS (
    SELECT *, date_trunc('month', named_day) AS month_start,
           'v2/' || collection_id || strftime(named_day, '/year=%Y/month=%-m/') || collection_id
               || strftime(named_day, '-%Y-%-m.parquet') AS file,
           'links/' || collection_id || strftime(named_day, '/%Y/%m/') AS folder,
           CASE WHEN coalesce(short_name, '') = '' THEN 'missing_collection'
                WHEN coalesce(yearmonth, '') = '' THEN 'missing_yearmonth'
                WHEN collection_id IS NULL THEN 'invalid_collection'
                WHEN named_day IS NULL THEN 'invalid_yearmonth' END AS problem
    FROM calls WHERE entry_point = 'write_month')
SELECT request_id, problem AS error FROM checked WHERE problem IS NOT NULL
UNION ALL BY NAME
SELECT request_id, file AS path, coalesce(batch_size, 1000) AS batch_size,
       CASE WHEN skip_existing IS NOT FALSE AND file IN (SELECT path FROM store_objects) THEN 'skip'
            WHEN require_complete_links IS NOT FALSE
             AND (SELECT list_sort(list(o.path)) FROM store_objects o WHERE starts_with(o.path, folder))
                 IS DISTINCT FROM [folder || strftime(d, '%Y-%m-%d.json') FOR d IN generate_series(
                     IF(date_trunc('month', origin_date) = month_start, origin_date, month_start),
                     last_day(month_start), INTERVAL 1 DAY)] THEN 'refuse'
            ELSE 'run' END AS action
FROM checked WHERE problem IS NULL
