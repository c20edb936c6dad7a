WITH items AS (
    SELECT collection_id, make_date(year, month, 1) AS month_start, count(*) AS n
    FROM month_links JOIN usable_documents USING (url) GROUP BY ALL),
stored AS (
    SELECT collection_id, try(make_date(file_year, file_month, 1)) AS month_start, n_rows
    FROM month_rows)
SELECT collection_id, month_start,
       CASE WHEN finished THEN 'skipped' WHEN n_missing + n_extra > 0 THEN 'incomplete'
            WHEN n IS NULL THEN 'empty' ELSE 'written' END AS outcome,
       IF(outcome = 'written', n, 0) AS items_written,
       outcome IN ('skipped', 'written') AS published,
       IF(finished, coalesce(n_rows, 0), items_written) AS rows_visible
FROM planned_months LEFT JOIN items USING (collection_id, month_start)
LEFT JOIN stored USING (collection_id, month_start)
