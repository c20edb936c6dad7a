-- Every path that is expected or found in the link folders of the planned months.
WITH found AS (
    SELECT collection_id, month_start, o.path
    FROM (SELECT DISTINCT collection_id, month_start FROM planned_days) m JOIN store_objects o
      ON starts_with(o.path, 'links/' || collection_id || strftime(month_start, '/%Y/%m/')))
SELECT collection_id, month_start, path,
       d.path IS NOT NULL AS expected, f.path IS NOT NULL AS is_found
FROM planned_days d FULL JOIN found f USING (collection_id, month_start, path)
