SELECT collection_id, day, date_trunc('month', day)::DATE AS month_start,
       'links/' || collection_id || strftime(day, '/%Y/%m/%Y-%m-%d.json') AS path
FROM (SELECT collection_id,
             unnest(generate_series(origin_date, DATE '2025-09-30', INTERVAL 1 DAY))::DATE AS day
      FROM scene_collections)
