SELECT collection_id, tile, date_trunc('month', datetime)::DATE AS month_start,
       count(*) AS n_scenes, count(DISTINCT datetime::DATE) AS n_days,
       avg(cloud_cover) FILTER (known) AS mean_cloud,
       first(id ORDER BY cloud_cover, datetime, id) FILTER (known) AS clearest_id
FROM (SELECT DISTINCT collection_id, id, datetime, cloud_cover, tile,
             cloud_cover BETWEEN 0 AND 100 AS known
      FROM scene_rows WHERE tile IS NOT NULL AND datetime IS NOT NULL)
GROUP BY ALL
