SELECT collection_id, day, count(*) AS hits,
       count(*) FILTER (updated > time_start + INTERVAL 120 HOUR) AS n_stragglers,
       max(updated) AS last_updated
FROM listings GROUP BY ALL
