SELECT c.collection_id, month_start, count(g.id) AS hits,
       count(*) FILTER (time_start < month_start) AS carried_in
FROM scene_collections c
CROSS JOIN (SELECT unnest(generate_series(date_trunc('month', min(origin_date)), DATE '2025-08-01',
                                          INTERVAL 1 MONTH))::DATE AS month_start
            FROM scene_collections)
LEFT JOIN known_granules g
  ON g.collection_id = c.collection_id AND span_end >= month_start
 AND time_start <= month_start + INTERVAL 1 MONTH - INTERVAL 1 SECOND
GROUP BY ALL
