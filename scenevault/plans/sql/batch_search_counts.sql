SELECT search_id, count(datetime) AS n_rows, count(DISTINCT id) AS n_scenes,
       min(datetime) AS first_datetime, max(datetime) AS last_datetime
FROM good_searches LEFT JOIN search_matches USING (search_id) GROUP BY search_id
