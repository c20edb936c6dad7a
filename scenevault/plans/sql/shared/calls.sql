-- Each request once, with its collection and its texts read as the dates they are written with.
SELECT * EXCLUDE (d), d[1] AS day, d[2] AS named_day, d[3] AS event_day,
       d[4] AS start_day, d[5] AS end_day
FROM (SELECT DISTINCT r.*, collection_id, origin_date,
             [CASE WHEN regexp_full_match(x, time_text) THEN try_cast(x[1:10] AS DATE) END
              FOR x IN [date_text, yearmonth, event_time, start_date, end_date]] AS d
      FROM run_requests r CROSS JOIN formats
      LEFT JOIN scene_collections c ON c.collection_id = r.short_name || '_2.0')
