WITH targets AS (
    SELECT *, date_trunc('month', CASE
               WHEN yearmonth IS NOT NULL THEN named_day
               ELSE IF(event_time IS NULL, received_at::DATE, event_day)
                    - to_months(IF(month_offset = 0, 0, 1)) END) AS target
    FROM calls WHERE entry_point = 'month_workflow')
SELECT request_id, planned::DATE AS day, collection_id, strftime(target, '%Y-%m') AS year_month,
       skip_existing IS NOT FALSE AS skip_existing
FROM (SELECT *, unnest(generate_series(target, last_day(target), INTERVAL 1 DAY)) AS planned
      FROM targets)
WHERE planned >= origin_date
