WITH checked AS (
    SELECT request_id,
           date_trunc('month', IF(coalesce(start_date, '') = '', origin_date, start_day)) AS since,
           date_trunc('month', IF(coalesce(end_date, '') = '',
                                  received_at::DATE - INTERVAL 1 MONTH, end_day)) AS till,
           CASE WHEN coalesce(short_name, '') = '' THEN 'missing_collection'
                WHEN collection_id IS NULL THEN 'invalid_collection'
                WHEN since IS NULL THEN 'invalid_start' WHEN till IS NULL THEN 'invalid_end'
                WHEN since > till THEN 'reversed' END AS problem,
           CASE WHEN problem IS NULL THEN generate_series(since, till, INTERVAL 1 MONTH) END AS starts
    FROM calls WHERE entry_point = 'backfill')
SELECT request_id, problem AS error, len(starts)::INTEGER AS n_months,
       [strftime(m, '%Y-%m-%d') FOR m IN starts] AS months
FROM checked
