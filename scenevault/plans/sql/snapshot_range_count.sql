WITH asked(since, till) AS (
    SELECT TIMESTAMPTZ '2025-05-01T00:00:00Z', TIMESTAMPTZ '2025-05-31T23:59:59Z'),
months AS (
    SELECT collection_id, count(*) FILTER (datetime BETWEEN since AND till) AS n,
           min(datetime) <= till AND max(datetime) >= since AS kept
    FROM archive_scenes, asked GROUP BY collection_id, file_year, file_month, since, till)
SELECT collection_id, sum(n)::BIGINT AS n_rows, count(*) AS n_months,
       count(*) FILTER (kept) AS n_months_kept
FROM months GROUP BY ALL
