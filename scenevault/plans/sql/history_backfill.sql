SELECT d.collection_id, d.month_start, count(DISTINCT d.day)::INTEGER AS n_days,
       count(s3_url) AS n_links, count(doc) AS n_written, n_links - n_written AS n_failed,
       min(datetime) AS min_datetime, max(datetime) AS max_datetime
FROM cached_days d LEFT JOIN listings USING (path) LEFT JOIN usable_documents ON url = s3_url
WHERE d.day <= DATE '2025-07-31' GROUP BY 1, 2
