SELECT collection_id, file_year, file_month, count(*) AS n_rows,
       min(datetime) AS min_datetime, max(datetime) AS max_datetime
FROM archive_scenes GROUP BY ALL
