SELECT collection_id, file_year, file_month, id, datetime, cloud_cover, xmin, ymin, xmax, ymax
FROM example_hits
