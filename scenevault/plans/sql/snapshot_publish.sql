SELECT collection_id, file_year, file_month, n_rows, min_datetime, max_datetime FROM month_rows
