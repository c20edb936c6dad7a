SELECT collection_id, file_year, file_month, 'iceberg' AS table_format, 2 AS format_version,
       'v2/' || collection_id || '/iceberg/metadata/latest.metadata.json' AS metadata_path,
       n_rows, min_datetime, max_datetime
FROM month_rows
