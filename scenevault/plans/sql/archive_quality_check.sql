SELECT file_path, rule_name, count(*) FILTER (broken) AS n_failed, count(*) AS n_rows
FROM (SELECT file_path,
             unnest(['no_id', 'no_datetime', 'outside_month', 'no_box', 'no_geometry',
                     'cloud_range']) AS rule_name,
             unnest([id IS NULL OR id = '', datetime IS NULL,
                     year(datetime) <> file_year OR month(datetime) <> file_month, NOT has_box,
                     geometry IS NULL OR octet_length(geometry) = 0,
                     cloud_cover < 0 OR cloud_cover > 100]) AS broken
      FROM scene_rows)
GROUP BY ALL
