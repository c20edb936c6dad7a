SELECT collection_id, file_year, file_month, count(*) AS n_rows, count(geometry) AS n_geometries,
       list_sort(list_distinct(list(CASE
           WHEN hex(geometry)[1:10] IN ('0103000000', '0000000003') THEN 'Polygon'
           WHEN hex(geometry)[1:10] IN ('0106000000', '0000000006') THEN 'MultiPolygon'
       END))) AS geometry_types,
       min(IF(bbox.xmin > bbox.xmax, -180, bbox.xmin)) FILTER (has_box) AS xmin,
       min(bbox.ymin) FILTER (has_box) AS ymin,
       max(IF(bbox.xmin > bbox.xmax, 180, bbox.xmax)) FILTER (has_box) AS xmax,
       max(bbox.ymax) FILTER (has_box) AS ymax
FROM scene_rows GROUP BY ALL
