SELECT search_id,
       CASE WHEN bbox IS NULL THEN 'missing'
            WHEN len(bbox) <> 4 OR list_count(bbox) <> 4 THEN 'malformed'
            WHEN abs(bbox[1]) > 180 THEN 'west_range' WHEN abs(bbox[3]) > 180 THEN 'east_range'
            WHEN abs(bbox[2]) > 90 THEN 'south_range' WHEN abs(bbox[4]) > 90 THEN 'north_range'
            WHEN bbox[1] >= bbox[3] THEN 'lon_order' WHEN bbox[2] >= bbox[4] THEN 'lat_order'
            ELSE 'ok' END AS verdict
FROM search_requests
