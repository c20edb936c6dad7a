SELECT collection_id,
       row_number() OVER (PARTITION BY collection_id
                          ORDER BY curve_index NULLS LAST, day, time_start, l.id) AS pos,
       url, d.id, datetime, cloud_cover
FROM listings l JOIN usable_documents d ON url = s3_url
LEFT JOIN tile_places ON tile = regexp_extract(url, '\.T([0-9]{2}[A-Z]{3})\.', 1)
WHERE month_start = DATE '2025-05-01'
