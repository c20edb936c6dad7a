SELECT tile, x, y, coalesce(curve_index, 268435456) AS curve_index
FROM (SELECT DISTINCT regexp_extract(url, '\.T([0-9]{2}[A-Z]{3})\.', 1) AS tile FROM cached_links)
LEFT JOIN tile_places USING (tile) WHERE tile <> ''
