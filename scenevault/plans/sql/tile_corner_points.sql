SELECT tile, n_links, lon IS NOT NULL AS valid, lon, lat
FROM (SELECT regexp_extract(url, '\.T([0-9]{2}[A-Z]{3})\.', 1) AS tile, count(*) AS n_links
      FROM cached_links GROUP BY 1)
LEFT JOIN tile_places USING (tile) WHERE tile <> ''
