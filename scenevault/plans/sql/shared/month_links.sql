SELECT *, split_part(path, '/', 2) AS collection_id,
       try_cast(split_part(path, '/', 3) AS INTEGER) AS year,
       try_cast(split_part(path, '/', 4) AS INTEGER) AS month,
       regexp_extract(url, '\.T([0-9]{2}[A-Z]{3})\.', 1) AS tile
FROM cached_links WHERE regexp_matches(path, '^links/[^/]+/[0-9]{4}/(0[1-9]|1[0-2])/')
