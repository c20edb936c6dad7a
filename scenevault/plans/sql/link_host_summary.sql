WITH parts AS (
    SELECT path, instr(url, '://') AS cut, lower(IF(cut > 0, left(url, cut - 1), '')) AS scheme,
           IF(cut > 0, regexp_extract(url[cut + 3:], '^[^/?#]*'), '') AS host,
           IF(cut > 0, regexp_extract(url[cut + 3 + len(host):], '^[^?#]*'), url) AS object
    FROM cached_links)
SELECT scheme, host, count(*) AS n_links, count(DISTINCT object) AS n_objects,
       count(DISTINCT path) AS n_files, scheme = 's3' AS needs_credentials
FROM parts GROUP BY scheme, host
