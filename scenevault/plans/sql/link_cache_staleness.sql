WITH cached AS (SELECT DISTINCT path, split_part(url, '/', -1) AS name, true AS old FROM cached_links),
listed AS (
    SELECT DISTINCT path, split_part(s3_url, '/', -1) AS name, true AS fresh
    FROM listings WHERE s3_url IS NOT NULL)
SELECT path, count(*) FILTER (old AND fresh) AS n_kept, count(fresh) - n_kept AS n_added,
       count(old) - n_kept AS n_removed, n_added + n_removed > 0 AS stale
FROM cached_days JOIN store_objects USING (path)
LEFT JOIN (SELECT * FROM cached FULL JOIN listed USING (path, name)) USING (path)
GROUP BY path
