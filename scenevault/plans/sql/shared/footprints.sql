WITH rings AS (
    SELECT id, regexp_extract_all(unnest(flatten(polygons)), '\S+') AS words FROM granules),
readable AS (
    SELECT id, [try_cast(w AS DOUBLE) FOR w IN words] AS v
    FROM rings CROSS JOIN formats
    WHERE len(words) >= 8 AND len(words) % 2 = 0
      AND list_bool_and([regexp_full_match(w, decimal_text) FOR w IN words])),
points AS (
    SELECT id, unnest(v[1:-1:2]) AS lat, unnest(v[2:-1:2]) AS lon FROM readable
    WHERE list_max([abs(x) FOR x IN v[1:-1:2]]) <= 90 AND list_max([abs(x) FOR x IN v]) <= 180)
SELECT id, count(lat)::INTEGER AS n_points,
       CASE WHEN max(lon) - min(lon) > 180 THEN min(lon) FILTER (lon >= 0) ELSE min(lon) END AS xmin,
       min(lat) AS ymin,
       CASE WHEN max(lon) - min(lon) > 180 THEN max(lon) FILTER (lon < 0) ELSE max(lon) END AS xmax,
       max(lat) AS ymax, max(lon) - min(lon) > 180 AS wraps
FROM granules LEFT JOIN points USING (id) GROUP BY id
