WITH ranked AS (
    SELECT collection_id, coalesce(curve_index, 268435456) AS place,
           count(*) OVER (PARTITION BY collection_id) AS n_links,
           row_number() OVER (PARTITION BY collection_id ORDER BY place) AS rank
    FROM month_links LEFT JOIN tile_places USING (tile))
SELECT collection_id, k::INTEGER AS split_no, n_links, place AS split_index
FROM ranked, generate_series(1, 15) AS splits(k) WHERE rank = ceil(k * n_links / 16)
