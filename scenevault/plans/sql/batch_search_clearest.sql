WITH firsts AS (
    SELECT search_id, id, datetime, cloud_cover FROM search_matches
    WHERE id IS NOT NULL AND cloud_cover BETWEEN 0 AND 100
    QUALIFY row_number() OVER (PARTITION BY search_id, id ORDER BY cloud_cover, datetime DESC) = 1)
SELECT search_id,
       (row_number() OVER (PARTITION BY search_id
                           ORDER BY cloud_cover, datetime DESC, id))::INTEGER AS pos,
       id, datetime, cloud_cover
FROM firsts QUALIFY pos <= 3
