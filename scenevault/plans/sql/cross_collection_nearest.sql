WITH scenes AS (
    SELECT DISTINCT collection_id, id, datetime, tile, epoch_us(datetime) AS us
    FROM scene_rows WHERE tile IS NOT NULL AND datetime IS NOT NULL)
SELECT a.id, a.datetime, a.tile, b.id AS match_id, b.us - a.us AS offset_us
FROM scenes a LEFT JOIN scenes b
  ON b.collection_id = 'OPTB30_2.0' AND a.tile = b.tile AND abs(b.us - a.us) <= 86400000000
WHERE a.collection_id = 'OPTA30_2.0'
QUALIFY row_number() OVER (PARTITION BY a.id, a.us ORDER BY abs(b.us - a.us), b.us, b.id) = 1
