-- A granule on each day whose closed window its span overlaps.
SELECT d.*, g.id, g.time_start, g.updated, g.s3_url, g.https_url
FROM cached_days d JOIN known_granules g
  ON g.collection_id = d.collection_id
 AND g.time_start <= d.day + INTERVAL 86399 SECOND AND g.span_end >= d.day
