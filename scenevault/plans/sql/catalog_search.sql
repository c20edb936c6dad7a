SELECT id, title, time_start, time_end, https_url AS url
FROM known_granules JOIN footprints USING (id)
WHERE collection_id = 'OPTB30_2.0' AND ymin <= 50 AND ymax >= 45
  AND IF(wraps, xmin <= -85 OR xmax >= -90, xmin <= -85 AND xmax >= -90)
  AND time_start <= TIMESTAMPTZ '2025-05-31T23:59:59Z' AND span_end >= TIMESTAMPTZ '2025-05-01T00:00:00Z'
