SELECT * FROM scene_rows
WHERE has_box AND ymin <= 50 AND ymax >= 45
  AND datetime BETWEEN TIMESTAMPTZ '2025-05-01T00:00:00Z' AND TIMESTAMPTZ '2025-05-31T23:59:59Z'
  AND IF(xmin > xmax, xmin <= -85 OR xmax >= -90, xmin <= -85 AND xmax >= -90)
