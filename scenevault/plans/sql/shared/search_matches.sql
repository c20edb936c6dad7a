SELECT s.*, a.id, a.datetime, a.cloud_cover, a.xmin, a.ymin, a.xmax, a.ymax, a.geometry
FROM good_searches s JOIN scene_rows a ON a.datetime BETWEEN since AND till
WHERE has_box AND (wanted IS NULL OR wanted = collection_id) AND ymin <= north AND ymax >= south
  AND IF(xmin > xmax, xmin <= east OR xmax >= west, xmin <= east AND xmax >= west)
