-- Granules of the archived collections, with their span's end and document links.
SELECT g.*, c.collection_id, c.origin_date,
       CASE WHEN time_end > time_start THEN time_end ELSE time_start END AS span_end,
       [l.href FOR l IN links IF l.href LIKE 's3%' AND l.href LIKE '%stac.json'][1] AS s3_url,
       [l.href FOR l IN links IF l.href LIKE 'https%' AND l.href LIKE '%stac.json'][1] AS https_url
FROM granules g JOIN scene_collections c ON c.concept_id = g.collection_concept_id
