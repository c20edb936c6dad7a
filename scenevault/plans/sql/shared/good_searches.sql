SELECT search_id, collection_id AS wanted, t[1] AS since, t[2] AS till,
       bbox[1] AS west, bbox[2] AS south, bbox[3] AS east, bbox[4] AS north
FROM (SELECT *, [CASE WHEN regexp_full_match(x, time_text) THEN try_cast(x AS TIMESTAMPTZ) END
                 FOR x IN string_split(time_range, '/')] AS t
      FROM search_requests CROSS JOIN formats)
WHERE len(t) = 2 AND since <= till AND len(bbox) = 4
  AND -180 <= west AND west < east AND east <= 180 AND -90 <= south AND south < north AND north <= 90
