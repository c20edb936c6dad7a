WITH members AS (
    SELECT *,
           [CASE WHEN json_type(v) = 'VARCHAR' THEN v ->> '$' END FOR v IN json_extract(doc, [
               '$.stac_version', '$.properties.start_datetime', '$.properties.end_datetime',
               '$.properties.platform',
               '$.properties."processing:software"."Atmospheric Correction"'])] AS s,
           [try_cast(v || '' AS DOUBLE) FOR v IN json_extract(doc, '$.bbox[*]')] AS sides,
           CASE WHEN len(sides) = 4 AND list_count(sides) = 4 THEN sides END AS box,
           doc -> '$.properties."proj:epsg"' AS epsg, doc -> '$.properties."proj:shape"' AS shape
    FROM usable_documents CROSS JOIN formats)
SELECT url, id, s[1] AS stac_version, datetime,
       CASE WHEN regexp_full_match(s[2], time_text)
            THEN try_cast(s[2] AS TIMESTAMPTZ) END AS start_datetime,
       CASE WHEN regexp_full_match(s[3], time_text)
            THEN try_cast(s[3] AS TIMESTAMPTZ) END AS end_datetime,
       box[1] AS xmin, box[2] AS ymin, box[3] AS xmax, box[4] AS ymax, s[4] AS platform, cloud_cover,
       CASE WHEN json_type(epsg) LIKE '%BIGINT' THEN try_cast(epsg AS INTEGER) END AS proj_epsg,
       CASE WHEN regexp_full_match(shape, '\[[-0-9,]*\]') THEN shape::BIGINT[] END AS proj_shape,
       s[5] AS atmospheric_correction,
       CASE WHEN json_type(doc, '$.assets') = 'OBJECT'
            THEN list_unique(json_keys(doc, '$.assets'))::INTEGER END AS n_assets
FROM members
