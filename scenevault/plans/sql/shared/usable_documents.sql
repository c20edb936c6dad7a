WITH objects AS (
    SELECT url, last_modified, CASE WHEN json_valid(body) THEN body END AS doc FROM item_documents)
SELECT url, last_modified, doc,
       CASE WHEN json_type(doc, '$.id') = 'VARCHAR' THEN doc ->> '$.id' END AS id,
       CASE WHEN regexp_full_match(doc ->> '$.properties.datetime', time_text)
            THEN try_cast(doc ->> '$.properties.datetime' AS TIMESTAMPTZ) END AS datetime,
       try_cast((doc -> '$.properties."eo:cloud_cover"') || '' AS DOUBLE) AS cloud_cover
FROM objects CROSS JOIN formats WHERE json_type(doc) = 'OBJECT'
