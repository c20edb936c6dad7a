SELECT * EXCLUDE (body, doc), coalesce(search_after, '') = '' AS closing,
       CASE WHEN http_status = 200 AND json_type(doc, '$.feed.entry') = 'ARRAY'
            THEN json_extract(doc, '$.feed.entry[*]') END AS entries
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM catalog_pages)
