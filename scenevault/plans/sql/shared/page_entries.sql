WITH elements AS (
    SELECT harvest_id, page_no, collection_concept_id AS page_concept_id, query_day,
           generate_subscripts(entries, 1)::INTEGER AS entry_no, unnest(entries) AS entry
    FROM distinct_pages),
strings AS (
    SELECT *, [CASE WHEN json_type(entry, '$.' || k) = 'VARCHAR' THEN entry ->> ('$.' || k) END
               FOR k IN ['id', 'title', 'collection_concept_id', 'cloud_cover',
                         'time_start', 'time_end', 'updated']] AS s
    FROM elements),
instants AS (
    SELECT *, [CASE WHEN regexp_full_match(x, time_text) THEN try_cast(x AS TIMESTAMPTZ) END
               FOR x IN s[5:7]] AS t
    FROM strings CROSS JOIN formats)
SELECT harvest_id, page_no, entry_no, page_concept_id, query_day,
       s[1] AS id, s[2] AS title, s[3] AS collection_concept_id, s[4] AS cloud_cover,
       t[1] AS time_start, t[2] AS time_end, t[3] AS updated,
       json_type(entry, '$.links') AS links_type,
       CASE WHEN json_type(entry, '$.links') = 'ARRAY'
            THEN [CASE WHEN json_type(l, '$.href') = 'VARCHAR' THEN l ->> '$.href' END
                  FOR l IN json_extract(entry, '$.links[*]')] END AS hrefs
FROM instants
