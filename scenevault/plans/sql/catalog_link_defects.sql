SELECT page_concept_id AS collection_concept_id,
       CASE WHEN coalesce(links_type, 'NULL') = 'NULL' THEN 'no_links'
            WHEN links_type <> 'ARRAY' THEN 'not_a_list'
            WHEN len([h FOR h IN hrefs IF h LIKE 'https%' AND h LIKE '%stac.json']) > 0 THEN 'ok'
            WHEN len([h FOR h IN hrefs IF h LIKE 's3%stac.json']) > 0 THEN 's3_only'
            ELSE 'no_match' END AS verdict,
       count(*) AS n_entries,
       coalesce(sum(len([h FOR h IN hrefs IF h IS NULL])), 0)::BIGINT AS n_bad_links
FROM page_entries GROUP BY 1, 2
