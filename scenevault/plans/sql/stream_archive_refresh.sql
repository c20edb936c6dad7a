SELECT DISTINCT collection_id, query_day, url, year(query_day)::INTEGER AS file_year,
       month(query_day)::INTEGER AS file_month, id, datetime
FROM (SELECT page_concept_id AS concept_id, query_day,
             [h FOR h IN hrefs IF h LIKE 's3%stac.json'][1] AS url
      FROM page_entries)
JOIN scene_collections USING (concept_id) JOIN usable_documents USING (url)
WHERE query_day >= origin_date
