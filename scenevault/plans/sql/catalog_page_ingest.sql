SELECT harvest_id, page_no, entry_no, id, title, collection_concept_id, time_start, time_end, updated,
       CASE WHEN regexp_full_match(cloud_cover, decimal_text)
            THEN cloud_cover::DOUBLE END AS cloud_cover,
       len(hrefs)::INTEGER AS n_links
FROM page_entries CROSS JOIN formats
