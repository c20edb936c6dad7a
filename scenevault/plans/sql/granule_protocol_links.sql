SELECT id, [h FOR h IN found IF h LIKE 'https%'][1] AS https_url,
       [h FOR h IN found IF h LIKE 's3%'][1] AS s3_url,
       coalesce(len(found), 0)::INTEGER AS n_document_links,
       IF(https_url IS NULL, IF(s3_url IS NULL, 'none', 's3'),
          IF(s3_url IS NULL, 'https', 'both')) AS access
FROM (SELECT id, [l.href FOR l IN links IF l.href LIKE '%stac.json'] AS found FROM granules)
