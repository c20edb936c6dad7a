SELECT collection_id, year, month, count(*) AS n_links, count(doc) AS n_written,
       n_links - n_written AS n_failed,
       count(doc) FILTER ((doc -> '$.collection') IS DISTINCT FROM to_json(collection_id))
           AS n_relabelled,
       n_failed / n_links AS failed_share
FROM month_links LEFT JOIN usable_documents USING (url) GROUP BY 1, 2, 3
