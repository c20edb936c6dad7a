WITH docs AS (
    SELECT *, count(*) OVER (PARTITION BY collection_id, year, month) AS n_all
    FROM (SELECT DISTINCT collection_id, year, month, url FROM month_links)
    JOIN usable_documents USING (url)),
members AS (
    SELECT collection_id, year, month, url, n_all,
           unnest(json_keys(doc, '$.properties')) AS property,
           generate_subscripts(json_keys(doc, '$.properties'), 1) AS place,
           unnest(json_type(doc, '$.properties.*')) AS kind
    FROM docs WHERE json_type(doc, '$.properties') = 'OBJECT'),
lasts AS (
    SELECT * FROM members QUALIFY row_number() OVER (
        PARTITION BY collection_id, year, month, url, property ORDER BY place DESC) = 1)
SELECT collection_id, year, month, property,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind) END AS json_type,
       count(*) AS n_documents, count(*) / any_value(n_all) AS share
FROM lasts GROUP BY 1, 2, 3, 4, 5
