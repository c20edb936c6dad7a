WITH RECURSIVE replies AS (
    SELECT DISTINCT * EXCLUDE (body, doc),
           CASE WHEN json_type(doc, '$.feed.entry') = 'ARRAY'
                THEN json_array_length(doc, '$.feed.entry') END AS n
    FROM (SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS doc
          FROM catalog_replies WHERE attempt <= 3)
), walk AS (
    SELECT *, [token] AS seen FROM replies WHERE token = ''
    UNION ALL
    SELECT r.*, list_append(w.seen, r.token)
    FROM walk w JOIN replies r
      ON (r.region_id, r.collection_concept_id, r.query_day, r.attempt, r.token)
       = (w.region_id, w.collection_concept_id, w.query_day, w.attempt, w.search_after)
    WHERE w.n IS NOT NULL AND NOT list_contains(w.seen, r.token)
), attempts AS (
    SELECT region_id, collection_concept_id, query_day, attempt, count(*) AS n_pages,
           coalesce(sum(n), 0)::BIGINT AS n_entries, min(hits) FILTER (token = '') AS announced,
           CASE WHEN count(n) < count(*) THEN 'bad_page'
                WHEN NOT bool_or(coalesce(search_after, '') = '') THEN 'unfinished'
                WHEN announced != n_entries THEN 'miscount' ELSE 'ok' END AS verdict
    FROM walk GROUP BY region_id, collection_concept_id, query_day, attempt)
SELECT region_id, collection_concept_id, query_day, attempt, n_pages, n_entries,
       announced AS hits, verdict
FROM attempts
QUALIFY row_number() OVER (PARTITION BY region_id, collection_concept_id, query_day
                           ORDER BY IF(verdict IN ('ok', 'miscount'), attempt, 100 - attempt)) = 1
