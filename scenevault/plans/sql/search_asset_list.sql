SELECT DISTINCT collection_id, id, asset.asset_name, asset.href
FROM (SELECT collection_id, id, unnest(assets) AS asset FROM example_hits)
WHERE id IS NOT NULL AND asset.asset_name IS NOT NULL AND asset.href IS NOT NULL
