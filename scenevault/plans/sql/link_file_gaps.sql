SELECT path, collection_id, IF(expected, 'missing', 'extra') AS problem,
       IF(expected, (SELECT count(*) FROM listings l WHERE l.path = f.path),
          (SELECT count(*) FROM cached_links l WHERE l.path = f.path)) AS n_affected
FROM folder_files f WHERE expected <> is_found AND month_start <= DATE '2025-08-01'
