SELECT path, IF(is_found, 'skipped', 'written') AS action,
       IF(is_found, (SELECT count(*) FROM cached_links l WHERE l.path = f.path),
          (SELECT count(s3_url) FROM listings l WHERE l.path = f.path)) AS n_links
FROM folder_files f WHERE expected AND month_start <= DATE '2025-08-01'
