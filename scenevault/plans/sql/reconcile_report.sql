SELECT year, month, a.n_catalog AS a_catalog, a.n_archive AS a_archive, a.difference AS a_difference,
       b.n_catalog AS b_catalog, b.n_archive AS b_archive, b.difference AS b_difference,
       a_catalog + b_catalog AS total_catalog, a_archive + b_archive AS total_archive,
       a_difference + b_difference AS total_difference, total_catalog - total_archive AS total_gap
FROM month_counts a JOIN month_counts b USING (year, month)
WHERE a.collection_id = 'OPTA30_2.0' AND b.collection_id = 'OPTB30_2.0'
