SELECT (row_number() OVER (ORDER BY difference DESC, month_start))::INTEGER AS pos, *,
       n_catalog - n_archive AS gap
FROM (SELECT month_start, sum(n_catalog)::BIGINT AS n_catalog, sum(n_archive)::BIGINT AS n_archive,
             sum(difference)::BIGINT AS difference
      FROM month_counts WHERE in_catalog GROUP BY month_start)
QUALIFY pos <= 12
