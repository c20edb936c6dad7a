SELECT collection_id, month_start, count(*) FILTER (updated <= run) AS n_current,
       count(*) FILTER (updated > run AND updated <= run + INTERVAL 1 MONTH) AS n_caught_up,
       count(*) - n_current - n_caught_up AS n_missed, n_missed > 0 AS needs_backfill
FROM (SELECT *, date_trunc('month', time_start)::DATE AS month_start,
             make_timestamp(year(time_start), month(time_start), 26, 5, 0, 0) AS run
      FROM known_granules)
GROUP BY 1, 2
