SELECT collection_id, lag_days, count(*) AS n_granules, any_value(reached) AS cumulative_share
FROM (SELECT collection_id,
             floor((epoch_us(updated) - epoch_us(time_start)) / 86400000000)::INTEGER AS lag_days,
             cume_dist() OVER (PARTITION BY collection_id ORDER BY lag_days) AS reached
      FROM known_granules)
GROUP BY ALL
