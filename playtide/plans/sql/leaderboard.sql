SELECT category, place_id,
       row_number() OVER (PARTITION BY category ORDER BY player_count DESC, place_id) AS rank,
       ts, universe_id, name, player_count, visits, favorites,
       (max(day) OVER (PARTITION BY category) - day)::INT AS days_stale
FROM (SELECT * FROM {{samples}} QUALIFY ts = max(ts) OVER (PARTITION BY category, place_id))
