SELECT category, place_id, snapshot_id, ts, universe_id, name, player_count, visits, favorites,
       min(ts) OVER series AS first_ts
FROM {{samples}}
WINDOW series AS (PARTITION BY category, place_id)
QUALIFY ts = max(ts) OVER series
