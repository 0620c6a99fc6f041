SELECT snapshot_id, category, place_id, ts, universe_id, name, player_count, visits, favorites,
       up_votes, down_votes
FROM {{samples}}
QUALIFY ts >= '2026-04-18'
     OR row_number() OVER (PARTITION BY category, place_id ORDER BY ts DESC) <= 60
     OR ts = max(ts) OVER (PARTITION BY category, place_id, day)
