SELECT category, place_id, ts, universe_id, name, player_count, visits, favorites,
       up_votes, down_votes, day AS snapshot_date
FROM {{samples}}
WHERE category IN ('idle', 'spooky', 'seasonal') AND day BETWEEN '2026-03-01' AND '2026-03-31'
