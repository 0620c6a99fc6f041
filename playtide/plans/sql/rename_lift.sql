-- The frames are in microseconds; 72 hours are 259,200,000,000.
SELECT category, place_id, ts, lag(name) OVER series AS old_name, name AS new_name,
       avg(player_count) OVER (
           series RANGE BETWEEN 259200000000 PRECEDING AND 1 PRECEDING) AS before_players,
       avg(player_count) OVER (
           series RANGE BETWEEN CURRENT ROW AND 259199999999 FOLLOWING) AS after_players,
       after_players / before_players AS lift
FROM {{samples}}
WHERE player_count > 0 AND visits IS NOT NULL
WINDOW series AS (PARTITION BY category, place_id ORDER BY epoch_us(ts))
QUALIFY old_name <> new_name
