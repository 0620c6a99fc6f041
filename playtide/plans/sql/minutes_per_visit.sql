WITH steps AS (
    SELECT category, place_id, week_start,
           (epoch_us(ts) - lag(epoch_us(ts)) OVER series) / 36e8 AS hours,
           (player_count + lag(player_count) OVER series) / 2 AS mean_players,
           visits - lag(visits) OVER series AS begun,
           universe_id IS DISTINCT FROM lag(universe_id) OVER series AS has_moved
    FROM {{samples}}
    WHERE player_count > 0 AND visits > 0
    WINDOW series AS (PARTITION BY category, place_id ORDER BY ts)
)
SELECT category, place_id, week_start, sum(hours * mean_players) AS player_hours,
       sum(begun)::BIGINT AS new_visits,
       60 * player_hours / nullif(new_visits, 0) AS minutes_per_visit
FROM steps
WHERE hours <= 48 AND begun >= 0 AND NOT has_moved
GROUP BY category, place_id, week_start
