SELECT category, window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS samples,
       count(DISTINCT place_id) AS games, avg(player_count) AS mean_players,
       max(player_count) AS peak_players
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOUR, ts) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM {{samples}}
)
GROUP BY category, window_start
