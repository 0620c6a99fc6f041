WITH falls AS (
    SELECT *, max(player_count) OVER (PARTITION BY category, place_id ORDER BY ts) AS high,
           (player_count - high) * 100 / high AS drawdown
    FROM {{samples}}
    WHERE player_count > 0
)
SELECT category, place_id, arg_max(player_count, ts) AS players, max(player_count) AS peak_players,
       first(ts ORDER BY player_count DESC, ts) AS peak_ts,
       (players - peak_players) * 100 / peak_players AS pct_from_peak,
       min(drawdown) AS max_drawdown, first(ts ORDER BY drawdown, ts) AS trough_ts
FROM falls
GROUP BY category, place_id
