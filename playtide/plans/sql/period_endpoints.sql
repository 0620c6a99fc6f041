WITH periods (period_hours, cutoff_mode, cutoff) AS (
    VALUES (24, 'day', TIMESTAMP '2026-04-24'), (24, 'exact', TIMESTAMP '2026-04-24 17:30:00'),
           (168, 'day', TIMESTAMP '2026-04-18'), (168, 'exact', TIMESTAMP '2026-04-18 17:30:00')
)
SELECT category, place_id, period_hours, cutoff_mode, count(*) AS samples,
       min(ts) AS first_ts, max(ts) AS last_ts, arg_min(player_count, ts) AS old_players,
       arg_max(player_count, ts) AS players, arg_max(name, ts) AS name
FROM {{samples}} JOIN periods ON ts BETWEEN cutoff AND TIMESTAMP '2026-04-25 17:30:00'
GROUP BY ALL
HAVING count(*) >= 2
