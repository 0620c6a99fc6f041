-- Each series' last positive count of a day.
SELECT category, place_id, day, week_start, universe_id, player_count AS players
FROM {{samples}}
WHERE player_count > 0
QUALIFY row_number() OVER (PARTITION BY category, place_id, day ORDER BY ts DESC) = 1
