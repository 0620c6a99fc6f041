WITH sampled AS (
    SELECT category, place_id, day, count(*) AS taken, arg_min(player_count, ts) AS open_players,
           max(player_count) AS high_players, min(player_count) AS low_players,
           arg_max(player_count, ts) AS last_players
    FROM {{samples}}
    GROUP BY ALL
), calendar AS (
    SELECT category, place_id,
           unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM sampled
    GROUP BY category, place_id
)
SELECT category, place_id, day, coalesce(taken, 0) AS samples, open_players, high_players,
       low_players, last_value(last_players IGNORE NULLS) OVER series AS close_players,
       (day - max(day) FILTER (taken > 0) OVER series)::INT AS days_since_sample
FROM calendar LEFT JOIN sampled USING (category, place_id, day)
WINDOW series AS (PARTITION BY category, place_id ORDER BY day)
