WITH peaks AS (
    SELECT place_id, (day - min(day) OVER (PARTITION BY place_id))::INT AS age,
           max(player_count) AS peak
    FROM {{samples}}
    WHERE player_count > 0
    GROUP BY place_id, day
)
SELECT game.place_id, known.place_id AS known_place_id, nickname, count(*) AS shared_days,
       count(*) FILTER (game.peak > known.peak) AS days_ahead, max(game.age) AS age_days,
       arg_max(game.peak, game.age) AS players, arg_max(known.peak, game.age) AS known_players,
       players / known_players AS ratio
FROM known_games
JOIN peaks AS known ON known.place_id = known_games.place_id
JOIN peaks AS game ON game.age = known.age AND game.place_id <> known.place_id
GROUP BY game.place_id, known.place_id, nickname
