WITH reports AS (
    SELECT DISTINCT category, day, unnest([24, 168]) AS period_hours FROM {{stored_rows}}
), endpoints AS (
    SELECT reports.*, place_id, arg_max(name, ts) AS name, arg_max(player_count, ts) AS players,
           arg_min(player_count, ts) AS old_players
    FROM reports
    JOIN {{samples}} AS seen
      ON seen.category = reports.category
     AND seen.day BETWEEN reports.day - period_hours // 24 AND reports.day
    GROUP BY ALL
    HAVING count(*) >= 2 AND old_players > 500
)
SELECT *,
       sign(players - old_players)
           * ((abs(players - old_players) * 2000 + old_players) // (2 * old_players)) / 10
           AS growth,
       row_number() OVER (
           PARTITION BY category, day, period_hours ORDER BY growth DESC, place_id)::INT AS rank
FROM endpoints
QUALIFY rank <= 10
