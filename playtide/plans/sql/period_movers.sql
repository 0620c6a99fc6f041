-- Growth is rounded in whole numbers, so that no floating-point error can decide a half.
SELECT category, period_hours, place_id, name, players, old_players,
       sign(players - old_players)
           * ((abs(players - old_players) * 2000 + old_players) // (2 * old_players)) / 10
           AS growth,
       CASE WHEN growth >= 50 THEN '🚀' WHEN growth >= 20 THEN '🔥' WHEN growth >= 5 THEN '📈'
            WHEN growth >= -5 THEN '➡️' ELSE '📉' END AS band,
       row_number() OVER (
           PARTITION BY category, period_hours ORDER BY growth DESC, place_id)::INT AS rank
FROM {{period_endpoints}}
WHERE cutoff_mode = 'day' AND old_players > 500
