WITH judged AS (
    SELECT category, place_id, ts, player_count AS players,
           list(player_count::DOUBLE) OVER (
               PARTITION BY category, place_id ORDER BY ts
               ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS earlier,
           list_median(earlier) AS median_players
    FROM {{samples}}
)
SELECT * EXCLUDE (earlier), list_median([abs(n - median_players) FOR n IN earlier]) AS spread,
       (players - median_players) / greatest(spread, 1) AS score
FROM judged
WHERE len(earlier) = 14 AND abs(score) > 10
