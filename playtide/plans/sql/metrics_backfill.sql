-- printf rounds the exact binary value, with ties to even; adding zero turns -0.0 into 0.0.
WITH stepped AS (
    SELECT category, place_id, ts, player_count AS players, visits,
           lag(player_count) OVER series AS previous,
           CASE WHEN previous > 0
                THEN printf('%.2f', (players - previous) * 100 / previous)::DOUBLE + 0 END AS step
    FROM {{samples}}
    WINDOW series AS (PARTITION BY category, place_id ORDER BY ts)
), framed AS (
    SELECT *, lag(step) OVER series AS previous_step,
           first(players) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS week_ago,
           list(step) FILTER (step IS NOT NULL) OVER (series ROWS 5 PRECEDING) AS steps,
           min({'low': -players, 'ts': ts}) OVER (series ROWS 59 PRECEDING) AS peak,
           count(*) OVER (series ROWS 59 PRECEDING) AS days_tracked
    FROM stepped
    WINDOW series AS (PARTITION BY category, place_id ORDER BY ts)
)
SELECT category, place_id, ts, players, step AS growth_24h,
       CASE WHEN week_ago > 0
            THEN printf('%.2f', (players - week_ago) * 100 / week_ago)::DOUBLE + 0
       END AS growth_7d,
       printf('%.2f', step - previous_step)::DOUBLE + 0 AS acceleration,
       CASE WHEN days_tracked >= 3 AND len(steps) > 0
            THEN printf('%.2f', list_reduce(steps, lambda a, b: a + b) / len(steps))::DOUBLE + 0
       END AS avg_growth_7d,
       -peak.low AS peak_players, peak.ts AS peak_ts,
       CASE WHEN peak_players > 0
            THEN printf('%.2f', (players - peak_players) * 100 / peak_players)::DOUBLE + 0
       END AS pct_from_peak,
       days_tracked,
       CASE WHEN visits > 0 THEN printf('%.2f', players / visits * 100000)::DOUBLE + 0
       END AS player_visit_ratio
FROM framed
