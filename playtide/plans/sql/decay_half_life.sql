WITH fading AS (
    SELECT *,
           first(day) OVER (PARTITION BY category, place_id ORDER BY players DESC, day) AS peak_day
    FROM {{daily_closes}}
    QUALIFY day >= peak_day
)
SELECT category, place_id, peak_day, max(players) AS peak_players, count(*) AS closes,
       regr_slope(ln(players), day - peak_day) AS slope,
       corr(ln(players), day - peak_day) ** 2 AS r_squared,
       CASE WHEN slope < -0.000001 THEN -ln(2) / slope END AS half_life_days
FROM fading
GROUP BY category, place_id, peak_day
HAVING count(*) >= 7 AND count(DISTINCT players) > 1
