SELECT category, isodow(day)::INT AS weekday, count(*) AS weeks, avg(index) AS mean_index,
       median(index) AS median_index
FROM (
    SELECT *, players / avg(players) OVER week AS index
    FROM {{daily_closes}}
    WINDOW week AS (PARTITION BY category, place_id, week_start)
    QUALIFY count(*) OVER week = 7
)
GROUP BY category, weekday
