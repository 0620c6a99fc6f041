WITH gaps AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY category, place_id ORDER BY ts) + INTERVAL 48 HOUR
               AS after_gap
    FROM {{samples}}
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (
               PARTITION BY category, place_id ORDER BY ts) AS session
    FROM gaps
)
SELECT category, place_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS samples
FROM numbered
GROUP BY category, place_id, session
