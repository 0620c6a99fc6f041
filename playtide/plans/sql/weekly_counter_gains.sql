WITH steps AS (
    SELECT *, reading - lag(reading) OVER (
               PARTITION BY category, place_id, measure ORDER BY ts) AS step
    FROM (
        SELECT *, unnest(['visits', 'favorites']) AS measure, unnest([visits, favorites]) AS reading
        FROM {{samples}}
    )
    WHERE reading > 0
)
SELECT category, place_id, measure, week_start, count(*) AS step_count,
       coalesce(sum(step) FILTER (step > 0), 0)::BIGINT AS gained,
       coalesce(-sum(step) FILTER (step < 0), 0)::BIGINT AS removed
FROM steps
WHERE step IS NOT NULL
GROUP BY ALL
