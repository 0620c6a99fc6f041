WITH lives AS (
    SELECT category, place_id, min(week_start) AS cohort_week, list(DISTINCT week_start) AS weeks,
           max(max(week_start)) OVER () AS last_week
    FROM {{stored_rows}}
    GROUP BY category, place_id
)
SELECT category, cohort_week, weeks_later, count(*) AS cohort_games,
       count(*) FILTER (list_contains(weeks, cohort_week + 7 * weeks_later)) AS active_games,
       active_games / cohort_games AS retention
FROM (SELECT *, unnest(range((last_week - cohort_week) // 7 + 1))::INT AS weeks_later FROM lives)
GROUP BY category, cohort_week, weeks_later
