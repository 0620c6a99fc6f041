WITH stored AS {{stored_rows}},
span AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM stored
), missed AS (
    SELECT category, day, day - row_number() OVER (PARTITION BY category ORDER BY day)::INT AS gap
    FROM (SELECT category, day FROM category_rules, span) ANTI JOIN stored USING (category, day)
)
SELECT category, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days
FROM missed
GROUP BY category, gap
