WITH closes AS (
    SELECT *, min(day) OVER (PARTITION BY category, place_id) AS first_day FROM {{daily_closes}}
), steps AS (
    SELECT category, day, lag(day) OVER (PARTITION BY category ORDER BY day) AS previous_day
    FROM (SELECT DISTINCT category, day FROM closes)
    QUALIFY previous_day IS NOT NULL
), earlier AS (
    SELECT steps.*, place_id, players AS was
    FROM steps JOIN closes ON closes.category = steps.category AND closes.day = previous_day
), later AS (
    SELECT steps.*, place_id, players AS now, first_day FROM steps JOIN closes USING (category, day)
)
SELECT category, day, previous_day,
       CASE WHEN now IS NULL THEN 'dropped' WHEN day = first_day THEN 'new'
            WHEN was IS NULL THEN 'returned' WHEN now > was THEN 'grew'
            WHEN now < was THEN 'shrank' ELSE 'steady' END AS flow,
       count(*) AS games, coalesce(sum(was), 0)::BIGINT AS previous_players,
       coalesce(sum(now), 0)::BIGINT AS players
FROM earlier FULL JOIN later USING (category, day, previous_day, place_id)
GROUP BY ALL
