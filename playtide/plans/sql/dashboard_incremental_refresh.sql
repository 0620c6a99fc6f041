SELECT *
FROM {{dashboard_game_metrics}}
JOIN (
    SELECT category, place_id,
           CASE WHEN min(ts) >= '2026-04-26' THEN 'inserted'
                WHEN max(ts) >= '2026-04-26' THEN 'updated' ELSE 'unchanged' END AS change
    FROM {{stored_rows}}
    GROUP BY category, place_id
) USING (category, place_id)
