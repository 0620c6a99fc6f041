WITH charts AS (
    SELECT category, place_id,
           '[' || string_agg(printf('{"ts":"%s","players":%d}', ts_text, players), ',' ORDER BY pos)
               || ']' AS history
    FROM {{recent_history}}
    GROUP BY category, place_id
), games AS (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY players DESC, place_id) AS position
    FROM {{dashboard_game_metrics}} JOIN charts USING (category, place_id)
)
SELECT '2026-04-27T00:00:00+00:00' AS updated_at, category,
       dense_rank() OVER (ORDER BY ordinal, category)::INT AS category_pos, label,
       count(place_id) OVER (PARTITION BY category) AS total_games,
       coalesce(position, 0) AS game_pos, place_id, name, players, growth_24h,
       replace(strftime(peak_ts, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS peak_ts, history
FROM category_rules LEFT JOIN games USING (category)
