WITH wanted AS (
    SELECT *, unnest([24, 168, 720]) AS period_hours FROM {{leaderboard}}
)
SELECT wanted.category, wanted.place_id, period_hours, wanted.ts, wanted.player_count AS players,
       old.ts AS old_ts, old.player_count AS old_players,
       CASE WHEN old_players > 0 THEN (players - old_players) * 100 / old_players END AS growth
FROM wanted
ASOF LEFT JOIN {{samples}} AS old
  ON old.category = wanted.category AND old.place_id = wanted.place_id
 AND wanted.ts - to_hours(period_hours) >= old.ts
