WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY category ORDER BY ts) AS run,
           run - row_number() OVER (PARTITION BY category, place_id ORDER BY ts) AS missed,
           max(ts) OVER (PARTITION BY category) AS newest_ts
    FROM {{samples}}
)
SELECT category, place_id, row_number() OVER series AS spell, min(ts) AS first_ts,
       max(ts) AS last_ts, count(*) AS runs, max(player_count) AS peak_players,
       missed - lag(missed) OVER series AS missed_before, max(ts) = max(newest_ts) AS ongoing
FROM numbered
GROUP BY category, place_id, missed
WINDOW series AS (PARTITION BY category, place_id ORDER BY missed)
