WITH ranked AS (
    SELECT category, day, place_id, players,
           row_number() OVER (PARTITION BY category, day ORDER BY players DESC, place_id) AS rank
    FROM {{daily_closes}}
)
SELECT today.*, earlier.rank AS previous_rank, earlier.rank - today.rank AS ranks_gained,
       min(today.rank) OVER (
           PARTITION BY today.category, today.place_id ORDER BY today.day) AS best_rank
FROM ranked AS today
LEFT JOIN ranked AS earlier
       ON earlier.category = today.category AND earlier.place_id = today.place_id
      AND earlier.day = today.day - 1
