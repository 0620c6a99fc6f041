WITH closes AS (
    SELECT * FROM {{samples}}
    WHERE player_count > 0 AND category <> 'epic'
    QUALIFY row_number() OVER (PARTITION BY place_id, day ORDER BY ts DESC, snapshot_id) = 1
)
SELECT 'epic' AS category, day, place_id, ts, universe_id, name, player_count, visits, favorites,
       up_votes, down_votes
FROM closes
WHERE player_count >= 670
  AND regexp_matches(lower(replace(name, 'İ', 'i̇')), 'tiny|mega|giant|empire')
QUALIFY row_number() OVER (PARTITION BY day ORDER BY player_count DESC, place_id) <= 200
