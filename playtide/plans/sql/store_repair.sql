WITH kept AS (
    SELECT * REPLACE (nullif(universe_id, 0) AS universe_id, nullif(visits, 0) AS visits)
    FROM {{samples}} WHERE player_count > 0
), universes AS (
    SELECT place_id, ts, arg_min(universe_id, snapshot_id) AS last_universe
    FROM kept WHERE universe_id IS NOT NULL GROUP BY ALL
), visited AS (
    SELECT universe_id AS repaired, ts, arg_min(visits, snapshot_id) AS last_visits
    FROM kept WHERE visits IS NOT NULL AND universe_id IS NOT NULL GROUP BY ALL
), favored AS (
    SELECT universe_id AS repaired, ts, arg_min(favorites, snapshot_id) AS last_favorites
    FROM kept WHERE favorites IS NOT NULL AND universe_id IS NOT NULL GROUP BY ALL
), placed AS (
    SELECT kept.*, coalesce(universe_id, last_universe) AS repaired
    FROM kept ASOF LEFT JOIN universes USING (place_id, ts)
)
SELECT category, place_id, placed.ts, snapshot_id, name, player_count,
       placed.repaired AS universe_id, coalesce(visits, last_visits) AS visits,
       coalesce(favorites, last_favorites) AS favorites,
       (placed.universe_id IS NULL AND placed.repaired IS NOT NULL)::INT
       + (placed.visits IS NULL AND last_visits IS NOT NULL)::INT
       + (placed.favorites IS NULL AND last_favorites IS NOT NULL)::INT AS filled
FROM placed
ASOF LEFT JOIN visited USING (repaired, ts)
ASOF LEFT JOIN favored USING (repaired, ts)
