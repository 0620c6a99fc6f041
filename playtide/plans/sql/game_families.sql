WITH RECURSIVE pairs AS (
    SELECT place_id, nullif(universe_id, 0) AS universe_id FROM game_snapshots
    UNION SELECT place_id, nullif(universe_id, 0) FROM legacy_snapshots
), reachable (place_id, other_id) AS (
    SELECT place_id, place_id FROM pairs
    UNION
    SELECT reachable.place_id, sibling.place_id
    FROM reachable
    JOIN pairs ON pairs.place_id = reachable.other_id
    JOIN pairs AS sibling ON sibling.universe_id = pairs.universe_id
)
SELECT reachable.place_id, min(other_id) AS family_id, count(DISTINCT other_id) AS family_places,
       count(DISTINCT universe_id) AS family_universes
FROM reachable JOIN pairs ON pairs.place_id = reachable.other_id
GROUP BY reachable.place_id
