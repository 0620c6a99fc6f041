WITH judged AS (
    SELECT *,
           count(DISTINCT to_json(row(universe_id, name, player_count, visits, favorites,
                                      up_votes, down_votes)))
               OVER (PARTITION BY category, place_id, ts) AS versions,
           snapshot_id > min(snapshot_id) OVER (
               PARTITION BY category, place_id ORDER BY epoch_us(ts)
               RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS is_late
    FROM {{stored_rows}}
)
SELECT category, day, category IN (SELECT category FROM category_rules) AS has_rule,
       count(*) AS stored_rows,
       count(DISTINCT (place_id, ts)) AS samples,
       count(DISTINCT (place_id, ts)) FILTER (versions > 1) AS conflicts,
       count(*) FILTER (is_late) AS late_rows,
       count(*) FILTER (player_count <= 0) AS non_positive,
       count(*) FILTER (universe_id IS NULL) AS no_universe,
       count(*) FILTER (visits IS NULL) AS no_visits
FROM judged
GROUP BY category, day
