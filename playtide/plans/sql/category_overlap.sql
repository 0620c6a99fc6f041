WITH members AS (
    SELECT category, place_id, count(*) OVER (PARTITION BY category) AS games
    FROM (SELECT DISTINCT category, place_id FROM game_snapshots)
)
SELECT a.category AS category_a, b.category AS category_b, a.games AS games_a, b.games AS games_b,
       count(*) AS shared_games, count(*) / (a.games + b.games - count(*)) AS jaccard
FROM members AS a JOIN members AS b ON a.place_id = b.place_id AND a.category < b.category
GROUP BY a.category, b.category, a.games, b.games
