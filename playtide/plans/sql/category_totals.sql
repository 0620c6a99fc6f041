SELECT category, label, count(place_id) AS total_games,
       coalesce(sum(player_count), 0)::BIGINT AS total_players
FROM category_rules LEFT JOIN {{leaderboard}} USING (category)
GROUP BY GROUPING SETS ((category, label), ())
