SELECT category, place_id, run_ts AS ts, universe_id, name,
       CASE WHEN playing > 0 THEN playing ELSE players END AS player_count,
       visits, favorites, NULL::BIGINT AS up_votes, NULL::BIGINT AS down_votes
FROM {{enriched_candidates}}
WHERE player_count > 0
