SELECT run_ts, category, place_id, name, players, hits[1] AS keyword
FROM {{keyword_hits}}
WHERE is_popular AND len(hits) > 0
