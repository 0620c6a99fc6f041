SELECT run_ts, category, place_id, name, players,
       row_number() OVER (
           PARTITION BY run_ts, category ORDER BY players DESC, source_pos)::INT AS rank,
       count(*) OVER (PARTITION BY run_ts, category) AS matched
FROM {{keyword_hits}}
WHERE is_popular AND len(hits) > 0
QUALIFY rank <= 200
