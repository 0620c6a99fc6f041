-- The candidates with their universe and details.
SELECT run_ts, category, place_id, universe_id, coalesce(details.name, candidates.name) AS name,
       players, playing, visits, favorites
FROM {{top_candidates}} AS candidates
LEFT JOIN {{scan_id_map}} USING (run_ts, place_id)
LEFT JOIN {{scan_details}} AS details USING (run_ts, universe_id)
