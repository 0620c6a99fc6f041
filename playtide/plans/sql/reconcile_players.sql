SELECT run_ts, place_id, universe_id, players AS catalog_players, playing,
       CASE WHEN playing > 0 THEN playing WHEN players > 0 THEN players END AS player_count,
       CASE WHEN playing > 0 THEN 'enriched'
            WHEN players > 0 THEN 'fallback' ELSE 'skipped' END AS provenance
FROM {{scan_catalog}}
LEFT JOIN {{scan_id_map}} USING (run_ts, place_id)
LEFT JOIN {{scan_details}} USING (run_ts, universe_id)
