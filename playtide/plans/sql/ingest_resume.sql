SELECT category, place_id, ts, universe_id, name, player_count, visits, favorites,
       up_votes, down_votes, false AS added
FROM {{samples}}
UNION ALL
SELECT *, true
FROM {{ingest_snapshots}} ANTI JOIN {{stored_rows}} USING (category, place_id, ts)
