-- The first written row of each key.
SELECT * FROM {{stored_rows}}
QUALIFY row_number() OVER (PARTITION BY category, place_id, ts ORDER BY snapshot_id) = 1
