WITH known AS (
    SELECT place_id, universe_id AS previous_universe_id, ts
    FROM {{samples}}
    WHERE universe_id <> 0
    QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY ts DESC, snapshot_id) = 1
), learned AS (
    SELECT place_id, arg_max(universe_id, run_ts) AS learned_id, max(run_ts) AS learned_ts
    FROM {{scan_id_map}}
    GROUP BY place_id
)
SELECT place_id,
       CASE WHEN ts IS NULL OR learned_ts > ts THEN learned_id
            ELSE previous_universe_id END AS universe_id,
       greatest(ts, learned_ts) AS seen_ts, previous_universe_id,
       CASE WHEN ts IS NULL THEN 'inserted'
            WHEN learned_ts > ts AND learned_id <> previous_universe_id THEN 'moved'
            WHEN learned_ts > ts THEN 'confirmed' ELSE 'untouched' END AS change
FROM known FULL JOIN learned USING (place_id)
